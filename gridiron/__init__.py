"""Football play-by-play analytics on Spark.

Lands season files, types and keys plays and rosters, repairs player ids, builds
the play, game, calendar, team and player tables plus field-goal and fourth-down
modelling tables, refreshes them incrementally, checks their quality, and derives
season, team and player reports from them.
"""
