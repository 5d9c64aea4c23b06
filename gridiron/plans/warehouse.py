"""Lazily built tables for reports over the raw sources.

A report asks for the tables it reads; each is built once. Derived tables that
later steps join or count (games, the calendar, the field-goal and fourth-down
tables, rosters) are stored under the warehouse root and read back, so their
lineage is cut and a lost executor never forces a rebuild from raw files. With
``store_staged`` the staged plays are stored as well, each with its fingerprint;
:meth:`Warehouse.shared` keeps one such warehouse per session and raw delivery,
so a series of reports types the raw plays once, as reports over a built
warehouse would.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators.identity import staged_rosters
from gridiron.operators.reports import FINGERPRINT, distinct_plays, with_fingerprint
from gridiron.operators.staging import stage_plays, stage_rosters_typed
from gridiron.operators.tables import (
    dates_table,
    field_goals_table,
    fourth_downs_table,
    game_rollup,
    games_table,
    team_players_table,
)
from gridiron.plans.build import Batch
from gridiron.plans.storage import new_workspace, read_table, store, table_path
from gridiron.plans.upsert import path_exists
from gridiron.sources.tables import delivery_signature, raw_game_feed, raw_plays, raw_rosters


_SHARED: dict[tuple, Warehouse] = {}


class Warehouse:
    @classmethod
    def of(cls, spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
        """The built warehouse stored under ``root``, read afresh; without one, :meth:`shared`."""
        return StoredWarehouse(spark, folder, root) if root else cls.shared(spark, folder)

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> Warehouse:
        """The session's warehouse for this raw delivery, created on first use.

        Reports over the same delivery in one session then read the tables an
        earlier report stored instead of staging the raw files again. A changed
        delivery (any file added, removed, resized or rewritten) gets a new one.
        """
        key = (spark.sparkContext.applicationId, folder.rstrip("/"), delivery_signature(spark, folder))
        found = _SHARED.get(key)
        if found is None or ("root" in found.__dict__ and not path_exists(spark, found.root)):
            found = cls(spark, folder, store_staged=True)
            _SHARED[key] = found
        return found

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        root: str | None = None,
        batch: Batch | None = None,
        store_staged: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self._root = root
        self.batch = batch or Batch()
        self.store_staged = store_staged

    @cached_property
    def root(self) -> str:
        return self._root or new_workspace(self.spark, "reports")

    def _store(self, df: DataFrame, table: str) -> DataFrame:
        return store(self.spark, df, self.root, table)

    @cached_property
    def raw_plays(self) -> DataFrame:
        return raw_plays(self.spark, self.folder)

    @cached_property
    def raw_rosters(self) -> DataFrame:
        return raw_rosters(self.spark, self.folder)

    @cached_property
    def raw_game_feed(self) -> DataFrame:
        return raw_game_feed(self.spark, self.folder)

    @cached_property
    def fingerprinted(self) -> DataFrame:
        """Staged plays with their fingerprint, which is stored with them.

        Reports read all days, so these plays are not laid out by day: their more than 200
        columns are written where they are typed, without a shuffle or sort.
        """
        staged = with_fingerprint(stage_plays(self.raw_plays))
        return store(self.spark, staged, self.root, "stg_play_by_play", by_date=False) if self.store_staged else staged

    @cached_property
    def staged(self) -> DataFrame:
        return self.fingerprinted.drop(FINGERPRINT)

    def distinct_plays(self, *columns: str) -> DataFrame:
        """Columns of the staged plays, identical plays counting once."""
        return distinct_plays(self.fingerprinted, *columns)

    @cached_property
    def game_rollup(self) -> DataFrame:
        """Games without audit columns: the stored games table in a shared warehouse,
        otherwise a rollup of the staged plays."""
        if self.store_staged:
            return self.games.drop("batch_id", "batch_ts")
        return game_rollup(self.staged)

    @cached_property
    def games(self) -> DataFrame:
        return self._store(games_table(self.staged, self.batch.batch_id, self.batch.batch_ts), "games")

    @cached_property
    def dates(self) -> DataFrame:
        return self._store(dates_table(self.games, self.batch.batch_id, self.batch.batch_ts), "dates")

    @cached_property
    def field_goals(self) -> DataFrame:
        return self._store(field_goals_table(self.staged, self.dates), "xa_field_goals")

    @cached_property
    def fourth_downs(self) -> DataFrame:
        return self._store(fourth_downs_table(self.staged, self.dates), "xa_fourth_downs")

    @cached_property
    def rosters(self) -> DataFrame:
        return self._store(staged_rosters(stage_rosters_typed(self.raw_rosters), self.staged), "stg_rosters")

    @cached_property
    def team_players(self) -> DataFrame:
        tp = team_players_table(self.rosters, self.batch.batch_id, self.batch.batch_ts)
        return self._store(tp, "teams_players")


class StoredWarehouse(Warehouse):
    """A warehouse that was built or refreshed before: every table is read from ``root``."""

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, table))

    fingerprinted = cached_property(lambda self: with_fingerprint(self._read("stg_play_by_play")))
    staged = cached_property(lambda self: self._read("stg_play_by_play"))
    games = cached_property(lambda self: self._read("games"))
    game_rollup = cached_property(lambda self: self.games.drop("batch_id", "batch_ts"))
    dates = cached_property(lambda self: self._read("dates"))
    field_goals = cached_property(lambda self: self._read("xa_field_goals"))
    fourth_downs = cached_property(lambda self: self._read("xa_fourth_downs"))
    rosters = cached_property(lambda self: self._read("stg_rosters"))
    team_players = cached_property(lambda self: self._read("teams_players"))
