"""Field-goal geometry.

Distances are in yards. The horizontal angle is the opening between the two posts
seen from the kick spot, with the near post 10.75 feet off the kick line and the
posts 18.5 feet apart; the vertical angle is to a point 35 feet up at the posts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions._col import as_col

# Yards added to the line of scrimmage to estimate a kick's distance: 10 yards of
# end zone and 7 yards of snap.
END_ZONE_YARDS = 10
SNAP_YARDS = 7
NEAR_POST_OFFSET_FEET = 10.75
GOAL_WIDTH_FEET = 18.5
CLEARANCE_HEIGHT_FEET = 35.0
FEET_PER_YARD = 3.0


def kick_distance(distance_yards, yardline_100) -> Column:
    """The recorded distance, or yard line + 17 when it is NULL or 0, as a double."""
    d = as_col(distance_yards)
    estimate = as_col(yardline_100).cast("double") + float(END_ZONE_YARDS + SNAP_YARDS)
    return F.when(F.coalesce(d, F.lit(0)) == 0, estimate).otherwise(d.cast("double"))


def kick_angle_horizontal(distance_yards) -> Column:
    """Horizontal angle in radians between the posts; 0 for non-positive or NULL."""
    d = as_col(distance_yards).cast("double")
    feet = d * FEET_PER_YARD
    far = NEAR_POST_OFFSET_FEET + GOAL_WIDTH_FEET
    angle = F.atan(F.lit(far) / feet) - F.atan(F.lit(NEAR_POST_OFFSET_FEET) / feet)
    return F.when(d > 0, angle).otherwise(F.lit(0.0))


def kick_angle_vertical(distance_yards) -> Column:
    """Vertical angle in radians to the clearance height; 0 for non-positive or NULL."""
    d = as_col(distance_yards).cast("double")
    angle = F.atan(F.lit(CLEARANCE_HEIGHT_FEET) / (d * FEET_PER_YARD))
    return F.when(d > 0, angle).otherwise(F.lit(0.0))


def to_degrees(radians) -> Column:
    """Radians times 180 / pi."""
    return as_col(radians) * F.lit(180.0) / F.lit(math.pi)
