"""Quality jobs: the declared checks on a stored warehouse, or on a fresh full build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.jobs import sql_text as q
from gridiron.jobs.refresh import AS_OF, LOOKBACK_DAYS
from gridiron.operators import quality
from gridiron.plans.build import BUILD_ORDER, Batch, build_all
from gridiron.plans.refresh import incremental_refresh
from gridiron.plans.storage import new_workspace, read_table, table_path
from gridiron.sources.tables import raw_plays, raw_redelivery, raw_rosters


def warehouse_tables(spark: SparkSession, folder: str, root: str | None = None) -> dict[str, DataFrame]:
    """The tables stored under ``root`` as they now stand, or those of a fresh full build.

    The fourth-down minimum is reported by the checks rather than failing the build.
    """
    if root:
        return {table: read_table(spark, table_path(root, table)) for table in BUILD_ORDER}
    root = new_workspace(spark, "quality")
    return build_all(spark, raw_plays(spark, folder), raw_rosters(spark, folder), root, min_fourth_downs=0)


def quality_not_null(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """NULL counts in each of the 47 columns declared never NULL."""
    return quality.check_not_null(warehouse_tables(spark, folder, root))


def quality_unique_keys(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repeated values of the declared key of each analysis table."""
    return quality.check_unique(warehouse_tables(spark, folder, root))


def quality_season_ranges(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows with a season outside 1999 to the current season."""
    return quality.check_season_range(warehouse_tables(spark, folder, root))


def quality_references(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Child rows whose key is missing from the parent table, per declared relationship."""
    return quality.check_references(warehouse_tables(spark, folder, root))


def quality_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All 70 declared checks with failures and pass or fail."""
    return quality.quality_report(warehouse_tables(spark, folder, root))


def refreshed_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> str:
    """Refresh all tables under ``root``, or of a fresh full build, with the redelivery; return the root."""
    if root is None:
        root = new_workspace(spark, "refreshed")
        build_all(spark, raw_plays(spark, folder), raw_rosters(spark, folder), root, min_fourth_downs=0)
    incremental_refresh(
        spark, raw_redelivery(spark, folder), raw_rosters(spark, folder), root, AS_OF, Batch(), LOOKBACK_DAYS, min_fourth_downs=0
    )
    return root


def refresh_and_check_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh a warehouse with the re-delivered season, then report on the stored tables.

    ``root`` names a built warehouse; without one a full build is made first. Each check
    also tells how many rows its table has (``table_rows``).
    """
    tables = warehouse_tables(spark, folder, refreshed_warehouse(spark, folder, root))
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("table_rows")) for name, t in tables.items()]
    report = quality.quality_report(tables).join(reduce(DataFrame.union, counts), "table_name")
    return report.select("table_name", "column_name", "check_name", "table_rows", "failing", "passed")


# Reference SQL (DuckDB) over the tables as built from the raw views.
QUALITY_SEASON_RANGES_SQL = q.with_tables("""
    SELECT 'dates' AS table_name, count(*) FILTER (WHERE season_nbr < 1999 OR season_nbr > 2023) AS failing_rows FROM dates
    UNION ALL SELECT 'games', count(*) FILTER (WHERE season_nbr < 1999 OR season_nbr > 2023) FROM games
    UNION ALL SELECT 'plays', count(*) FILTER (WHERE season_nbr < 1999 OR season_nbr > 2023) FROM stg
    UNION ALL SELECT 'xa_field_goals', count(*) FILTER (WHERE season_nbr < 1999 OR season_nbr > 2023) FROM fg
    UNION ALL SELECT 'xa_fourth_downs', count(*) FILTER (WHERE season_nbr < 1999 OR season_nbr > 2023) FROM fd
""")
