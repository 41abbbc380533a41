"""Sweep-line operators on date intervals, given as the inclusive day numbers `first_day` and `last_day`.

Intervals are pre-aggregated by day before any window function runs. The size of a window partition is
therefore bounded by its group's date range, regardless of how many intervals the group has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lead, when


def overlap_counts(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """For each distinct interval in a group, count the group's other intervals that overlap it.

    This is the number that start on or before its last day, minus those that end before its first day.
    """
    interval_cols = [*group_cols, "first_day", "last_day"]
    endpoints = (
        intervals.groupBy(*interval_cols)
        .count()
        .selectExpr("*", "stack(2, first_day, false, last_day, true) AS (day, is_end)")
    )
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("day", "is_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    num_started = F.sum(expr("IF(is_end, 0, count)")).over(window)
    num_ended = F.sum(expr("IF(is_end, count, 0)")).over(window)
    terms = endpoints.withColumn(
        "term", when(col("is_end"), num_started).otherwise(-num_ended)
    )
    return terms.groupBy(*interval_cols).agg((F.sum("term") - 1).alias("overlaps"))


def daily_counts(
    intervals: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """For each group and covered `day`, count the active intervals (`spans`) and their distinct `members`."""
    counts = intervals.groupBy(*group_cols, member_col, "first_day", "last_day").count()
    preceding = (
        Window.partitionBy(*group_cols, member_col)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # To avoid double counting a member, skip the days already covered by its earlier intervals.
    trimmed = counts.withColumn(
        "new_from", greatest("first_day", F.max("last_day").over(preceding) + 1)
    )
    deltas = trimmed.selectExpr(
        *group_cols,
        """stack(3, first_day, count, 0,
                    new_from, 0L, int(new_from <= last_day),
                    last_day + 1, -count, -int(new_from <= last_day)) AS (from_day, spans, members)""",
    )
    deltas = deltas.groupBy(*group_cols, "from_day").agg(
        F.sum("spans").alias("spans"), F.sum("members").alias("members")
    )

    window = Window.partitionBy(*group_cols).orderBy("from_day")
    running_totals = deltas.select(
        *group_cols,
        "from_day",
        lead("from_day").over(window).alias("next_step"),
        *(F.sum(name).over(window).alias(name) for name in ("spans", "members")),
    )
    return running_totals.filter("spans > 0").selectExpr(
        *group_cols,
        "explode(sequence(from_day, next_step - 1)) AS day",
        "spans",
        "members",
    )


def find_gaps_and_islands(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """For each group and `first_day`, find the island of consecutive covered days that contains it.

    `run_start` is the island's first day. `gap` counts the uncovered days before it, and is null for the first island.
    """
    starts = intervals.groupBy(*group_cols, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    window = Window.partitionBy(*group_cols).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = expr("IF(gap <= 0, NULL, struct(first_day AS run_start, gap))")
    islands = starts.withColumn("gap", col("first_day") - prev_max_end - 1).withColumn(
        "run", F.max(island_start).over(window)
    )
    return islands.select(*group_cols, "first_day", "run.*")
