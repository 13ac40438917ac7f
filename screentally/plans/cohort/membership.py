"""Cohort membership over time: daily members, consecutive-day spells and weekly retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    floor,
    get,
    posexplode,
    to_date,
    upper,
    zeroifnull,
)

from screentally import defaults
from screentally.functions.days import DayRange, format_day, week_start
from screentally.functions.ids import is_present
from screentally.functions.numbers import share
from screentally.operators.cumulative import collect_distinct_dates
from screentally.operators.spine import fill_ages
from screentally.sources.tables import load


def normalize_cohort_ids(cohort: DataFrame) -> DataFrame:
    """Upper-case ``open_id`` and drop rows where it is missing."""
    return cohort.where(is_present("open_id")).withColumn("open_id", upper("open_id"))


def cohort_members(cohort: DataFrame) -> DataFrame:
    """Return distinct ``dt`` and ``open_id`` pairs, regardless of member type."""
    return cohort.select("dt", "open_id").distinct()


def cohort_membership_spells(cohort: DataFrame) -> DataFrame:
    """Return each account's numbered runs of consecutive days, with the gap before each run."""

    def find_spell_boundaries(offset: int) -> Column:
        return F.filter(
            "days",
            lambda day, i: ~get("days", i + offset).eqNullSafe(date_add(day, offset)),
        )

    position = col("position")
    spell_end = get("lasts", position)
    prev_spell_end = get("lasts", position - 1)
    return (
        collect_distinct_dates(
            cohort.where(col("open_id").isNotNull()), ["open_id"], "dt", "days"
        )
        .withColumns(
            {"firsts": find_spell_boundaries(-1), "lasts": find_spell_boundaries(1)}
        )
        .select("open_id", "lasts", posexplode("firsts").alias("position", "first"))
        .select(
            "open_id",
            format_day("first").alias("first_dt"),
            format_day(spell_end).alias("last_dt"),
            (datediff(spell_end, "first") + 1).alias("spell_days"),
            (position + 1).alias("spell_no"),
            (datediff("first", prev_spell_end) - 1).alias("days_away"),
        )
    )


def cohort_weekly_retention(cohort: DataFrame) -> DataFrame:
    """Compute weekly retention by join week, through the latest week in the table."""

    def weeks_since_joining(day: Column) -> Column:
        return floor(datediff(day, "join_week") / 7).cast("int")

    weekly_counts = (
        collect_distinct_dates(
            normalize_cohort_ids(cohort), ["open_id"], week_start("dt"), "weeks"
        )
        .select(get("weeks", 0).alias("join_week"), explode("weeks").alias("week"))
        .groupBy("join_week", weeks_since_joining(col("week")).alias("week_no"))
        .agg(count("week").alias("present"))
    )
    latest_day = cohort.agg(F.max(to_date("dt"))).scalar()
    cohort_size = first("present").over(
        Window.partitionBy("join_week").orderBy("week_no")
    )
    return (
        fill_ages(
            weekly_counts, "join_week", "week_no", weeks_since_joining(latest_day)
        )
        .select(
            "join_week",
            "week_no",
            cohort_size.alias("joined"),
            zeroifnull("present").alias("present"),
        )
        .withColumn("retention", share("present", "joined"))
    )


def run_cohort_members(
    spark: SparkSession, source: str, *, days: DayRange = defaults.COHORT_DAYS
) -> DataFrame:
    """List each day's distinct cohort ids.

    One row per ``dt`` and ``open_id``. Ids are not normalized, and null ids are included.
    """
    return cohort_members(load(spark, source, "cohort_days").where(days.covers("dt")))


def run_cohort_membership_spells(spark: SparkSession, source: str) -> DataFrame:
    """Collapse each account's daily membership into consecutive-day spells (gaps and islands).

    One row per ``open_id`` and spell, from ``first_dt`` through ``last_dt``. Any day without a row
    for the account ends a spell, even if that day is missing from the entire table.
    """
    return cohort_membership_spells(load(spark, source, "cohort_days"))


def run_cohort_weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of each week's new members retained in later weeks.

    One row per ``join_week`` (a Monday) and week offset ``week_no``, with ``retention`` as
    ``present / joined``. Ids are matched case-insensitively, and members may return after a gap.
    """
    return cohort_weekly_retention(load(spark, source, "cohort_days"))
