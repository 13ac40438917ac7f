"""Source data audits: missing days, late-arriving data and ID format mismatches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    upper,
    when,
)

from screentally import defaults
from screentally.functions.clock import timestamp_error_reason
from screentally.functions.days import (
    DayRange,
    compact_day,
    format_day,
    parse_compact_day,
)
from screentally.functions.ids import normalize_id, is_blank, is_present
from screentally.functions.numbers import share, sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.operators.spine import date_spine
from screentally.sources.tables import load

# Maps each daily source to its date column and the ID column that reports depend on.
DAILY_SOURCES = {
    "plays": ("partition_day", "mac"),
    "device_accounts": ("dt", "third_open_id"),
    "cohort_days": ("dt", "open_id"),
    "client_log": ("log_day", "mac"),
    "app_info": ("snapshot_day", "appname"),
}


def source_day_coverage(tables: Mapping[str, DataFrame], days: DayRange) -> DataFrame:
    """Classify each day of each given source as ``missing``, ``no_ids`` or ``ok``."""
    source_counts = []
    for name, df in tables.items():
        counts = _count_daily_rows(df, *DAILY_SOURCES[name], days)
        calendar = date_spine(df.sparkSession, days)
        source_counts.append(
            union_by_name(counts, calendar).withColumn("source", lit(name))
        )
    row_count = col("row_count")
    status = when(row_count == 0, "missing").when(
        row_count == col("blank_ids"), "no_ids"
    )
    return (
        union_by_name(*source_counts)
        .groupBy("source", "dt")
        .agg(*(sum_or_zero(name).alias(name) for name in ("row_count", "blank_ids")))
        .withColumn("status", status.otherwise("ok"))
    )


def id_spelling_audit(links: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count each link's left IDs that match a right ID exactly, after normalization, or not at all.

    A link is a pair of single-column DataFrames of join keys. Both sides are deduplicated, then all
    variants of an ID are compared using window functions, which avoids three joins.
    """
    link_dfs = []
    for link, (left, right) in links.items():
        left_ids = left.toDF("value").withColumn("is_left", lit(True))
        right_ids = right.toDF("value").select(
            upper("value").alias("value"), lit(False)
        )
        link_dfs.append(left_ids.union(right_ids).withColumn("link", lit(link)))
    distinct_ids = (
        union_by_name(*link_dfs)
        .where(is_present("value"))
        .groupBy("link", "value")
        .agg(
            count_if("is_left").alias("rows"), bool_or(~col("is_left")).alias("offered")
        )
        .withColumns({"cleaned": normalize_id("value"), "upper": upper("value")})
    )
    outcome = (
        when(col("offered"), "matched")
        .when(
            bool_or("offered").over(Window.partitionBy("cleaned", "link", "upper")),
            "case",
        )
        .when(bool_or("offered").over(Window.partitionBy("cleaned", "link")), "format")
        .otherwise("unmatched")
    )
    return (
        distinct_ids.withColumn("outcome", outcome)
        .where(col("rows") > 0)
        .groupBy("link", "outcome")
        .agg(count("rows").alias("id_count"), F.sum("rows").alias("row_count"))
    )


def upload_delays(plays: DataFrame, log: DataFrame) -> DataFrame:
    """Count each source's rows by the delay in days between device timestamp and arrival.

    ``complete_share`` is the cumulative share of rows received within that delay, which is not
    capped. Rows whose ``clock`` is ``missing``, ``reset`` to 1970 or in the ``future`` are counted
    under that label; they have a null ``delay_days`` and are excluded from the shares.
    """
    source_specs = {
        "plays": (plays, col("partition_day"), "start_time"),
        "client_log": (log, parse_compact_day("log_day"), "event_time"),
    }
    delays = union_by_name(
        *(
            df.select(
                lit(name).alias("source"),
                coalesce(
                    timestamp_error_reason(time_column, arrival_date), lit("ok")
                ).alias("clock"),
                datediff(arrival_date, time_column).alias("delay"),
            )
            for name, (df, arrival_date, time_column) in source_specs.items()
        )
    )
    valid_delay = when(col("clock") == "ok", col("delay"))
    valid_count = F.sum(when(col("delay_days").isNotNull(), col("row_count")))
    source_window = Window.partitionBy("source")
    cumulative_count = valid_count.over(
        source_window.orderBy(asc_nulls_first("delay_days"))
    )
    return (
        delays.groupBy("source", "clock", valid_delay.alias("delay_days"))
        .agg(count("source").alias("row_count"))
        .withColumn(
            "complete_share", share(cumulative_count, valid_count.over(source_window))
        )
    )


def _count_daily_rows(
    df: DataFrame, day_column: str, id_column: str, days: DayRange
) -> DataFrame:
    day = col(day_column)
    in_range = days.covers(day_column)
    if day_column == "log_day":
        in_range = day.between(compact_day(days.start), compact_day(days.end))
        day = format_day(parse_compact_day(day))
    counts = (
        df.where(in_range)
        .groupBy(day_column)
        .agg(
            count(day_column).alias("row_count"),
            count_if(is_blank(id_column)).alias("blank_ids"),
        )
    )
    return counts.select(day.alias("dt"), "row_count", "blank_ids")


def run_source_day_coverage(
    spark: SparkSession, source: str, *, days: DayRange = defaults.UPLOAD_DAYS
) -> DataFrame:
    """Check each daily source for days with no data or no usable IDs before a backfill.

    One row per ``source`` and calendar day with its ``row_count``, its ``blank_ids`` and a
    ``status`` of ``missing``, ``no_ids`` or ``ok``.
    """
    tables = {
        name: load(spark, source, name, columns)
        for name, columns in DAILY_SOURCES.items()
    }
    return source_day_coverage(tables, days)


def run_upload_delays(spark: SparkSession, source: str) -> DataFrame:
    """Measure how late plays and events arrive, to determine when daily metrics are final.

    One row per ``source``, ``clock`` and ``delay_days``, with ``row_count`` and ``complete_share``.
    """
    return upload_delays(
        load(spark, source, "plays"), load(spark, source, "client_log")
    )


def run_id_spelling_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the IDs that fail to join in reports only because of case, spaces or colons.

    One row per ``link`` and ``outcome``: ``matched`` as is, a ``case`` mismatch, a ``format``
    mismatch, or ``unmatched``. Includes both distinct ID counts and row counts.
    """

    def load_column(table: str, column: str) -> DataFrame:
        return load(spark, source, table, [column])

    packages = load_column("client_log", "payload").select(
        col("payload")["app_package_name"]
    )
    return id_spelling_audit(
        {
            "cohort_payment": (
                load_column("cohort_days", "open_id"),
                load_column("movie_orders", "third_open_id"),
            ),
            "play_device": (
                load_column("plays", "mac"),
                load_column("device_accounts", "mac"),
            ),
            "listing_event": (load_column("app_info", "appname"), packages),
        }
    )
