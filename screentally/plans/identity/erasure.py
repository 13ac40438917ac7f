"""Erasure of dormant account ids from copies of the tables, preserving all rows and amounts.

Ids are upper-cased and have their spaces removed before being compared across all id columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    nullif,
    replace,
    struct,
    upper,
    when,
)

from screentally import defaults
from screentally.errors import ScreentallyError
from screentally.functions.days import parse_date_prefix
from screentally.functions.numbers import sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.operators.joins import salted_join
from screentally.session import map_concurrently
from screentally.sources.catalog import replace_table
from screentally.sources.tables import read_raw_table
from screentally.workspace import Scratch, Workspace, materialize

# Table name -> (account id columns, activity date column).
ID_COLUMNS = {
    "cohort_days": (("open_id",), "dt"),
    "device_accounts": (("third_open_id",), "dt"),
    "movie_orders": (("third_open_id",), "pay_time"),
    "vip_orders": (("qq_openid", "wx_openid"), "vip_pay_time"),
}
_SOURCE_COLUMN_KEYS = ["source", "id_column"]


def summarize_id_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``rows`` and ``last_day`` per source column and ``id``; missing ids group as null."""
    usage_dfs = (
        tables[name].select(
            inline(
                array(
                    *(
                        _source_column_struct(name, column, _normalize_id(column))
                        for column in id_cols
                    )
                )
            ),
            parse_date_prefix(col(date_col).cast("string")).alias("day"),
        )
        for name, (id_cols, date_col) in ID_COLUMNS.items()
    )
    aggs = count(lit(1)).alias("rows"), F.max("day").alias("last_day")
    return union_by_name(*usage_dfs).groupBy(*_SOURCE_COLUMN_KEYS, "id").agg(*aggs)


def find_dormant_ids(usage: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """Return ids inactive since ``cutoff``, excluding any on an order line with an active id."""
    ids = (
        usage.dropna(subset="id").groupBy("id").agg(F.max("last_day").alias("last_day"))
    )
    is_active = (col("last_day") >= cutoff).eqNullSafe(True)
    payer_ids = orders.select(*map(_normalize_id, ID_COLUMNS["vip_orders"][0])).toDF(
        "id", "other"
    )
    pairs = union_by_name(payer_ids, payer_ids.toDF("other", "id")).dropna().distinct()
    linked_to_active = salted_join(
        pairs, ids.where(is_active), ["id"], "left_semi"
    ).select("other")
    return ids.where(~is_active).select("id").subtract(linked_to_active.distinct())


def nullify_ids(df: DataFrame, column: str, erased_ids: DataFrame) -> DataFrame:
    """Set ``column`` to null wherever its normalized value is in ``erased_ids``."""
    keyed = df.select(_normalize_id(column).alias("id"), struct("*").alias("row"))
    flagged = salted_join(
        keyed, erased_ids.withColumn("is_erased", lit(True)), ["id"], "left"
    )
    masked_id = when(col("is_erased").isNull(), col("row")[column])
    return flagged.select(col("row").withField(column, masked_id).alias("row")).select(
        "row.*"
    )


def build_erasure_report(
    before: DataFrame, after: DataFrame, erased_ids: DataFrame
) -> DataFrame:
    """Compare id usage before and after erasure for each source table and id column."""
    source_cols = [
        _source_column_struct(table, column)
        for table, (id_cols, _) in ID_COLUMNS.items()
        for column in id_cols
    ]
    erased_counts = before.join(erased_ids, "id").select(
        *_SOURCE_COLUMN_KEYS, col("rows").alias("erased")
    )
    return (
        union_by_name(
            before.sparkSession.range(1).select(inline(array(*source_cols))),
            after,
            erased_counts,
        )
        .groupBy(*_SOURCE_COLUMN_KEYS)
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("erased").alias("erased_rows"),
            count("erased").alias("erased_ids"),
            count("id").alias("kept_ids"),
        )
    )


def _normalize_id(column: str) -> Column:
    return nullif(replace(upper(column), lit(" ")), lit("")).alias("id")


def _source_column_struct(table: str, column: str, *values: Column) -> Column:
    return struct(lit(table).alias("source"), lit(column).alias("id_column"), *values)


def run_dormant_account_erasure(
    spark: SparkSession,
    source: str,
    *,
    day: str = defaults.ERASURE_CUTOFF,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write copies of the account tables with ids inactive since ``day`` set to null.

    The copies are named ``erased_<table>``, and the job fails if any erased id remains in them.
    Returns one row per ``source`` and ``id_column``, with ``row_count``, ``erased_rows``,
    ``erased_ids`` and ``kept_ids``.
    """
    workspace = workspace or Workspace.fresh(spark)
    tables = {name: read_raw_table(spark, source, name) for name in ID_COLUMNS}
    with Scratch(spark) as scratch:
        usage_before = scratch.store(summarize_id_usage(tables))
        dormant_ids = scratch.store(
            find_dormant_ids(usage_before, tables["vip_orders"], day)
        )

        def write_masked_copy(name: str) -> DataFrame:
            df = tables[name]
            for column in ID_COLUMNS[name][0]:
                df = nullify_ids(df, column, dormant_ids)
            return replace_table(df, workspace.table(f"erased_{name}"))

        usage_after = scratch.store(
            summarize_id_usage(
                dict(zip(tables, map_concurrently(spark, write_masked_copy, tables)))
            )
        )
        if not usage_after.join(dormant_ids, "id").isEmpty():
            raise ScreentallyError(
                "the stored copies still hold ids that should have been erased"
            )
        return materialize(build_erasure_report(usage_before, usage_after, dormant_ids))
