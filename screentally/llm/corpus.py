"""Schemas and loaders for corpus tables stored in a directory or a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screentally.sources.schemas import require_columns
from screentally.sources.tables import read_raw_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read all columns of a table and validate that the required ones are present."""
    df = read_raw_table(spark, source, table, SCHEMAS[table])
    require_columns(df, table, StructType.fromDDL(SCHEMAS[table]).names)
    return df


def load_trusted_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids of documents labeled high quality and never low quality or toxic."""
    labels_by_doc = load_table(spark, source, "labels").groupBy("doc_id")
    worst_labels_df = labels_by_doc.agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return worst_labels_df.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
