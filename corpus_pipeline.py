"""Convert raw documents into token files for training.

    spark-submit corpus_pipeline.py SOURCE TARGET

Each stage processes the full output of the previous one. Intermediate results are checkpointed to
shared storage as Parquet, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from screentally.llm.corpus import load_table, load_trusted_ids
from screentally.llm.decontamination import drop_contaminated
from screentally.llm.jobs import export_tokens
from screentally.llm.mixing import mix_sources
from screentally.llm.near_duplicates import drop_near_duplicates
from screentally.llm.quality import drop_low_quality
from screentally.session import build_session
from screentally.workspace import Scratch


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with higher perplexity than nearly all trusted documents in their language."""
    return drop_low_quality(docs, load_trusted_ids(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mix_sources(packed_df).select("document.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return export_tokens(docs, folder)


STAGES = [
    ("quality", keep_fluent),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on a source, writing token files to ``folder`` or a scratch directory."""
    *selection_stages, (_, export) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        previous_outputs = []
        for _, stage in selection_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return export(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder of <table>.parquet, or catalog:<database>"
    )
    parser.add_argument(
        "target", help="a new folder on shared storage for the token files"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline", hive=args.hive)
    manifest_df = run(spark, args.source, args.target)
    manifest_df.agg(
        count("start").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
