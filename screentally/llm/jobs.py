"""Jobs that run each operator over a source's full tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, octet_length, sha2, size, zeroifnull

from screentally.errors import ConfigurationError
from screentally.llm.corpus import load_table, load_trusted_ids
from screentally.llm.decontamination import with_contamination
from screentally.llm.fingerprints import with_fingerprints
from screentally.llm.main_text import with_main_text
from screentally.llm.mixing import mix_sources
from screentally.llm.near_duplicates import with_duplicate_classes
from screentally.llm.page_archive import archive_pages, read_archived_pages
from screentally.llm.quality import with_quality
from screentally.llm.repeats import with_repeats_removed
from screentally.llm.sharding import with_shards
from screentally.llm.token_files import read_token_files, write_token_files
from screentally.workspace import create_scratch_folder

SHARDS = 256
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def run_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's Lempel-Ziv ``fingerprint``."""
    return with_fingerprints(load_table(spark, source, "documents")).select(
        "doc_id", "fingerprint"
    )


def run_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's perplexity, per-language cutoff and ``keep`` flag."""
    scored_df = with_quality(
        load_table(spark, source, "documents"), load_trusted_ids(spark, source)
    )
    return scored_df.select(
        "doc_id", "lang", "n_tokens", "perplexity", "cutoff", "keep"
    )


def run_shard_placement(
    spark: SparkSession, source: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a ``slot`` based on its id, and the ``shard`` that owns that slot."""
    return with_shards(load_table(spark, source, "documents"), shards)


def run_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    documents_df, benchmark_df = (
        load_table(spark, source, name) for name in ("documents", "benchmark")
    )
    flagged_df = with_contamination(documents_df, benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "item_ids", "similarity")


def run_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its similar documents."""
    clustered_df = with_duplicate_classes(load_table(spark, source, "documents"))
    return clustered_df.select("doc_id", "class_id", "n_links")


def run_page_archive(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` (a scratch folder by default) and read the archives back."""
    folder = folder or create_scratch_folder(spark).path
    archive_pages(load_table(spark, source, "pages"), folder)
    return read_archived_pages(spark, folder)


def run_token_export(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Export all documents as token ids to ``folder`` or a scratch folder; return a manifest."""
    return export_tokens(load_table(spark, source, "documents"), folder)


def run_source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample a source mixture the size of the corpus, with one row per sampled occurrence."""
    sampled_df = mix_sources(load_table(spark, source, "documents"))
    return sampled_df.select(
        "doc_id", "source", "epoch", "n_tokens", "weight", "position"
    )


def run_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return repeated-passage statistics for each document and a digest of the remaining text."""
    deduplicated_df = with_repeats_removed(load_table(spark, source, "documents"))
    num_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return deduplicated_df.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def run_page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = with_main_text(load_table(spark, source, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def export_tokens(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to get each document's offset, length and checksum.

    ``tokenizer_dir`` is the directory containing the tokenizer file (default: ``$TOKENIZER_DIR``).
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}"
        )
    spark = documents.sparkSession
    folder = folder or create_scratch_folder(spark).path
    write_token_files(documents, folder, os.path.join(tokenizer_dir, TOKENIZER), END_ID)
    tokens_df = read_token_files(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
