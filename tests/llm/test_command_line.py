"""Tests for running corpus jobs from the command line."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from screentally.errors import SchemaError
from screentally.llm.__main__ import main
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import arrow_table


def test_job_applies_options_and_writes_output(spark, tmp_path):
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS),
        tmp_path / "documents.parquet",
    )
    main(["shard_placement", str(tmp_path), str(tmp_path / "placed"), "--shards", "2"])
    shards = pq.read_table(tmp_path / "placed")["shard"].to_pylist()
    assert len(shards) == len(EDGE_CASE_DOCUMENTS) and set(shards) == {0, 1}


def test_missing_options_and_columns_raise_errors(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["token_export", str(tmp_path), str(tmp_path / "listed")])
    pq.write_table(
        arrow_table("page_id int, url string", []), tmp_path / "pages.parquet"
    )
    with pytest.raises(SchemaError, match="html"):
        main(["page_texts", str(tmp_path), str(tmp_path / "texts")])
