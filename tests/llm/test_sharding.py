"""Tests for lookup table balance and stability, and for assigning rows to shards."""

from __future__ import annotations

from collections import Counter

import pytest

from screentally.errors import ConfigurationError
from screentally.llm.sharding import SLOTS, build_lookup_table, with_shards
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (7, 7), (10, 101), (256, SLOTS)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert set(slot_counts) == set(range(shards)) and slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert 17 not in after
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * SLOTS
    assert build_lookup_table([3, 1, 2, 1], 11) == build_lookup_table([1, 2, 3], 11)


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 11), (12, 11), (3, 15), (3, 2**31 - 1)]
)
def test_rejects_lookup_tables_that_cannot_be_filled_or_broadcast(shards, slots):
    with pytest.raises(ConfigurationError):
        build_lookup_table(range(shards), slots)


def test_assigns_shards_from_lookup_table_without_shuffle_or_python_udf(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, "the same text") for n in range(4000))]
    result_df = with_shards(
        with_shards(documents(spark, rows), 3, slots=5), 8, slots=809
    )
    assignments = collect_and_check_passthrough(result_df, "doc_id", "slot", "shard")
    lookup_table = build_lookup_table(range(8), 809)
    assert Counter(row[0] for row in assignments) == Counter(row[0] for row in rows)
    assert len(set(assignments)) == len({row[0] for row in rows})
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)
    assert all(
        400 < size < 600 for size in Counter(row[2] for row in assignments).values()
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("hashpartitioning", "Python", "Arrow")
    )
    assert collect_and_check_passthrough(with_shards(documents(spark, []), 8)) == []
