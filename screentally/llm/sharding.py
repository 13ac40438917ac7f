"""Assign rows to shards by consistent hashing, so few rows move when the shard set changes.

The lookup table follows Eisenbud et al., "Maglev: a fast and reliable software network load
balancer", 2016. Its size is configurable and independent of the data volume.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from screentally.errors import ConfigurationError
from screentally.llm.rows import pack_rows, unpack_rows

SLOTS = 65_537
MAX_SLOTS = 1 << 21


def with_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's ``keys`` hash to and the ``shard`` assigned to that slot.

    ``shards`` is a shard count or an iterable of shard ids. Adding or removing a shard moves few
    rows between the other shards, provided there are at least 100 ``slots`` per shard. No shuffle
    is required. Rows with equal keys, including null keys, are assigned to the same shard.
    """
    lookup_table = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, slots
    )
    lookup_array = split(lit(",".join(map(str, lookup_table))), ",").cast("array<int>")
    assignments = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lookup_array).alias("key", "shard")
    )
    slot = pmod(xxhash64(*keys), lit(slots)).cast("int")
    return unpack_rows(
        pack_rows(df, slot).join(broadcast(assignments), "key"),
        slot="key",
        shard="shard",
    )


def build_lookup_table(shards: Iterable[int], slots: int = SLOTS) -> list[int]:
    """Return the shard assigned to each slot. Per-shard slot counts differ by at most one.

    Slots are assigned round-robin, with each shard taking the first free slot in its preference
    list.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ConfigurationError(
            f"slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 1 <= len(shards) <= slots:
        raise ConfigurationError(
            f"there must be 1 to {slots} shards, not {len(shards)}"
        )

    preferences = {shard: _iter_preferred_slots(shard, slots) for shard in shards}
    assignments: dict[int, int] = {}
    for shard in islice(cycle(shards), slots):
        assignments[
            next(slot for slot in preferences[shard] if slot not in assignments)
        ] = shard
    return [assignments[slot] for slot in range(slots)]


def _iter_preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Iterate slots with a per-shard offset and stride. A prime size ensures all are visited."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1)
    return ((offset + i * (stride + 1)) % slots for i in range(slots))
