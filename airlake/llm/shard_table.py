"""Placement of rows on shards by a permutation-filled lookup table.

The table has a prime number of slots. Each shard has its own order of
preference over all slots, and shards take turns claiming their best free slot,
so each gets an equal share. A row's key hashes to a slot. When a shard is added
or removed, most slots keep their owner, and so most rows stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the owning shard for each of ``slots`` slots (a prime number)."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 3 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number above 2")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        i = turn % len(shards)
        while owner[place[i]] >= 0:
            place[i] = (place[i] + step[i]) % slots
        owner[place[i]] = i
    return owner


def slot_table(spark, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (``slot``, ``shard``); its size depends on ``slots`` alone."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    )


def key_slot(*keys: Column, slots: int = SLOTS) -> Column:
    """Slot of a row by the hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots).cast("long")).cast("int")


def place_rows(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Return ``keys``, ``slot`` and ``shard`` for every row.

    Equal keys always share a shard, and nulls count as a value. The lookup is a
    broadcast of the slot table, so no row moves.
    """
    placed = rows.select(*keys, key_slot(*map(F.col, keys), slots=slots).alias("slot"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(*keys, "slot", "shard")
