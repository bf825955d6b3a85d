"""Sharding through virtual slots.

A record's hash puts it into one of thousands of fixed slots, for good.  A small
map says which shard holds each slot.  Shards are balanced, added and removed by
editing the map: only the records of the slots that move are rewritten.  Every
edit is a new version, so writers and readers can name the layout they use."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators.numbering import number_rows
from stowline.session import path_exists

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """``shards[s]`` is the shard that holds slot ``s``."""

    version: int
    shards: tuple[int, ...]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Add this version to the maps stored in ``folder``; a version that
        is there already is an error."""
        rows = [(slot, shard) for slot, shard in enumerate(self.shards)]
        frame = spark.createDataFrame(rows, "slot int, shard int").coalesce(1)
        frame.write.mode("error").parquet(f"{folder}/version={self.version}")

    @staticmethod
    def load(spark: SparkSession, folder: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
        return SlotMap(version, tuple(r.shard for r in rows))

    @staticmethod
    def latest(spark: SparkSession, folder: str) -> SlotMap | None:
        """The last version in ``folder``, None if there is none."""
        if not path_exists(spark, folder):
            return None
        return SlotMap.load(spark, folder, spark.read.parquet(folder).agg(F.max("version")).first()[0])


def plan_slots(slot_bytes: np.ndarray, shards: int) -> SlotMap:
    """A first map: slots by falling size, each to the shard that is lightest so far."""
    placed = [0] * len(slot_bytes)
    load = [(0, shard) for shard in range(shards)]
    for slot in np.argsort(-slot_bytes, kind="stable"):
        size, shard = load[0]
        placed[slot] = shard
        heapq.heapreplace(load, (size + int(slot_bytes[slot]), shard))
    return SlotMap(1, tuple(placed))


def rebalance(old: SlotMap, slot_bytes: np.ndarray, shards: int) -> SlotMap:
    """The next version of ``old`` for ``shards`` shards and new slot sizes.

    Slots leave shards that are gone or hold more than an even share, largest
    fitting slot first, for the lightest shard; all others stay."""
    placed = np.array(old.shards)
    load = np.bincount(placed, weights=slot_bytes, minlength=max(shards, placed.max() + 1))
    share = slot_bytes.sum() / shards
    moving = []
    for shard in range(len(load)):
        for slot in sorted(np.flatnonzero(placed == shard), key=lambda s: (-slot_bytes[s], s)):
            if shard >= shards or load[shard] - slot_bytes[slot] >= share:
                load[shard] -= slot_bytes[slot]
                moving.append(slot)
    for slot in sorted(moving, key=lambda s: (-slot_bytes[s], s)):
        placed[slot] = int(np.argmin(load[:shards]))
        load[placed[slot]] += slot_bytes[slot]
    return SlotMap(old.version + 1, tuple(int(s) for s in placed))


def with_slots(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32`` and
    ``virtual_slot``.  The slot follows id and content, so rows that share an
    id still spread."""
    content = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    crc = F.crc32(content)
    return docs.select(
        docs[id_col].alias("doc_id"),
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.xxhash64(docs[id_col], crc), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(slotted: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Bytes per slot: one number per slot reaches the driver, whatever the table's size."""
    sizes = np.zeros(slots, dtype=np.int64)
    for slot, size in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def assign_shards(slotted: DataFrame, slot_map: SlotMap) -> DataFrame:
    """``slotted`` with ``shard`` and ``slot``, the record's place in its
    shard, counted from 0 without gaps.

    Empty tables give no rows; repeated rows get places of their own."""
    lookup = F.array(*(F.lit(s) for s in slot_map.shards))
    placed = slotted.withColumn("shard", F.element_at(lookup, F.col("virtual_slot") + 1))
    numbered = number_rows(placed, ["shard", "virtual_slot", "doc_id", "text_crc32"], 0, "place")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return (
        numbered.join(F.broadcast(first), "shard")  # one row per shard
        .withColumn("slot", F.col("place") - F.col("first"))
        .drop("place", "first")
    )
