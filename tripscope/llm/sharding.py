"""Shards of near-equal bytes through a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, for good. Only the map from
slots to shards changes: it is drawn up from the bytes in each slot, stored with a
version, and edited when shards are added, removed or have grown apart. An edit
moves whole slots, and no more of them than it takes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents
from tripscope.session import work_folder

SLOTS = 4096
MAP_SCHEMA = "slot int, rows long, bytes long, shard int, first_row long"


def slot_of(*columns: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from a hash of the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, size: str = "size", slot: str = "virtual_slot") -> dict[int, tuple[int, int]]:
    """Rows and bytes of each slot that has any; at most as many as there are slots."""
    sums = records.groupBy(slot).agg(F.count("*").alias("n"), F.sum(size).alias("b"))
    return {r[slot]: (r["n"], r["b"]) for r in sums.collect()}


def balanced_map(sizes: dict[int, tuple[int, int]], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: each slot, largest first, goes to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, (0, 0))[1], s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, (0, 0))[1], shard))
    return placed


def rebalanced_map(
    old: dict[int, int], sizes: dict[int, tuple[int, int]], shards: int, tolerance: float = 0.02
) -> dict[int, int]:
    """Edit a map for other sizes or another number of shards.

    Slots of removed shards go to the emptiest shards. Then the fullest shard gives
    the emptiest one the largest slot that narrows the gap between them, until all
    are within ``tolerance`` of the mean or no single slot helps.
    """
    weight = {slot: sizes.get(slot, (0, 0))[1] for slot in old}
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in old.items():
        held[shard].add(slot) if shard < shards else homeless.append(slot)
    load = [sum(weight[s] for s in slots) for slots in held]
    for slot in sorted(homeless, key=lambda s: (-weight[s], s)):
        shard = load.index(min(load))
        held[shard].add(slot)
        load[shard] += weight[slot]
    mean = sum(load) / shards
    while max(load) > mean * (1 + tolerance) or min(load) < mean * (1 - tolerance):
        full, empty = load.index(max(load)), load.index(min(load))
        fitting = [s for s in held[full] if 0 < weight[s] < load[full] - load[empty]]
        if not fitting:
            break
        half = (load[full] - load[empty]) / 2
        slot = min(fitting, key=lambda s: (abs(weight[s] - half), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= weight[slot]
        load[empty] += weight[slot]
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def save_map(
    spark: SparkSession, path: str, version: int, placed: dict[int, int], sizes: dict[int, tuple[int, int]]
) -> None:
    """Store a new version of the map; an existing version is never overwritten.

    ``first_row`` is the place of the slot's first row within its shard.
    """
    rows, used = [], {}
    for slot, shard in sorted(placed.items()):
        n, size = sizes.get(slot, (0, 0))
        rows.append((slot, n, size, shard, used.get(shard, 0)))
        used[shard] = used.get(shard, 0) + n
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: a row per slot."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def with_shard(records: DataFrame, slot_map: DataFrame, order: list[str], slot: str = "virtual_slot") -> DataFrame:
    """``records`` with their ``shard`` and their gapless ``place`` in it, from 0.

    Rows are numbered within their slot, by ``order``, so the largest task has one
    slot's rows. The map has one row per slot and is broadcast.
    """
    from pyspark.sql import Window

    within = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    found = F.broadcast(slot_map.select(F.col("slot").alias("_slot"), "shard", "first_row"))
    numbered = records.withColumn("_within", within)
    return numbered.join(found, F.col(slot) == F.col("_slot")).select(
        *[numbered[c] for c in records.columns], "shard", (F.col("first_row") + F.col("_within")).alias("place")
    )


def document_records(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` in bytes (8 more than the text's), ``text_crc32`` and
    ``virtual_slot`` of each document. A null text has no bytes. The slot depends on
    id and text, so rows without an id spread as well; equal rows share a slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text")).alias("virtual_slot"),
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards of near-equal bytes."""
    records = document_records(read_documents(spark, folder))
    sizes = slot_sizes(records)
    path = work_folder(spark, "slot-map")
    save_map(spark, path, 1, balanced_map(sizes, shards), sizes)
    placed = with_shard(records, load_map(spark, path, 1), ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
