"""Deal groups of rows that must stay together into shards of nearly equal size.

Karmarkar-Karp differencing: each group starts as a partition of its own, with its size in one
shard and nothing in the others. The two partitions with the largest spread between their
fullest and emptiest shard are combined over and over, the fullest shards of one with the
emptiest of the other, until one partition is left. Blocks of groups are differenced in
parallel; each leaves one partition, and these are differenced in turn, many to a task, until one
is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.llm.tables import stored


def difference(sizes: Sequence[Sequence[int]], shards: int) -> list[list[int]]:
    """Combine partitions, given as their sizes by bin (missing bins are empty). Returns the
    shard of each bin of each partition. Equal spreads are combined in the order given."""
    if not sizes:
        return []
    heap = []
    for i, own in enumerate(sizes):
        bins = sorted([(size, ((i, b),)) for b, size in enumerate(own)], reverse=True)
        bins += [(0, ())] * (shards - len(bins))
        heap.append((bins[-1][0] - bins[0][0], i, bins))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # Members are nested pairs, so that combining does not copy them.
        bins = [(x + y, (m, n) if m and n else m or n) for (x, m), (y, n) in zip(a, reversed(b))]
        bins.sort(key=lambda s: -s[0])
        heapq.heappush(heap, (bins[-1][0] - bins[0][0], made, bins))
        made += 1
    shard_of = [[0] * len(own) for own in sizes]
    for shard, (_, members) in enumerate(heap[0][2]):
        pending = [members]
        while pending:
            item = pending.pop()
            if item and isinstance(item[0], int):
                shard_of[item[0]][item[1]] = shard
            else:
                pending.extend(item)
    return shard_of


def balance_groups(
    groups: DataFrame, shards: int, key: str, size: str, block_rows: int = 20_000, fan_in: int = 1_000
) -> DataFrame:
    """``key`` and ``shard`` (from 0) of each row of ``groups``, which has one row per group.

    Groups are dealt by a hash of their key into blocks of about ``block_rows``. The blocks'
    partitions are then combined, ``fan_in`` of them in one task. A group
    larger than a shard's fair part makes its shard larger; the others stay near equal. An
    empty table gives an empty result.
    """
    blocks = max(1, round(groups.count() / block_rows))

    def bins(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "key"], ascending=False)
        found = difference([[s] for s in block["size"].tolist()], shards)
        return block.assign(bin=[own[0] for own in found])

    of_key = groups.schema[key].dataType.simpleString()
    dealt = groups.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), F.col(key).alias("key"), F.col(size).cast("long").alias("size")
    )
    binned = dealt.groupBy("block").applyInPandas(bins, f"block long, key {of_key}, size long, bin int")
    binned = stored(binned, "shard-bins")
    placed = binned.groupBy("block", "bin").agg(F.sum("size").alias("size"))
    placed = placed.select("block", "bin", "size", F.col("block").alias("part"), F.col("bin").alias("shard"))
    while blocks > 1:
        placed = stored(_combined(placed, shards, fan_in), "shard-parts")
        blocks = -(-blocks // fan_in)
    return binned.join(placed.select("block", "bin", "shard"), ["block", "bin"]).select(F.col("key").alias(key), "shard")


def _combined(placed: DataFrame, shards: int, fan_in: int) -> DataFrame:
    """Difference the partitions ``part`` that stand next to each other into one."""

    def combine(bins: pd.DataFrame) -> pd.DataFrame:
        wide = bins.pivot(index="part", columns="shard", values="size").reindex(columns=range(shards)).fillna(0).astype("int64")
        found = pd.DataFrame(difference(wide.to_numpy().tolist(), shards), index=wide.index)
        return bins.assign(into=[found.at[part, shard] for part, shard in zip(bins["part"], bins["shard"])])

    whole = F.floor(F.col("part") / fan_in).cast("long")
    sums = placed.groupBy("part", "shard").agg(F.sum("size").alias("size")).withColumn("whole", whole)
    into = sums.groupBy("whole").applyInPandas(combine, "part long, shard int, size long, whole long, into int")
    joined = placed.join(into.select("part", "shard", "whole", "into"), ["part", "shard"])
    return joined.select("block", "bin", "size", F.col("whole").alias("part"), F.col("into").alias("shard"))


def number_slots(rows: DataFrame, shard: str, order: str, parts: int = 256) -> DataFrame:
    """Add ``slot``, which counts the rows of each shard from 0 without gaps.

    A shard's rows are numbered in ``parts`` parts at once, by a hash of ``order``; the parts'
    sizes then say where each begins. Repeated rows get slots of their own.
    """
    parted = rows.withColumn("part_", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    sizes = parted.groupBy(shard, "part_").agg(F.count("*").alias("n_"))
    before = Window.partitionBy(shard).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "part_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("start_"))
    own = F.row_number().over(Window.partitionBy(shard, "part_").orderBy(order)) - 1
    numbered = parted.withColumn("own_", own).join(starts, [shard, "part_"])
    return numbered.withColumn("slot", F.col("start_") + F.col("own_")).drop("part_", "start_", "own_")
