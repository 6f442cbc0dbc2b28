"""Link texts whose sets of word n-grams are alike, and find the groups that the links form.

Two texts can only be alike if they share enough n-grams in the prefixes of their sets, taken in
one order that puts rare n-grams first. The longer the prefixes, the more they must share. Each
text gets the prefix length at which its estimated work is least: a text full of common phrases
gets a longer prefix and needs more matches before anything is verified.

Texts with equal sets are one. Near copies are first compared with one text of their group, so a
group of k copies takes about k comparisons. Only texts not connected by then are compared in
pairs, so no link between groups is lost. Sizes are compared in whole numbers, without rounding.

Many texts can share a passage and yet not be alike. A pair only becomes a candidate if its parity
bits allow it: n-grams are dealt into slots, each with one bit that says whether it holds an odd
number. Every slot whose bits differ has an n-gram that only one of the texts holds, so the count
of these never exceeds the true difference and no alike pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.tables import delete_stored, few_rows_at_once, giving_back, map_texts, sent_if_few, sliced, stored

# N-grams are counted in so many slots; the table goes to every task.
SLOTS = 1 << 19
# Work of verifying one candidate, in prefix entries looked up.
VERIFY_COST = 20
MOST_MATCHES = 8
# 64-bit words of parity bits for each text.
PARITY_WORDS = 8

_GENERATOR = np.random.Generator(np.random.PCG64(11))
_BYTES = _GENERATOR.integers(0, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of all words if there are fewer."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = _BYTES[data[inside]]
    firsts = np.cumsum(ends - starts) - (ends - starts)
    place = np.arange(len(letters)) - np.repeat(firsts, ends - starts)
    words = _mix(np.add.reduceat(_mix(letters + place.astype(np.uint64) * _STEP), firsts))
    n = min(n, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mix(runs * _STEP + words[i : len(words) - n + 1 + i])
    return np.unique(runs)


def _parity(own: np.ndarray) -> np.ndarray:
    """One bit per slot: whether an odd number of the n-grams falls into it."""
    slots = (own >> np.uint64(32)) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _count_slots(docs: DataFrame, n: int, text_col: str) -> np.ndarray:
    """How often the n-grams of each slot occur, over all texts."""

    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in sliced(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(counts, (shingles(text or "", n) % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "slot long, n long")
    with few_rows_at_once(docs.sparkSession):
        total = parts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[total["slot"].to_numpy()] = total["n"].to_numpy()
    # What an ordinary slot holds says nothing about one n-gram in it.
    return np.maximum(counts - int(np.median(counts)), 1).astype(np.int32)


def _sketches(docs: DataFrame, n: int, percent: int, counts: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per text: set size, two sums that equal sets share, its parity bits, and its prefix,
    rarest first."""

    def setup():
        def sketch(texts: list[str]) -> tuple[list, ...]:
            rows = []
            for text in texts:
                own = shingles(text, n)
                size = len(own)
                if not size:
                    rows.append((0, 0, 0, 0, 0, [], []))
                    continue
                common = counts[(own % np.uint64(SLOTS)).astype(np.int64)]
                order = np.lexsort((own, common))
                shared = -(-percent * size // 100)  # an alike text shares at least so many
                most = min(MOST_MATCHES, shared)
                entries = np.cumsum(common[order[: size - shared + most]].astype(np.int64))[size - shared :]
                matches = np.arange(1, most + 1)
                # Each candidate uses up as many entries as it needs matches.
                needed = 1 + int(np.argmin(entries * (1 + VERIFY_COST / matches)))
                prefix = own[order[: size - shared + needed]].view(np.int64)
                sums = (own.sum(dtype=np.uint64), _mix(own + _STEP).sum(dtype=np.uint64))
                rows.append((size, *(int(s.view(np.int64)) for s in sums), needed, size - shared + 1, _parity(own), prefix))
            return tuple(zip(*rows)) if rows else ((),) * 7

        return sketch

    columns = "n_shingles long, sum_a long, sum_b long, needed int, base int, parity array<long>, prefix array<long>"
    return map_texts(docs, setup, columns, id_col, text_col)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are alike. Only the sets of ``a`` move to those of ``b``."""
    pairs = stored(pairs, "pairs")
    ends = stored(pairs.select(F.col("b").alias("id")).distinct(), "pair-ends")
    of_a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")).join(sent_if_few(pairs), "a")
    of_b = sets.join(sent_if_few(ends), "id", "left_semi").select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = of_a.join(of_b, "b")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    both = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).cast("long").alias("sizes"))
    return stored(both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b"), "alike")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for each end of ``links``
    (``a``, ``b``). Every round takes each id to the smallest component next to it and then to
    that one's own, so the rounds grow with the logarithm of a chain's length."""
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    found = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearest = found.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = found.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = nearest.join(jump, "next", "left").select("id", "old", F.least("next", "beyond").alias("component"))
        moved = stored(moved, "components")
        found = moved.select("id", "component")
        if moved.where("old <> component").isEmpty():
            return found


def link_texts(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id (a whole number), ``n_shingles`` and ``component_id``.

    Texts are linked if their sets of ``n``-word runs share ``percent`` % or more of their
    union; A-Z count as a-z, and a text of fewer words is one run. ``component_id`` is the smallest
    id reachable by links. Texts without words, null ones included, link with nothing. Rows that
    repeat an id are linked by any of their texts.
    """
    counts = _count_slots(docs, n, text_col)
    sketches = stored(_sketches(docs, n, percent, counts, id_col, text_col).withColumnRenamed(id_col, "id"), "sketches")
    heads = stored(sketches.drop("prefix"), "heads")
    classes = heads.where("n_shingles > 0").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("id").alias("class"))
    members = heads.select("id", "n_shingles", "sum_a", "sum_b").join(classes, ["n_shingles", "sum_a", "sum_b"], "left")
    members = stored(members.select("id", "n_shingles", F.coalesce("class", "id").alias("class")), "classes")
    one_each = stored(members.where("n_shingles > 0").select(F.col("class").alias("id")).distinct(), "one-of-each")

    # Most n-grams occur in one text only. To find the others, each entry is shuffled once, as its
    # n-gram, its text and one small number for how many matches the text and the entry ask for.
    firsts = sketches.join(sent_if_few(one_each), "id", "left_semi")
    level = F.greatest(F.lit(1), F.col("at") - F.col("base") + 2)  # matches needed before this entry counts
    entries = firsts.select("id", "needed", "base", F.posexplode("prefix").alias("at", "token"))
    dealt = entries.select("token", "id", (F.col("needed") * 16 + level).cast("int").alias("asks")).repartition("token")
    hubs = dealt.groupBy("token").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.min("asks").alias("least"))
    entries = dealt.join(hubs.where("hub < last").drop("last"), "token").select(
        "token", "id", "hub", *[F.floor(F.col(c) / 16).cast("int").alias(name) for c, name in (("asks", "needed"), ("least", "least"))],
        (F.col("asks") % 16).alias("level"),
    )
    entries = stored(entries, "entries")
    delete_stored(sketches)

    # A pair needs as many matches as the less demanding of its texts. So a text can be in a pair
    # that needs m only if m of its entries count there and have a text that is content with m.
    counts_from = F.greatest("level", "least")
    enough = [F.count_if(counts_from <= m) >= m for m in range(1, MOST_MATCHES + 1)]
    enough = stored(entries.groupBy("id").agg(reduce(or_, enough).alias("enough")).where("enough").select("id"), "to-verify")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sent_if_few(enough), "id", "left_semi")
    sets = stored(map_texts(texts, lambda: lambda t: [[shingles(x, n).view(np.int64) for x in t]], "shingles array<long>", "id"), "sets")

    to_hub = entries.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    best = to_hub.groupBy("id").agg(F.max(F.struct("n", -F.col("hub"))).alias("best"))
    star = _verified(best.select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")), sets, percent)
    joined = connected_components(star)

    # Entries of n-grams that occur in several groups as they are joined so far.
    open_entries = entries.drop("hub", "least").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = open_entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    words = [f"parity_{i}" for i in range(PARITY_WORDS)]
    parity = heads.join(one_each, "id", "left_semi").select(
        "id", F.col("n_shingles").cast("int").alias("size"), *[F.get("parity", F.lit(i)).alias(word) for i, word in enumerate(words)]
    ).distinct()
    open_entries = stored(open_entries.join(mixed.select("token"), "token", "left_semi").join(parity, "id"), "open-entries")
    a, b = open_entries.alias("a"), open_entries.alias("b")
    apart = sum((F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}"))) for word in words), F.lit(0))
    needed = F.least("a.needed", "b.needed")
    alike = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & (F.greatest("a.level", "b.level") <= needed)
        & ((100 + percent) * apart <= (100 - percent) * (F.col("a.size") + F.col("b.size")))
    )
    matches = a.join(b, alike).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), needed.alias("needed"))
    pairs = matches.groupBy("a", "b", "needed").agg(F.count("*").alias("n")).where("n >= needed").select("a", "b")
    links = star.union(_verified(pairs, sets, percent))

    components = connected_components(links).withColumnRenamed("id", "class")
    found = members.join(components, "class", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class").alias("component_id"))
