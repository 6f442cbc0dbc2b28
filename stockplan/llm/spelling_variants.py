"""Group rare spellings of words under the common spelling they are one letter away from.

One inserted, deleted or replaced letter changes the multiset of a word's letters in at most two
places. So letters are dealt into ``PARTS`` parts: at most two of them differ, and the words agree
in all others. Each choice of ``PARTS - 2`` parts is a signature of a word, and near words share at
least one. The edit also leaves the front half or the back half of the word alone, which is joined
to the signature to keep anagrams apart. Words that share a signature are compared letter by
letter, so only near words remain, and none is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.tables import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_COMMONER = 10
PARTS = 4
# Distinct words that a task counts before it hands its counts on.
_WORDS_HELD = 200_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of letters occurs in all texts: ``word`` and ``n``.

    Letters are A to Z, of which case is ignored, and U+00C0 to U+00FF as they are. Null texts
    have no words. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = re.compile("[a-zÀ-ÿ]+"), Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes have only A to Z in another case.
                counts.update(letters.findall(text.as_py().encode().lower().decode()))
                if len(counts) >= _WORDS_HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word of ``words`` (columns ``word``, each once, and ``n``) that has enough
    letters and occurs often enough: ``word, form, root, n, n_near, form_n``.

    Near words differ by one inserted, deleted or replaced letter; ``n_near`` counts them. A
    word's ``form`` is its most frequent near word (ties: the first in code-point order) if that
    is at least ``TIMES_COMMONER`` times as frequent, else null. ``root`` is where forms of forms
    end, or the word itself. Null words are left out, other columns ignored. An empty table gives
    an empty result. ``least_letters`` may not be below 2.
    """
    enough = (F.char_length("word") >= least_letters) & (F.col("n") >= least_count)
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).where(enough), "words")
    pairs = _near_pairs(words)
    sides = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    near = pairs.select(F.explode(sides).alias("side")).select("side.a.word", F.col("side.b").alias("other"))
    first = F.struct((-F.col("other.n")).alias("minus_n"), F.col("other.word").alias("word"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(first).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    common = -F.col("best.minus_n") >= TIMES_COMMONER * F.col("n")
    formed = found.select(
        "word", "n", "n_near", F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n")
    )
    formed = stored(formed, "forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of near words once, as structs ``a`` and ``b`` of ``word`` and ``n``."""
    size = F.char_length("word")
    letters = F.array_sort(F.split("word", ""))

    def part(i: int) -> Column:
        return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == i), "").alias(f"part{i}")

    dealt = words.select(F.struct("word", "n").alias("own"), "word", size.alias("size"), *map(part, range(PARTS)))

    def signatures(size: Column) -> Column:
        """Of a word as one among words of ``size`` letters, its own number or one less."""
        half = F.floor(size / 2).cast("int")
        ends = (F.substring("word", F.lit(1), half), F.substring("word", half - size, size - half))
        chosen = combinations([f"part{i}" for i in range(PARTS)], PARTS - 2)
        return F.array(*[F.xxhash64(F.lit(i), size, end, *c) for c in chosen for i, end in enumerate(ends)])

    # Which parts were chosen need not be told apart: two words with equal letters in different
    # parts merely are compared for nothing.
    same = dealt.select("own", F.explode(signatures(F.col("size"))).alias("signature"))
    longer = dealt.select("own", F.explode(signatures(F.col("size") - 1)).alias("signature"))
    shorter = same.select(F.col("own").alias("a"), "signature")
    others = same.withColumn("longer", F.lit(False)).unionByName(longer.withColumn("longer", F.lit(True)))
    others = others.select(F.col("own").alias("b"), "signature", "longer")
    near = F.levenshtein("a.word", "b.word", 1) == 1
    once = F.col("longer") | (F.col("a.word") < F.col("b.word"))
    return shorter.join(others, "signature").where(once & near).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's ``root`` until it leads no further. Each step leads to a more frequent
    word, so there are no circles, and each round doubles the steps taken."""
    while True:
        forms = stored(forms, "roots")
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = forms.join(onward, "root", "left")
        if followed.where("onward IS NOT NULL").isEmpty():
            return forms
        forms = followed.select("word", F.coalesce("onward", "root").alias("root"))
