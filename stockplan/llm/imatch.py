"""Fingerprint texts by their telling words (I-Match).

Very common words say little about a text and very rare ones change with every typing error,
so only words in a band of inverse document frequency count. A text's distinct words in the
band are sorted and hashed. One hash breaks with a single changed word, so further hashes use
random subsets of the lexicon: a change that misses a subset leaves its hash as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.tables import stored
from stockplan.llm.words import plain_spaces, word_hashes

# Each subset keeps one in so many words of the lexicon. Large subsets (small numbers) tell near
# copies apart. Small ones hold only a few of a text's words, so they still match between texts
# that share half of them; the longer the text, the smaller the subset that does so.
SUBSETS = (1, 8, 16, 32, 64, 64, 64, 128, 128, 128, 256, 256, 256, 512, 512, 512)
# Repeated contents up to this number are sent to every task; more are joined by a shuffle.
MOST_SENT = 500_000
# Stands in every text and lexicon, so that each text has a row to count.
_ALWAYS = 0


def _terms(text: str) -> Column:
    return F.array_distinct(word_hashes(F.lower(plain_spaces(F.col(text)))))


def learn_lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.05, text_col: str = "text") -> DataFrame:
    """Hashes of the words (``term``) that occur in ``least_share`` to ``most_share`` of the
    distinct texts.

    Copies of a text count once, so a large group of them keeps its words in the band. A text of w
    distinct words can bring at most w / ``least_share`` words over the lower limit, averaged over
    the texts, so the lexicon has a bounded size whatever the number of texts, and may be broadcast.
    """
    content = F.xxhash64(F.coalesce(text_col, F.lit("")))
    repeated = docs.groupBy(content.alias("content")).agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = stored(repeated, "repeated-texts")
    groups, copies = repeated.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    texts = docs.count() - copies + groups
    # Each copy counts as its part of one text, which moves no text to another machine.
    shares = F.broadcast(repeated) if groups <= MOST_SENT else repeated
    rows = docs.select(_terms(text_col).alias("terms"), content.alias("content")).join(shares, "content", "left")
    rows = rows.select(F.explode("terms").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    counts = rows.groupBy("term").agg(F.round(F.sum("share")).cast("long").alias("n"))
    band = counts.where((F.col("n") >= max(2, least_share * texts)) & (F.col("n") <= most_share * texts))
    always = docs.sparkSession.range(1).select(F.lit(_ALWAYS).cast("long").alias("term"))
    return stored(band.select("term").union(always), "lexicon")


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``hashes`` for each distinct combination of keys in ``texts``.

    ``hashes`` has one number for each subset of the lexicon, null where the text has no word of
    the subset. In a text without any word of the lexicon all words count, by the same subsets.
    Null texts count as empty; an empty text has the first hash alone. Texts of equal words have equal hashes.
    """
    rows = texts.select(*keys, _terms(text_col).alias("terms_"))
    rows = rows.select(*keys, "terms_", F.explode(F.concat("terms_", F.array(F.lit(_ALWAYS).cast("long")))).alias("term"))
    # One row of each text carries all its words, for texts that have none in the lexicon.
    rows = rows.withColumn("terms_", F.when(F.col("term") == _ALWAYS, F.col("terms_")))
    found = rows.join(F.broadcast(lexicon), "term").groupBy(*keys)
    found = found.agg(F.collect_list("term").alias("found_"), F.first("terms_", ignorenulls=True).alias("terms_"))
    found = found.withColumn("found_", F.array_remove("found_", _ALWAYS))
    found = found.withColumn("sorted_", F.sort_array(F.when(F.size("found_") > 0, F.col("found_")).otherwise(F.col("terms_"))))

    def subset(i: int, one_in: int) -> Column:
        kept = F.filter("sorted_", lambda t: F.pmod(F.xxhash64(t, F.lit(i)), F.lit(one_in)) == 0) if one_in > 1 else F.col("sorted_")
        return F.transform(F.array(kept), lambda own: F.when(F.size(own) > 0, F.xxhash64(own)))[0]

    hashes = [subset(i, one_in) for i, one_in in enumerate(SUBSETS)]
    first = F.coalesce(hashes[0], F.xxhash64("sorted_"))
    return found.select(*keys, F.array(first, *hashes[1:]).alias("hashes"))


def fingerprint_string(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "-", "")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets of which either text has a word, 0 to 1."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    used = F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    same = F.filter(pairs, lambda p: p["a"] == p["b"])
    return F.when(F.size(used) > 0, F.size(same) / F.size(used)).otherwise(0.0)
