"""Keep documents that read more like trusted text than like the raw corpus.

Words and pairs of words are hashed into a fixed number of features. The trusted documents and the whole
corpus each give a multinomial distribution over them, and a document's score is the mean
logarithm of the ratio between the two. Everything is a Spark expression; the model is one
number for each feature, however large the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.words import ngrams, plain_spaces, word_hashes

FEATURES = 8192
# A document must score at least this.
LEAST_SCORE = -0.03


def feature(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(FEATURES)).cast("int")


def _runs_up_to(hashes: str, n: int) -> Column:
    return F.concat(*[ngrams(hashes, k) for k in range(1, n + 1)])


def learn_weights(
    docs: DataFrame,
    trusted: DataFrame,
    most_trusted: int = 20_000,
    prior: float = 1.0,
    n: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[float]:
    """The log ratio of each feature's probability in trusted documents and in all of ``docs``.

    ``trusted`` has the ids of trusted documents; if there are more than ``most_trusted``, those
    with the smallest hashes stand for them. The corpus distribution counts every document.
    N-grams are all runs of 1 to ``n`` words. For each trusted n-gram, ``prior`` more are spread
    like the corpus, so no weight is below log(prior / (1 + prior)) and a score means the same
    for tables of any size. Without trusted text all weights are 0.
    """
    ids = trusted.select(F.col(id_col).alias("trusted")).dropna().distinct()
    chosen = F.broadcast(ids.orderBy(F.xxhash64("trusted"), "trusted").limit(most_trusted))
    rows = docs.select(F.col(id_col).alias("id"), plain_spaces(F.col(text_col)).alias("spaced"))
    marked = rows.join(chosen, F.col("id") == F.col("trusted"), "left").withColumn("trusted", F.col("trusted").isNotNull().cast("long"))
    found = marked.select("trusted", word_hashes(F.col("spaced")).alias("hashes"))
    found = found.select("trusted", F.explode(_runs_up_to("hashes", n)).alias("ngram"))
    counts = (
        found.groupBy(feature(F.col("ngram")).alias("feature"))
        .agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
        .collect()
    )
    raw, target = sum(r.raw for r in counts), sum(r.trusted for r in counts)
    weights = [0.0] * FEATURES
    for row in counts if target else []:
        ratio = (row.trusted / target) / (row.raw / raw)
        weights[row.feature] = math.log((ratio + prior) / (1 + prior))
    return weights


def with_repeated_words(rows: DataFrame, runs: str) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in runs of three that a text holds twice or
    more. ``runs`` has the hashes of a text's runs in order."""
    # Equal runs stand side by side once sorted. Sorting them with their places is slower than
    # sorting bare numbers, so where few runs repeat, only those are sorted with their places.
    rows = rows.withColumn("sorted_", F.sort_array(runs))
    twice = F.array_distinct(F.filter("sorted_", lambda run, i: F.coalesce(F.get("sorted_", i + 1) == run, F.lit(False))))
    rows = rows.withColumn("twice_", F.when(F.size(F.array_distinct(runs)) < F.size(runs), twice))
    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    few = F.filter(placed, lambda own: F.array_contains("twice_", own["run"]))
    placed = F.when(F.size("twice_") <= 16, F.sort_array(few)).when(F.size("twice_") > 16, F.sort_array(placed))
    rows = rows.withColumn("placed_", placed)

    def repeated(own: Column, i: Column) -> Column:
        after = F.coalesce(F.get("placed_", i + 1)["run"] == own["run"], F.lit(False))
        return after | F.coalesce(F.get("placed_", i - 1)["run"] == own["run"], F.lit(False))

    repeats = F.sort_array(F.transform(F.filter("placed_", repeated), lambda own: own["at"]))
    # Each repeated run adds the words that the one before it does not cover.
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda sofar, at: F.struct((sofar["n"] + F.least(F.lit(3), at - sofar["last"])).alias("n"), at.alias("last")),
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("placed_", "sorted_", "twice_")


def judge_documents(
    docs: DataFrame,
    weights: list[float],
    least_score: float = LEAST_SCORE,
    n: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than half of its words
    lie in repeated runs of three. Others are kept if the mean weight of their n-grams is
    ``least_score`` or more. Null and empty texts have counts of 0 and fail. Repeated rows are
    judged alike. ``weights`` and ``n`` belong together, see ``learn_weights``.

    Store the result before you filter it: the planner would copy these expressions into the
    filter, once for each use.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        plain_spaces(F.col(text_col)).alias("spaced_"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines_"),
    )
    rows = rows.select(
        id_col,
        "n_symbols",
        F.length(F.replace("spaced_", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
        word_hashes(F.col("spaced_")).alias("hashes_"),
    )
    rows = rows.select(
        "*",
        F.size("hashes_").cast("long").alias("n_words"),
        ngrams("hashes_", 3).alias("runs_"),
        _runs_up_to("hashes_", n).alias("grams_"),
    )
    table = F.lit(weights)
    total = F.aggregate("grams_", F.lit(0.0), lambda sum_, gram: sum_ + F.get(table, feature(gram)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        with_repeated_words(rows, "runs_")
        .withColumn("score", F.coalesce(F.try_divide(total, F.size("grams_")), F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
        .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
    )
