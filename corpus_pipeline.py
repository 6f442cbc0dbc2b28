"""Turn a folder of documents into packed training sequences.

Each stage takes the documents that the stage before it kept. Its result is written to shared
storage before the next stage reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm import importance_quality, jaccard_join, language_id, queries, secret_ledger
from stockplan.llm.tables import new_folder, sent_if_few, stored
from stockplan.sources.tables import read_table

# Texts less like their language than this are in none of the languages learnt.
LEAST_LANGUAGE_SCORE = 0.3


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text. Decisions are made on the row itself, as ids
    may be null or repeated."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted ones."""
    weights = queries.quality_weights(spark, folder, docs)
    verdicts = importance_quality.judge_documents(whole_rows(docs), weights, id_col="row").select("row", "kept")
    return stored(verdicts, "verdicts").where("kept").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify_languages(whole_rows(docs), profiles, id_col="row", text_col="row.text")
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document"))
    rows = stored(numbered, "numbered-documents")
    groups = jaccard_join.link_texts(rows.select("row", "document.text"), id_col="row")
    groups = groups.join(rows.select("row", F.col("document.doc_id").alias("doc_id")), "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = groups.groupBy("component_id").agg(F.min_by("row", order).alias("row")).select("row")
    return rows.join(sent_if_few(stored(firsts, "kept")), "row", "left_semi").select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = secret_ledger.scan_versions(whole_rows(docs), new_folder(docs, "secret-ledger"), id_col="row")
    marked = found.select("row", secret_ledger.redacted("row.text", "secrets").alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return marked.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return queries.packed_sequences(spark, folder, docs)


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
