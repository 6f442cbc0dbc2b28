"""The text operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm import importance_quality, jaccard_join, language_id, license_notices, line_runs, piece_sampling
from stockplan.llm import secret_ledger, sequence_packing, shard_balance, warc_revisits
from stockplan.llm.license_notices import Notice
from stockplan.llm.tables import new_folder, stored
from stockplan.sources.tables import read_table

BASE_NOTICES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl"),
    Notice("all rights reserved", "reserved"),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("creative commons attribution", "cc-by"),
    Notice("licensed under the apache license version 2 0", "apache"),
    Notice("permission is hereby granted free of charge to any person", "mit"),
    Notice("redistribution and use in source and binary forms", "bsd"),
    Notice("subject to the terms of the mozilla public license", "mpl"),
)
SEQUENCE_TOKENS = 2048
SHARDS = 24
ARCHIVE_DATE = "2021-06-01T00:00:00Z"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices each document holds, exact or slightly misspelt."""
    found = license_notices.find_notices(read_table(spark, folder, "documents"), NOTICES)
    phrases = [n.phrase for n in BASE_NOTICES]
    base = F.filter("notices", lambda m: (m["errors"] == 0) & m["phrase"].isin(phrases))
    rows = found.withColumn("base", base)

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    closeness = F.transform("notices", lambda m: 1 - m["errors"] / F.length(m["phrase"]))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["word"]).alias("first_word"),
        F.array_max(F.col("base")["word"]).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
        "notices",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document, found with a ledger of its own for this run."""
    docs = read_table(spark, folder, "documents")
    found = secret_ledger.scan_versions(docs, new_folder(docs, "secret-ledger"))
    base = (secret_ledger.ASSIGN, secret_ledger.ACCESS, secret_ledger.HEX)

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base_spans = spans(F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in base])))
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in base],
        F.sha2(base_spans, 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal size, copies together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("content"),
    )
    docs = stored(docs, "document-sizes")
    groups = docs.groupBy("content").agg(F.sum("size").alias("size"))
    placed = shard_balance.balance_groups(groups, SHARDS, "content", "size")
    slotted = shard_balance.number_slots(docs.join(placed, "content"), "shard", "doc_id")
    return slotted.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and say what the archives hold."""
    pages = read_table(spark, folder, "pages")
    path = new_folder(pages, "archives")
    warc_revisits.write_archives(pages, path, ARCHIVE_DATE)
    heads = stored(warc_revisits.read_archives(spark, path).drop("payload"), "archive-headers")
    records = warc_revisits.resolve_revisits(heads)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_weights(spark: SparkSession, folder: str, docs: DataFrame) -> list[float]:
    """What tells documents that were labelled good and not toxic from all others."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return importance_quality.learn_weights(docs, trusted)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document reads like those that were labelled good and not toxic."""
    docs = read_table(spark, folder, "documents")
    return importance_quality.judge_documents(docs, quality_weights(spark, folder, docs))


def held_out(id_col: str = "doc_id") -> Column:
    """One document in four, which the language profiles do not learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.where(~held_out()))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    encoded = sequence_packing.encode_texts(docs, _tokenizer("word_bpe_49k.json"))
    pieces = sequence_packing.cut_pieces(encoded, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return sequence_packing.pack_pieces(stored(pieces, "pieces"), SEQUENCE_TOKENS, ("doc_id", "piece"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word runs are alike to 85 %."""
    return jaccard_join.link_texts(read_table(spark, folder, "documents"), n=4, percent=85)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of each document, with the length and digest of its decoded text."""
    model = _tokenizer("piece_bpe_32k.model")
    sampled = piece_sampling.sample_pieces(read_table(spark, folder, "documents"), model, seed=17)
    rows = sampled.withColumn("decoded", piece_sampling.decoded("pieces", model))
    return rows.select(
        "doc_id",
        "pieces",
        F.char_length("decoded").cast("long").alias("decoded_chars"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because a later one of at least five holds them too."""
    docs = read_table(spark, folder, "documents")
    known = new_folder(docs, "line-runs")
    line_runs.add_documents(docs, known, runs=line_runs.FANOUT)
    left = line_runs.drop_repeated_lines(docs, known)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
