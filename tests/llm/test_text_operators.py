"""The text operators on small tables built here, with nulls, empty texts, repeated rows, empty
tables and clashing column names. Texts, credentials and pages are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockplan.llm import imatch, importance_quality, jaccard_join, language_id, license_notices, piece_sampling, queries
from stockplan.llm import secret_ledger, sequence_packing, shard_balance, tables, warc_revisits
from stockplan.llm.license_notices import Notice

COLUMNS = "doc_id long, text string, ids string, score string, word string"


def table(spark, texts):
    """Rows with ids from 0, and columns named like those that the operators make."""
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def test_notices_are_found_exactly_and_misspelt(spark):
    notices = (Notice("cc by", "cc-by"), Notice("general public license", "gpl"))
    texts = ["CC-BY or cc  by", "a genral public licence", "General\nPublic License", "ccby", None, "", "CC-BY or cc  by"]
    rows = {r.doc_id: r for r in license_notices.find_notices(table(spark, texts), notices).collect()}
    found = {i: [(m.label, m.errors, m.word, texts[i][m.start : m.end]) for m in r.notices] for i, r in rows.items()}
    assert found[0] == [("cc-by", 0, 0, "CC-BY"), ("cc-by", 0, 3, "cc  by")] == found[6]
    assert [m[0] for m in found[1]] == ["gpl"] and found[1][0][1] == 2
    assert found[2] == [("gpl", 0, 0, "General\nPublic License")]
    assert found[3] == found[4] == found[5] == [] and rows[4].n_words == 0
    assert license_notices.find_notices(table(spark, []), notices).count() == 0


def test_each_misspelt_notice_in_a_row_is_found():
    # Misspelt on purpose, for the test.
    text = "genral public licence general public licence genral public license"
    finder = license_notices._Finder((Notice("general public license", "gpl"),), 0.1)
    _, [found] = finder([text])
    assert [(m["errors"], m["word"]) for m in found] == [(2, 0), (1, 3), (1, 6)]


def test_ledger_scans_contents_once_for_each_rule(spark, scratch):
    key = "password = 'hunter2hunter2'"
    docs = table(spark, [f"é {key}", f"é {key}", None, "", "token: token: abcdefgh", "AKIA" + "A" * 16])
    ledger = f"{scratch}/ledger"
    first = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_ledger.scan_versions(docs, ledger, [secret_ledger.ASSIGN]).collect()}
    assert first == {0: [("assign", 2, 28)], 1: [("assign", 2, 28)], 2: [], 3: [], 4: [], 5: []}
    assert spark.read.parquet(ledger).count() == 4  # distinct contents, null as empty
    rules = [secret_ledger.ASSIGN, secret_ledger.ACCESS]
    second = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_ledger.scan_versions(docs, ledger, rules).collect()}
    assert second == first | {5: [("access", 0, 20)]}
    scans = spark.read.parquet(ledger).select(F.explode("rules")).collect()
    assert Counter(r[0] for r in scans) == {"assign@1": 4, "access@1": 4}
    secret_ledger.scan_versions(docs, ledger, rules)
    assert spark.read.parquet(ledger).count() == 8  # nothing left to scan
    assert secret_ledger.scan_versions(table(spark, []), f"{scratch}/none").count() == 0
    spans = [{"start": 2, "end": 6}, {"start": 4, "end": 8}]
    assert secret_ledger._redact("a 123456 b", spans) == "a [SECRET] b"


def test_fingerprints_are_equal_for_equal_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    texts += [texts[0], texts[1] + " unseen", None, "", "zz"]
    docs = table(spark, texts)
    lexicon = imatch.learn_lexicon(docs, least_share=0.02, most_share=0.5)
    prints = {r.doc_id: r.hashes for r in imatch.fingerprint_texts(docs, lexicon, ["doc_id"]).collect()}
    assert len(prints) == len(texts)
    assert prints[0] == prints[60] != prints[2]
    assert prints[1] == prints[61]  # a word outside the lexicon changes nothing
    assert prints[62] == prints[63] != prints[64]
    pair = spark.createDataFrame([(prints[0], prints[60], prints[2])], "a array<long>, b array<long>, c array<long>")
    same, other = pair.select(imatch.likeness(F.col("a"), F.col("b")), imatch.likeness(F.col("a"), F.col("c"))).first()
    assert same == 1.0 and other < 0.5
    empty = table(spark, [])
    assert imatch.fingerprint_texts(empty, imatch.learn_lexicon(empty), ["doc_id"]).count() == 0


def test_a_large_group_of_copies_keeps_its_words_in_the_lexicon(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=60)) for _ in range(60)]
    docs = table(spark, texts)
    copied = table(spark, texts + texts[:1] * 90)
    lexicons = [imatch.learn_lexicon(d, least_share=0.02, most_share=0.5) for d in (docs, copied)]
    assert {r.term for r in lexicons[0].collect()} == {r.term for r in lexicons[1].collect()}


def test_texts_without_a_word_of_the_lexicon_match_after_an_edit(spark):
    words = [f"rare{i}" for i in range(300)]
    docs = table(spark, [" ".join(words), " ".join([*words[:-1], "edited"])])
    nothing = imatch.learn_lexicon(docs.limit(0))
    first, second = [r.hashes for r in imatch.fingerprint_texts(docs, nothing, ["doc_id"]).orderBy("doc_id").collect()]
    pair = spark.createDataFrame([(first, second)], "a array<long>, b array<long>")
    assert 0.5 < pair.select(imatch.likeness(F.col("a"), F.col("b"))).first()[0] < 1


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    rng = random.Random(2)
    rows = [(i, f"g{i % 300}", rng.randint(1, 5000)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, g string, size long")
    groups = docs.groupBy("g").agg(F.sum("size").alias("size"))
    placed = shard_balance.balance_groups(groups, 6, "g", "size", block_rows=50, fan_in=2)
    out = shard_balance.number_slots(docs.join(placed, "g"), "shard", "doc_id", parts=4).collect()
    sizes, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shard_of[r.g].add(r.shard)
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert shard_balance.balance_groups(groups.where("size < 0"), 6, "g", "size").count() == 0
    assert shard_balance.difference([], 3) == []


def test_archives_store_each_payload_once(spark, scratch):
    large = "<p>é</p>" * 200
    pages = [(1, "http://a", large), (2, None, large), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None), (9, "u", large)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc_revisits.write_archives(docs, f"{scratch}/a", "2021-06-01T00:00:00Z")
    records = warc_revisits.read_archives(spark, f"{scratch}/a")
    payloads = {r.page_id: r.payload and r.payload.decode() for r in records.collect()}
    assert payloads == {1: None, 2: None, 3: "small", 4: "small", 5: b"", 9: large}
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc_revisits.resolve_revisits(records).collect()}
    assert found[1] == found[2] == ("revisit", 9, len(large.encode()))
    assert found[9] == ("response", None, len(large.encode())) and found[5] == ("response", None, 0)
    warc_revisits.write_archives(docs.limit(0), f"{scratch}/none", "2021-06-01T00:00:00Z")
    assert warc_revisits.read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_keep_the_payloads_of_pages_that_share_an_id(spark, scratch):
    large, own = "<p>é</p>" * 200, "<p>x</p>" * 300
    pages = [(1, large), (1, own), (9, large), (9, own[8:]), (2, large), (2, large), (None, large), (None, "a")]
    docs = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string")
    warc_revisits.write_archives(docs, f"{scratch}/a", "2021-06-01T00:00:00Z")
    records = warc_revisits.read_archives(spark, f"{scratch}/a")
    held = {r.payload.decode() for r in records.collect() if r.payload is not None}
    assert held == {html for _, html in pages}
    found = warc_revisits.resolve_revisits(records).collect()
    assert len(found) == len(pages)
    assert sorted((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == [(1, 9), (2, 9), (2, 9)]


def test_long_repetitive_texts_take_linear_time():
    # Notices, some misspelt, and the beginning of a token again and again, made up for the test.
    finder = license_notices._Finder((Notice("general public license", "gpl"),), 0.1)
    started = time.process_time()
    _, [found] = finder(["general public licence " * 40_000])
    assert len(found) == 40_000
    rule = next(r for r in secret_ledger.RULES if r.kind == "web_token")
    assert list(secret_ledger._matches(re.compile(rule.pattern, re.ASCII), rule, "eyJ" * 300_000)) == []
    assert time.process_time() - started < 60


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices([f"good{i}" for i in range(200)], k=300)) for _ in range(60)]
    bad = [" ".join(rng.choices([f"bad{i}" for i in range(200)], k=300)) for _ in range(20)]
    texts = [*good, *bad, "a b c a b c a\n\nx #y\nx #y\n \x0b", None, "", "q " * 400]
    docs = table(spark, texts)
    trusted = docs.where("doc_id < 60").select("doc_id")
    weights = importance_quality.learn_weights(docs, trusted)
    rows = {r.doc_id: r for r in importance_quality.judge_documents(docs, weights).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 80))
    r = rows[80]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (11, 13, 2, 1, 7)
    assert rows[81].n_words == 0 and rows[81].base_failed and not rows[82].kept
    assert rows[83].n_repeat_words == 400 and rows[83].base_failed
    assert importance_quality.learn_weights(docs, trusted.limit(0)) == [0.0] * importance_quality.FEATURES
    assert importance_quality.learn_weights(table(spark, []), trusted) == [0.0] * importance_quality.FEATURES


def test_quality_depends_on_word_order_and_not_on_table_size(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    ordered = [" ".join(words[i:] + words[:i]) for i in range(40)]
    scrambled = [" ".join(rng.sample(words, 200)) for _ in range(40)]
    docs = table(spark, ordered + scrambled)
    weights = importance_quality.learn_weights(docs, docs.where("doc_id < 40"))
    scores = {r.doc_id: r.score for r in importance_quality.judge_documents(docs, weights).collect()}
    assert min(scores[i] for i in range(40)) > max(scores[i] for i in range(40, 80))
    larger = table(spark, (ordered + scrambled) * 5)
    assert importance_quality.learn_weights(larger, larger.where("doc_id % 80 < 40")) == pytest.approx(weights)


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out), profiles).join(docs, "doc_id")
    right, n = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * n
    odd = language_id.identify_languages(table(spark, [None, "", "123 !"]), profiles).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = spark.createDataFrame([], "text string, lang string")
    assert language_id.learn_profiles(nothing).languages == []


def test_rare_languages_have_profiles_too(spark):
    texts = [("the cat and the dog", "en")] * 1500 + [("zwölf große Boxkämpfer", "de"), ("quelques élèves français", "fr")]
    docs = spark.createDataFrame([(None if i % 2 else 7, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert profiles.languages == ["de", "en", "fr"]
    for at_once in (1, 2, 3):
        found = language_id.identify_languages(docs, profiles, at_once=at_once).collect()
        assert Counter(r.lang_pred for r in found) == {"en": 1500, "de": 1, "fr": 1}
        assert all(r.score > 0.99 for r in found)


def test_packed_ids_are_the_tokenizer_s(spark, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    texts = ["It's 3 o'clock, NAÏVE Été!", "Σίσυφος é x y <|endoftext|> z.", None, "", "word " * 500, "ÀÉ.. 世界,"]
    encoded = sequence_packing.encode_texts(table(spark, texts), path)
    tokenizer = Tokenizer.from_file(path)
    for r in encoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
    pieces = sequence_packing.cut_pieces(encoded, 64)
    out = sequence_packing.pack_pieces(pieces, 64, ("doc_id", "piece"), most_open=2).collect()
    taken = defaultdict(list)
    for r in out:
        taken[r.sequence_id] += range(r.offset, r.offset + r.length)
    assert all(sorted(t) == list(range(len(t))) and len(t) <= 64 for t in taken.values())
    assert sum(r.length for r in out) == sum(len(r.ids) // 4 for r in encoded.collect())


def test_best_fit_takes_the_fullest_sequence_that_fits():
    bins = sequence_packing.OpenSequences(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 8, 2)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (3, 8)]


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_linked_groups_equal_brute_force(spark, monkeypatch, most_sent):
    monkeypatch.setattr(tables, "MOST_SENT", most_sent)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 120))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One two", "one TWO", texts[0].upper(), " ".join(words[:50]) + " tail", " ".join(words[:50])]
    # Copies of a short text need more matches than the variant, whose own n-gram is rare.
    texts += [" ".join(f"short{i}" for i in range(12))] * 12 + [" ".join(f"short{i}" for i in range(13))]
    low = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in low]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = jaccard_join.link_texts(table(spark, texts), n=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert jaccard_join.link_texts(table(spark, [])).count() == 0


def test_parity_bits_never_exceed_the_true_difference():
    rng = np.random.default_rng(3)
    for size in (1, 5, 80, 3000):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        b = np.unique(np.concatenate([a[: size // 2], rng.integers(0, 2**64, size // 3, np.uint64)]))
        bits = jaccard_join._parity(a) ^ jaccard_join._parity(b)
        assert sum(int(x).bit_count() for x in bits.view(np.uint64)) <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select((F.col("id") * 7 % 40).alias("a"), ((F.col("id") + 1) * 7 % 40).alias("b"))
    found = jaccard_join.connected_components(links)
    assert {r.component for r in found.collect()} == {0}


def test_sampled_pieces_decode_to_the_text(spark, tokenizers_folder):
    model = os.path.join(tokenizers_folder, "piece_bpe_32k.model")
    texts = [" a  b \n\n ▁x ▁ 世界 \t é🎉", "The reading of words. " * 30, None, "", "\n", "x" * 3000]
    docs = table(spark, texts)
    sampled = piece_sampling.sample_pieces(docs, model, seed=1)
    assert [r.text for r in piece_sampling.decode_pieces(sampled, model).orderBy("doc_id").collect()] == [t or "" for t in texts]
    first = {r.doc_id: r.pieces for r in sampled.collect()}
    assert first == {r.doc_id: r.pieces for r in piece_sampling.sample_pieces(docs.repartition(3), model, seed=1).collect()}
    assert first[1] != {r.doc_id: r.pieces for r in piece_sampling.sample_pieces(docs, model, seed=2).collect()}[1]


def test_every_document_s_pieces_decode_to_its_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    expected = docs.select("doc_id", F.char_length(text).cast("long"), F.sha2(text, 256)).collect()
    found = queries.sampled_pieces(spark, f"{data_root}/sf0.001").drop("pieces").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_pieces_are_sampled_in_proportion(tokenizers_folder):
    vocabulary = piece_sampling.Vocabulary(os.path.join(tokenizers_folder, "piece_bpe_32k.model"))
    sampler = piece_sampling.Sampler(vocabulary, 0)
    drawn = Counter(tuple(x.tolist()) for x in sampler(["an"] * 20_000, [str(i) for i in range(20_000)]))
    weight = {}
    for cut in (("▁an",), ("▁a", "n"), ("▁", "an"), ("▁", "a", "n")):
        weight[tuple(vocabulary.pieces[p][0] for p in cut)] = float(np.prod([vocabulary.pieces[p][1] for p in cut]))
    for way, w in weight.items():
        assert abs(drawn[way] / 20_000 - w / sum(weight.values())) < 0.01
