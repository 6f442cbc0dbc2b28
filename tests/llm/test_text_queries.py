"""Text queries over whole tables, compared with plain single-threaded versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from stockplan.llm import queries
from stockplan.sources.tables import read_table

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def documents(spark, folder):
    return [(r.doc_id, r.text or "") for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def same_rows(found, expected):
    assert Counter(map(tuple, found)) == Counter(expected)


def test_exact_licence_notices(spark, folder):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = []
    for doc_id, text in documents(spark, folder):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(UPPER))
        places = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        at = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc_id, len(words), len(at), min(at, default=None), max(at, default=None), labels))
    found = queries.license_scan(spark, folder).collect()
    same_rows([r[:6] for r in found], expected)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r["labels"].split(",")) and 0 <= r.score <= 1 for r in found)


def test_secrets_of_each_kind(spark, folder):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = []
    for doc_id, text in documents(spark, folder):
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for _, _, kind, _ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected.append((doc_id, kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(joined.encode()).hexdigest()))
    same_rows([r[:5] for r in queries.secret_scan(spark, folder).collect()], expected)


def test_every_document_is_in_one_shard(spark, folder):
    found = queries.balanced_shards(spark, folder).collect()
    texts = documents(spark, folder)
    same_rows([r[:3] for r in found], [(i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archives_hold_each_large_payload_once(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, folder, "pages").select("page_id", "html").collect()]
    original = {}
    for page_id, payload in pages:
        original[payload] = max(page_id, original.get(payload, page_id))
    expected = []
    for page_id, payload in pages:
        revisit = len(payload) >= 1000 and original[payload] != page_id
        kind, refers_to = ("revisit", original[payload]) if revisit else ("response", None)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers_to))
    same_rows(queries.page_archives(spark, folder).collect(), expected)


def test_quality_measures(spark, folder):
    expected = {}
    for doc_id, text in documents(spark, folder):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected[doc_id] = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        }
    found = queries.quality_verdicts(spark, folder).collect()
    assert {r.doc_id: {name: r[name] for name in expected[r.doc_id]} for r in found} == expected
    assert not any(r.kept and r.base_failed for r in found)


def test_languages_of_documents_not_learnt_from(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").where("lang IS NOT NULL").collect()}
    found = queries.document_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    judged = [r.lang_pred == known[r.doc_id] for r in found if r.held_out and r.doc_id in known and r.lang_pred != "und"]
    assert len(judged) > 100 and sum(judged) > 0.95 * len(judged)
