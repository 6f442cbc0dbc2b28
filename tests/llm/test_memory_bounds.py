"""Text operators hold few texts and words at once, with the same results."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockplan.llm import language_id, piece_sampling
from stockplan.llm.tables import ROWS_AT_ONCE, TEXTS_PER_CALL, map_texts, sliced, stored

# Fills gaps between small objects that stay, as the work of a task does, and prints how many MB
# the process holds during the work and after it.
WORK = """
import re
from stockplan.llm.tables import giving_back

def held():
    return int(re.search(r"Anonymous: +([0-9]+)", open("/proc/self/smaps_rollup").read())[1]) // 1024

stay = []

@giving_back
def run(batches):
    blocks = []
    for i in range(100_000):
        blocks.append(bytearray(2000))
        if i % 100 == 0:
            stay.append(bytearray(2000))
    yield held()

print(*run(iter([])), held())
"""


def test_large_batches_are_cut():
    batch = pa.RecordBatch.from_pydict({"n": list(range(2 * TEXTS_PER_CALL + 1))})
    parts = list(sliced(iter([batch, batch.slice(0, 0), batch.slice(3, 2)])))
    assert [p.num_rows for p in parts] == [TEXTS_PER_CALL, TEXTS_PER_CALL, 1, 2]
    assert pa.Table.from_batches(parts)["n"].to_pylist() == [*range(2 * TEXTS_PER_CALL + 1), 3, 4]


def test_few_lattices_are_built_at_once(monkeypatch):
    vocabulary = piece_sampling.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [f"Sorted words number{i}, naïve ones{i * i} too ▁\n" for i in range(60)]
    keys = [str(i) for i in range(60)]
    expected = [p.tolist() for p in piece_sampling.Sampler(vocabulary, 5)(texts, keys)]
    sizes, learn = [], piece_sampling._Lattices.learn
    monkeypatch.setattr(piece_sampling, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(piece_sampling._Lattices, "learn", lambda own, words: (sizes.append(len(words)), learn(own, words)))
    assert [p.tolist() for p in piece_sampling.Sampler(vocabulary, 5)(texts, keys)] == expected
    assert len(sizes) > 10 and max(sizes) == 7


def test_pieces_of_many_rows_are_decoded(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {i: None if i % 7 == 0 else "" if i % 7 == 1 else f"row {i} ▁ é" for i in range(2 * TEXTS_PER_CALL + 1)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    rows = piece_sampling.decode_pieces(piece_sampling.sample_pieces(docs, model), model).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in texts.items()}


def test_profiles_learn_from_many_texts(spark):
    texts = [(("the cat and the dog", "en"), ("le chat et le chien", "fr"))[i % 2] for i in range(2 * TEXTS_PER_CALL + 2)]
    profiles = language_id.learn_profiles(spark.createDataFrame(texts, "text string, lang string").coalesce(1))
    once = language_id.learn_profiles(spark.createDataFrame(texts[:2], "text string, lang string"))
    many, one = ({r.lang: r.vector for r in p.bundles.collect()} for p in (profiles, once))
    assert many == {lang: [pytest.approx((TEXTS_PER_CALL + 1) * x) for x in vector] for lang, vector in one.items()}


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_tasks_give_their_memory_back():
    out = subprocess.run([sys.executable, "-c", WORK], capture_output=True, text=True, check=True, timeout=60)
    during, after = map(int, out.stdout.split())
    assert during - after > 150


def test_texts_are_read_from_within_the_id(spark):
    rows = [(1, "one", None), (2, None, "b"), (None, "three", "c")] * TEXTS_PER_CALL
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    docs = docs.select(F.struct("doc_id", "text", "lang").alias("row"), "text")
    found = map_texts(docs, lambda: lambda texts: [[len(t) for t in texts]], "n long", "row", "row.text")
    assert [(r.n, *r.row) for r in found.collect()] == [(len(t or ""), *own) for own in rows for t in own[1:2]]


def test_few_rows_are_sent_at_once(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = [spark.conf.get(key, None) for key in ROWS_AT_ONCE]
    table = stored(spark.range(2 * TEXTS_PER_CALL + 1).coalesce(1), "rows")
    sizes = stored(table.coalesce(1).mapInArrow(count, "n long"), "sizes")
    assert sorted(r.n for r in sizes.collect()) == [1, TEXTS_PER_CALL, TEXTS_PER_CALL]
    assert [spark.conf.get(key, None) for key in ROWS_AT_ONCE] == before
