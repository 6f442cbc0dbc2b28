"""Lines shared by documents, against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from stockplan.llm import line_runs, queries

COLUMNS = "doc_id long, text string, lines string, id string, places string"
SPACES = " \t\n\x0b\f\r"


def plain(docs, least_documents=5, least_chars=40):
    """(id, lines, dropped lines, text left) of each document."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [(i, [(line, line.strip(SPACES).translate(lower)) for line in (text or "").split("\n")]) for i, text in docs]
    rank = lambda i: (i is not None, i)
    holders = defaultdict(list)
    for i, lines in split:
        for key in {k for _, k in lines if len(k) >= least_chars}:
            holders[key].append(i)
    gone = {key: max(ids, key=rank) for key, ids in holders.items() if len(ids) >= least_documents}
    out = []
    for i, lines in split:
        kept = [line for line, key in lines if key not in gone or gone[key] == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_lines_stay_only_in_the_last_document(spark, scratch):
    rng = random.Random(5)
    shared = [f"Éine Zeile {i} " + "x" * rng.randint(20, 40) for i in range(12)]
    docs = []
    for i in range(60):
        lines = [rng.choice([s, s.upper(), f" \t{s}\x0b", f"own {i}", ""]) for s in rng.choices(shared, k=rng.randint(0, 9))]
        docs.append((i, "\n".join(lines)))
    docs += [(None, shared[0]), (None, None), (7, docs[7][1]), (7, shared[1]), (61, "\n"), (62, "\n".join([shared[2]] * 3000))]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], COLUMNS)
    line_runs.add_documents(table, f"{scratch}/one")
    assert rows_of(line_runs.drop_repeated_lines(table, f"{scratch}/one")) == sorted(plain(docs), key=str)


def test_batches_are_merged_and_change_nothing(spark, scratch):
    line = "A line that is long enough to be counted here."
    docs = [(i, f"{line}\n{i}\n{line} {i % 3}") for i in range(18)]
    table = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], COLUMNS)
    for low in range(0, 18, 3):
        line_runs.add_documents(table.where(f"doc_id >= {low} and doc_id < {low + 3}"), scratch, runs=2 if low == 9 else 1)
    line_runs.add_documents(table.limit(0), scratch)
    version, live = line_runs._contents(spark, scratch)
    assert version == 7 and sorted(level for level, _ in live) == [0, 0, 1]
    assert rows_of(line_runs.drop_repeated_lines(table, scratch)) == sorted(plain(docs), key=str)


def test_an_empty_table_has_no_lines(spark, scratch):
    table = spark.createDataFrame([], COLUMNS)
    line_runs.add_documents(table, scratch)
    assert line_runs.drop_repeated_lines(table, scratch).count() == 0


def test_all_documents_of_a_folder(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        expected = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(docs)]
        found = rows_of(queries.unrepeated_lines(spark, folder))
        assert found == sorted(expected, key=str) and any(r[2] for r in found)
