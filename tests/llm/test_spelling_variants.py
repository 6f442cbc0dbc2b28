"""Near words against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest

from stockplan.llm import spelling_variants as spelling


def are_near(a, b):
    """Whether one edit leads from a to b: what is left between equal ends is one letter at most."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    front = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = min(len(a), len(b)) - front
    back = next((i for i in range(rest) if a[-1 - i] != b[-1 - i]), rest)
    return max(len(a), len(b)) - front - back == 1


def plain(counts, least_letters, chosen=None):
    """What the ``chosen`` words (or all) belong to."""
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= 2}

    @cache
    def look_up(w):
        near = [v for v in words if are_near(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        return best if best and words[best] >= 10 * words[w] else None, len(near)

    out = []
    for w in words if chosen is None else chosen:
        root = w
        while look_up(root)[0]:
            root = look_up(root)[0]
        form, n_near = look_up(w)
        out.append((w, form, root, words[w], n_near, words.get(form)))
    return sorted(out)


@pytest.mark.parametrize("least_letters", [2, 7])
def test_forms_equal_a_comparison_of_all_pairs(spark, least_letters):
    rng = random.Random(8)
    counts = {}
    for _ in range(60):
        word, n = "".join(rng.choices("abcé", k=rng.randint(1, 11))), rng.choice([2, 50, 900, 10_000])
        for _ in range(12):
            counts.setdefault(word, max(1, n))
            at, n = rng.randrange(len(word)), n // rng.choice([1, 10, 12])
            word = word[:at] + rng.choice(["", "a", "ñ", word[at] + "b"]) + word[at + 1 :] or "a"
    table = spark.createDataFrame([(w, n, "x", "y") for w, n in counts.items()] + [(None, 9, "x", "y")], "word string, n int, form string, root string")
    found = sorted(map(tuple, spelling.group_spellings(table, least_letters).collect()))
    assert found == plain(counts, least_letters)
    assert any(r[1] and r[2] != r[1] for r in found)
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Don't DON Éa éa", None, "", "x1x_÷ " * 3, "long" * 5000]
    docs = spark.createDataFrame([(t, "y") for t in texts], "text string, word string")
    found = {tuple(r) for r in spelling.count_words(docs).collect()}
    assert found == {("don", 2), ("t", 1), ("Éa", 1), ("éa", 1), ("x", 6), ("÷", 3), ("long" * 5000, 1)}
    assert spelling.count_words(docs.limit(0)).count() == 0
