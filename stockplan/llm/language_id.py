"""Identify languages with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one
vector: the letters' vectors, each rotated by its place, multiplied element by element. A
text, and likewise a language, is the bundle (sum) of its runs' vectors. A text gets the
language whose bundle has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.tables import giving_back, map_texts, sliced, stored

DIMENSIONS = 512
# Space, a to z, and classes that share the other letters by code point.
CLASSES = 64
UNKNOWN = "und"
_TOGETHER = 64  # texts bundled in one matrix product
# Languages that a task holds, or compares texts with, at once.
LANGUAGES_AT_ONCE = 4096


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in alphabetical order, and a stored table of their bundles (``lang``, ``vector``)."""

    languages: list[str]
    bundles: DataFrame

    def block(self, start: int, size: int) -> tuple[list[str], np.ndarray]:
        """Some of the languages and their bundles, scaled to length 1."""
        languages = self.languages[start : start + size]
        vectors = np.zeros((len(languages), DIMENSIONS))
        if languages:
            places = {lang: i for i, lang in enumerate(languages)}
            for row in self.bundles.where(F.col("lang").between(languages[0], languages[-1])).collect():
                vectors[places[row.lang]] = row.vector
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return languages, (vectors / np.maximum(lengths, 1)).astype(np.float32)


class _Bundler:
    """Texts to the bundles of their letter runs."""

    def __init__(self):
        self.classes = np.zeros(0x110000, np.int32)
        letters = [c for c in range(0x110000) if chr(c).isalpha()]
        self.classes[letters] = [c - 96 if 97 <= c <= 122 else 27 + c % (CLASSES - 27) for c in letters]
        signs = np.random.Generator(np.random.PCG64(7)).integers(0, 2, (CLASSES, DIMENSIONS), np.int8) * 2 - 1
        self.places = [np.roll(signs, shift, axis=1) for shift in (2, 1, 0)]

    def runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs of three in a text and their counts; other characters than
        letters count as one space."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        classes = self.classes[points]
        kept = classes[np.concatenate(([True], (classes[1:] > 0) | (classes[:-1] > 0)))]
        if len(kept) < 3:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        return np.unique((kept[:-2] * CLASSES + kept[1:-1]) * CLASSES + kept[2:], return_counts=True)

    def bundles(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), _TOGETHER):
            yield self.bundle([self.runs(t) for t in texts[at : at + _TOGETHER]])

    def bundle(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One row for each pair of runs and counts."""
        runs = np.unique(np.concatenate([r for r, _ in counted]))
        counts = np.zeros((len(counted), len(runs)), np.float32)
        for row, (own, n) in zip(counts, counted):
            np.add.at(row, np.searchsorted(runs, own), n)
        a, b, c = self.places
        bound = a[runs // CLASSES**2] * b[runs // CLASSES % CLASSES] * c[runs % CLASSES]
        return counts @ bound.astype(np.float32)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Bundle the texts of each language over all of ``docs``.

    Rows without a text or a language teach nothing. Every other language has a profile, however
    rare it is. Tasks send one vector for each language; an empty table gives no profile.
    """

    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler, sums = _Bundler(), {}
        for batch in sliced(batches):
            counted: dict[str, list] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counted.setdefault(lang, []).append(bundler.runs(text))
            for lang, texts in counted.items():
                together = tuple(map(np.concatenate, zip(*texts)))
                sums[lang] = sums.get(lang, 0) + bundler.bundle([together])[0].astype(np.int64)
            if len(sums) >= LANGUAGES_AT_ONCE:
                yield from sent(sums)
                sums = {}
        yield from sent(sums)

    def sent(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "vector": [vector.tolist()]}, schema=partial)

    partial = pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.int64()))])
    used = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    parts = used.mapInArrow(run, "lang string, vector array<long>")
    summed = parts.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    vector = F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda own: own["value"])
    bundles = stored(summed.groupBy("lang").agg(vector.alias("vector")), "language-bundles")
    return LanguageProfiles(sorted(r.lang for r in bundles.select("lang").collect()), bundles)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text", at_once: int = LANGUAGES_AT_ONCE
) -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score``, the cosine (0 to 1).

    Null texts, texts without a letter, and all texts if there is no profile, get ``und`` and
    0. Of languages with equal cosine the first in the alphabet wins. Texts are compared with
    ``at_once`` languages in one pass, and with all of them in as many passes as that takes.
    """
    columns = "lang_pred string, score double"
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score")
    if len(profiles.languages) <= at_once:
        return map_texts(docs, _comparison(*profiles.block(0, at_once)), columns, id_col, text_col).select(id_col, "lang_pred", score)
    # Ids may be null or repeated, so rows get a number of their own.
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "numbered-texts")
    best = None
    for start in range(0, len(profiles.languages), at_once):
        found = map_texts(rows, _comparison(*profiles.block(start, at_once)), columns, "row", "text")
        found = found if best is None else best.union(found)
        first = F.min(F.struct(-F.col("score"), "lang_pred")).alias("first")
        found = found.groupBy("row").agg(first).select("row", F.col("first.lang_pred").alias("lang_pred"), (-F.col("first.col1")).alias("score"))
        best = stored(found, "best-languages")
    return rows.select(id_col, "row").join(best, "row").select(id_col, "lang_pred", score)


def _comparison(languages: list[str], vectors: np.ndarray) -> Callable[[], Callable]:
    """What finds the nearest of some languages for each text, and the cosine."""
    names = [*languages, UNKNOWN]

    def setup():
        bundler = _Bundler()

        def identify(texts: list[str]) -> tuple[list[str], list[float]]:
            langs, scores = [], []
            for bundle in bundler.bundles(texts):
                lengths = np.linalg.norm(bundle, axis=1, keepdims=True)
                cosines = (bundle @ vectors.T) / np.maximum(lengths, 1e-9)
                known = np.hstack([cosines, np.where(lengths > 0, -2.0, 2.0)])
                best = known.argmax(axis=1)
                langs += [names[i] for i in best]
                scores += [0.0 if names[i] == UNKNOWN else float(c[i]) for i, c in zip(best, known)]
            return langs, scores

        return identify

    return setup
