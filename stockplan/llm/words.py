"""Words of a text, that is, what white space parts, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = "\t\n\x0b\f\r"


def plain_spaces(text: Column) -> Column:
    """Each white space character of a text as a space; a null text as ''."""
    text = F.coalesce(text, F.lit(""))
    for space in _SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def spaced_words(spaced: Column) -> Column:
    """The words of a text whose white space is plain spaces."""
    return F.array_remove(F.split(spaced, " "), "")


def word_hashes(spaced: Column) -> Column:
    """A 64-bit hash of each word of a text whose white space is plain spaces."""
    return F.transform(spaced_words(spaced), lambda word: F.xxhash64(word))


def ngrams(hashes: str, n: int) -> Column:
    """A hash of each run of ``n`` words, given the column of the words' hashes."""
    if n == 1:
        return F.col(hashes)
    runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, n)]))
    return F.slice(runs, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
