"""Find short license notices in texts, also when they are slightly misspelt.

A phrase that occurs with at most k errors contains at least one of any k + 1 pieces of it
unchanged. So every phrase is cut into k + 1 seeds, one pass of a multi-string search finds
the seeds of all phrases, and only the places around a seed are verified with the regular
expression library's bounded-error matching.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame

from stockplan.llm.tables import map_texts

# Everything in ASCII but digits and letters parts words; A-Z become lower case.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_NORMAL = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCHES = (
    "n_words long, notices array<struct<label: string, phrase: string, errors: int, word: long,"
    " start: long, end: long>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words parted by single spaces, and the label it stands for."""

    phrase: str
    label: str


class _Finder:
    def __init__(self, notices: tuple[Notice, ...], error_rate: float):
        self.notices = notices
        self.errors = [int(len(n.phrase) * error_rate) for n in notices]
        self.patterns = [
            regex.compile(rf"(?e)(?<![^ ])(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={k}}}(?![^ ])")
            for n, k in zip(notices, self.errors)
        ]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, k) in enumerate(zip(notices, self.errors)):
            cuts = [len(notice.phrase) * j // (k + 1) for j in range(k + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.phrase[a:b], []).append((i, b))
        self.search = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.search.add_word(seed, uses)
        self.search.make_automaton()

    def places(self, text: str) -> list[tuple[int, int, int, int]]:
        """(notice, errors, start, end) of each match in a normalised text."""
        exact: set[tuple[int, int]] = set()
        near: dict[int, set[int]] = {}
        for last, uses in self.search.iter(text):
            for i, end_in_phrase in uses:
                start = last + 1 - end_in_phrase
                phrase = self.notices[i].phrase
                if start > 0 and text.startswith(f" {phrase} ", start - 1):
                    exact.add((i, start))
                elif self.errors[i]:
                    near.setdefault(i, set()).add(start)
        found = [(i, 0, s, s + len(self.notices[i].phrase)) for i, s in exact]
        for i, starts in near.items():
            found += self._inexact(text, i, sorted(starts), [(s, e) for j, _, s, e in found if j == i])
        return sorted(found, key=lambda m: (m[2], m[0]))

    def _inexact(self, text: str, i: int, starts: list[int], taken: list[tuple[int, int]]):
        size, k = len(self.notices[i].phrase), self.errors[i]
        taken = sorted(taken)
        windows: list[list[int]] = []
        for s in starts:
            a, b = max(0, s - k - 1), min(len(text), s + size + k + 1)
            if windows and a <= windows[-1][1]:
                windows[-1][1] = b
            else:
                windows.append([a, b])
        at = 0
        for a, b in windows:
            while at < len(taken) and taken[at][1] <= a:
                at += 1
            free, j = [], at
            while j < len(taken) and taken[j][0] < b:  # what exact matches hold is not searched again
                free.append((a, taken[j][0]))
                a, j = taken[j][1], j + 1
            for low, high in [*free, (a, b)]:
                while high - low >= size - k and (match := self.patterns[i].search(text, low, high)):
                    yield i, sum(match.fuzzy_counts), match.start(), match.end()
                    low = match.end()

    def __call__(self, texts: list[str]) -> tuple[list, list]:
        counts, notices = [], []
        for text in texts:
            words = text.encode("utf-8", "replace").translate(_NORMAL).split()
            counts.append(len(words))
            flat = b" ".join([b"", *words, b""]).decode()
            found = self.places(flat) if words else []
            spans = [m.span() for m in _WORD.finditer(text)] if found else []
            rows = []
            for i, errors, start, end in found:
                word = flat.count(" ", 0, start) - 1
                last = word + flat.count(" ", start, end)
                notice = self.notices[i]
                rows.append((notice.label, notice.phrase, errors, word, spans[word][0], spans[last][1]))
            notices.append([dict(zip(("label", "phrase", "errors", "word", "start", "end"), r)) for r in rows])
        return counts, notices


def find_notices(
    docs: DataFrame,
    notices: tuple[Notice, ...],
    error_rate: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words`` and ``notices``, the matches in text order.

    Each match has its label and phrase, the number of character errors (at most
    ``error_rate`` times the phrase's length), the index of its first word, and its span in
    the text in code points. Every exact place is reported; inexact ones do not overlap
    exact ones of the same phrase. Null and empty texts have no words and no matches;
    repeated rows are reported once each; an empty table gives an empty result.
    """
    return map_texts(docs, lambda: _Finder(notices, error_rate), MATCHES, id_col, text_col)
