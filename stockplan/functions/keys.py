"""Key clean-up as native Column expressions: SKU normalisation, site mapping, key text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space runs at either end of a value (Java regex property class).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _quote(text: str) -> str:
    """Quote literal text for a Java regex, so affixes never act as patterns."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tab, newline, U+00A0, U+3000 ...)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_sku(
    col: Column,
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
    tokens: Sequence[str] = (),
) -> Column:
    """Normalise SKU text: strip Unicode white space, then drop each prefix once (in list
    order) if the text starts with it, then each suffix once if it ends with it, then every
    occurrence of each token. Case-sensitive, no second strip, and not idempotent:
    ``FBA-FBA-A`` becomes ``FBA-A``.

    Each step is one ``regexp_replace`` that names its input once, so long rule lists do
    not blow up the expression tree.
    """
    out = strip_unicode(col)
    for p in prefixes:
        out = F.regexp_replace(out, "^" + _quote(p), "")
    for s in suffixes:
        out = F.regexp_replace(out, _quote(s) + r"\z", "")
    for t in tokens:
        out = F.replace(out, F.lit(t), F.lit(""))
    return out


def map_site(col: Column, aliases: Sequence[tuple[str, str]], unmatched: str = "keep") -> Column:
    """Site code of the first alias, in declared order, that occurs in the label as a
    case-sensitive substring. Unmatched labels stay as they are (``unmatched='keep'``) or
    collapse to their first character (``unmatched='first_char'``)."""
    if unmatched == "keep":
        fallback = col
    elif unmatched == "first_char":
        fallback = F.substring(col, 1, 1)
    else:
        raise ValueError(f"unmatched must be 'keep' or 'first_char', not {unmatched!r}")
    if not aliases:
        return fallback
    expr = None
    for needle, code in aliases:
        cond = F.instr(col, needle) > 0
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(fallback)


def key_string(col: Column) -> Column:
    """Key text as a spreadsheet would have meant it: a whole number written as ``7030042.0``
    loses the ``.0``; anything else stays exactly as stored. Numeric columns are cast first."""
    return F.regexp_replace(col.cast("string"), r"^([0-9]+)\.0\z", "$1")
