"""DuckDB expression fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result independently of the Spark code, for tests.
"""

from __future__ import annotations

from stockplan.plans import params

# Unicode White_Space characters as an RE2 class (RE2 has no White_Space property).
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def norm_sql(x: str) -> str:
    """DuckDB text of the SKU normalisation of expression ``x`` with the standard rules."""
    out = f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    for p in params.SKU_PREFIXES:
        out = f"regexp_replace({out}, '^\\Q{p}\\E', '')"
    for s in params.SKU_SUFFIXES:
        out = f"regexp_replace({out}, '\\Q{s}\\E$', '')"
    for t in params.SKU_TOKENS:
        out = f"replace({out}, '{t}', '')"
    return out


def site_sql(x: str) -> str:
    """DuckDB text of the site mapping of expression ``x`` with the standard aliases."""
    whens = " ".join(f"WHEN contains({x}, '{k}') THEN '{v}'" for k, v in params.SITE_ALIASES)
    return f"(CASE {whens} ELSE {x} END)"


def key_sql(x: str) -> str:
    """DuckDB text of the key-string rule: a trailing ``.0`` on a whole number goes."""
    return f"regexp_replace({x}, '^([0-9]+)\\.0$', '\\1')"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"
