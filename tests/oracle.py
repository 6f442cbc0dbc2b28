"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` under ``folder`` as view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def _family(kind: str) -> str:
    """What a type of either engine holds, whatever its width."""
    kind = re.sub(r"\(.*?\)", "", kind.lower())
    if kind.endswith("[]"):
        return f"list of {_family(kind[:-2])}"
    if kind.startswith("array<"):
        return f"list of {_family(kind[6:-1])}"
    families = {
        "whole": "tinyint smallint int integer bigint hugeint",
        "real": "float double decimal",
        "text": "string varchar",
        "time": "timestamp timestamp_ntz",
    }
    return next((f for f, kinds in families.items() if kind in kinds.split()), kind)


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query: columns and what they hold, row count, rows
    compared as multisets (or in order), floats to six decimals."""
    problems = []
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    s_cols = list(spark_df.columns)
    if d_cols != s_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    for (name, s_kind), d_kind in zip(spark_df.dtypes, map(str, rel.types)):
        if _family(s_kind) != _family(d_kind):
            problems.append(f"type of {name}: spark={s_kind} duckdb={d_kind}")
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count spark={len(s_rows)} duckdb={len(d_rows)}")
    if not ordered:
        s_rows.sort(key=_key)
        d_rows.sort(key=_key)
    bad = 0
    for a, b in zip(s_rows, d_rows):
        if not (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))):
            bad += 1
            if bad <= limit:
                problems.append(f"spark {a} != duckdb {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
