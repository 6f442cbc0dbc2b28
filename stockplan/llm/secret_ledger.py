"""Find secrets in every version of every file, scanning each distinct content once.

Contents are addressed by their SHA-256. A ledger on shared storage records which rule
versions have scanned which content, and what they found. A run scans only the pairs of
content and rule version that the ledger lacks, appends them, and joins the findings back to
all paths that hold the content. Digests are compared first, so known contents are not moved. Adding a rule, or raising a rule's version, therefore scans
old contents for that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockplan.llm.tables import giving_back, sent_if_few, stored

LEDGER = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_BATCH = 500


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``group`` of it has ``shortest`` characters or more.
    Raise ``version`` whenever the pattern changes."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    shortest=6,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", shortest=20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
RULES = (
    ASSIGN,
    ACCESS,
    HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,500}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}", version=2),
    Rule("url_password", r"://[^\s:/@]{1,200}:[^\s:/@]{3,200}@"),
)


def scan_versions(
    versions: DataFrame,
    ledger: str,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``versions``: its id and ``secrets``, an array of (kind, start, end).

    Spans are in code points, end exclusive, by start and then by the order of ``rules``;
    matches of one kind do not overlap. ``ledger`` is a folder on shared storage that this
    function creates or extends. Null texts count as empty. Repeated rows are one content and
    each get its findings. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = versions.select(F.col(id_col), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("content"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    known = _read_ledger(versions, ledger)
    if known is None:
        pending = _contents(keyed).withColumn("rules", wanted)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        todo = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        lacking = keyed.select("blob").distinct().join(seen, "blob", "left").select("blob", todo.alias("rules"))
        lacking = stored(lacking.where(F.size("rules") > 0), "unseen-contents")
        unseen = keyed.join(sent_if_few(lacking.select("blob")), "blob", "left_semi")
        pending = _contents(unseen).join(lacking, "blob")
    _scan(pending, rules).write.mode("append").parquet(ledger)

    order = {r.key: (i, r.kind) for i, r in enumerate(rules)}
    current = F.create_map(*[F.lit(x) for key, (i, _) in order.items() for x in (key, i)])
    kinds = F.array(*[F.lit(kind) for _, kind in order.values()])
    found = (
        _read_ledger(versions, ledger)
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("findings")).alias("all"))
    )
    ranked = F.transform(
        F.filter("all", lambda f: f["rule"].isin(list(order))),
        lambda f: F.struct(f["start"].alias("start"), current[f["rule"]].alias("rank"), f["end"].alias("end")),
    )
    secrets = F.transform(
        F.array_sort(F.array_distinct(ranked)),
        lambda f: F.struct(kinds[f["rank"]].alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
    )
    none = F.array().cast("array<struct<kind: string, start: long, end: long>>")
    found = found.select("blob", secrets.alias("secrets"))
    return keyed.select(id_col, "blob").join(found, "blob", "left").select(id_col, F.coalesce("secrets", none).alias("secrets"))


def _contents(keyed: DataFrame) -> DataFrame:
    """Each distinct content once."""
    return keyed.groupBy("blob").agg(F.first("content").alias("content"))


def _read_ledger(df: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _scan(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    schema = StructType.fromDDL(LEDGER)
    arrow = to_arrow_schema(schema)

    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.key: (re.compile(r.pattern, re.ASCII), r) for r in rules}
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                found = [
                    [f for key in todo for f in _matches(*compiled[key], text)]
                    for text, todo in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
                ]
                arrays = [batch.column(0), batch.column(2).cast(arrow[1].type), pa.array(found, type=arrow[2].type)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return pending.select("blob", "content", "rules").mapInArrow(run, schema)


def _matches(pattern: re.Pattern, rule: Rule, text: str) -> Iterator[dict]:
    for match in pattern.finditer(text):
        if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
            yield {"rule": rule.key, "start": match.start(), "end": match.end()}


def redacted(text: str, secrets: str) -> Column:
    """The text of column ``text`` with each run of overlapping spans in column ``secrets``
    replaced by ``[SECRET]``. A null text stays null."""
    return F.udf(_redact, "string", useArrow=True)(text, secrets)


def _redact(text: str | None, secrets: list | None) -> str | None:
    if not text or secrets is None or not len(secrets):
        return text
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in secrets):
        if start >= at:
            kept += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])
