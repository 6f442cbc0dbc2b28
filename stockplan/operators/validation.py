"""Record validation as whole-table expressions: template conformance with defaults and
quarantine, declared ranges, one-hot encoding and feature vectors.

Every check yields an ``errors`` array instead of raising, so bad records are quarantined
by a filter while good ones flow on; :func:`raise_on_errors` restores fail-fast behaviour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions import is_json_object, nan_to_null

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Order record template: (field, kind, default). Kinds: text, whole, real, time.
ORDER_TEMPLATE = (
    ("sku", "text", "empty_sku"),
    ("site", "text", "us"),
    ("storage_to_send", "whole", 0),
    ("domestic_sum", "whole", 0),
    ("predsum", "whole", 0),
    ("pred_ratio", "real", 0.0),
    ("shortage", "whole", 0),
    ("total_ordering", "whole", 0),
    ("site_ordering", "whole", 0),
    ("created_at", "time", None),
    ("updated_at", "time", None),
)
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SPARK_TYPES = {"text": "string", "whole": "long", "real": "double", "time": "timestamp_ntz"}


def _errors(flags: Sequence[tuple[str, Column]]) -> Column:
    """Names whose flag is true, in the given order."""
    return F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]), lambda x: x.isNotNull())


def _coerce(fv: Column, kind_name: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one JSON field of the given template kind."""
    is_int = kind_name.isin(*INTEGER_TYPES)
    is_num = is_int | kind_name.startswith("DECIMAL") | kind_name.isin("DOUBLE", "FLOAT")
    is_text = kind_name == "STRING"
    text = F.try_variant_get(fv, "$", "string")
    if kind == "text":
        value = F.when(is_num | is_text, text)
        return value, is_num | is_text
    if kind == "whole":
        value = (
            F.when(is_int, F.try_variant_get(fv, "$", "long"))
            .when(is_num, F.try_variant_get(fv, "$", "double").try_cast("long"))
            .when(is_text & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))
        )
        return value, value.isNotNull()
    if kind == "real":
        number = F.when(is_num | is_text & text.rlike(NUMERIC_TEXT), F.try_variant_get(fv, "$", "double"))
        value = F.when(~F.isnan(number), number)
        return value, value.isNotNull()
    value = F.when(is_text & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"), text)
    value = value.try_cast("timestamp_ntz")  # free of the session's time zone
    return value, value.isNotNull()


def conform_orders(records: DataFrame, payload: str, today: dt.date, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Conform JSON order records to the order template (see :func:`conform_json`); a record
    with neither ``predsum`` nor ``shortage`` is flagged ``predsum_or_shortage``."""
    return conform_json(
        records, payload, ORDER_TEMPLATE, today, None, {"predsum_or_shortage": ("predsum", "shortage")}, keep
    )


def conform_json(
    records: DataFrame,
    payload: str,
    template: Sequence[tuple[str, str, object]],
    today: dt.date,
    error_order: Sequence[str] | None = None,
    require_any: dict[str, Sequence[str]] | None = None,
    keep: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Conform JSON records to a template of ``(field, kind, default)``, kinds being
    ``text``, ``whole``, ``real`` and ``time``.

    The payload must be a JSON object (else ``errors = ['payload']`` and every field null).
    Text fields take JSON text, or a JSON number as its decimal text. Whole-number fields
    take JSON numbers truncated toward zero or integer text. ``pred_ratio`` takes a number
    or numeric text. Times take ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` text.
    Absent or null fields take the template default (``today`` at midnight for times);
    extra fields are dropped; text is not trimmed. A field that fails is null and named in
    ``errors`` (in ``error_order``), followed by each ``require_any`` rule name whose fields
    are all absent or null.

    The payload is parsed once into a variant; each field is then extracted once with its
    JSON type, and coerced from those columns, in separate projections so no parse or
    extraction is repeated per use.
    """
    template = list(template)
    names = [n for n, _, _ in template]
    error_order = list(error_order or names)
    require_any = dict(require_any or {})
    parsed = records.select(*keep, F.try_parse_json(F.col(payload)).alias("_v"), is_json_object(F.col(payload)).alias("_obj"))
    fields = parsed.select(
        *keep,
        "_obj",
        *[F.variant_get(F.col("_v"), f"$.{n}", "variant").alias(f"_f_{n}") for n in names],
    )
    typed = fields.select(
        *keep,
        "_obj",
        *[F.col(f"_f_{n}") for n in names],
        *[F.coalesce(F.schema_of_variant(F.col(f"_f_{n}")), F.lit("VOID")).alias(f"_t_{n}") for n in names],
    )
    midnight = F.lit(f"{today.isoformat()} 00:00:00").cast("timestamp_ntz")
    coerced, checks = [], []
    for name, kind, default in template:
        value, ok = _coerce(F.col(f"_f_{name}"), F.col(f"_t_{name}"), kind)
        coerced.append(value.cast(_SPARK_TYPES[kind]).alias(f"_x_{name}"))
        checks.append(ok.alias(f"_ok_{name}"))
    stage = typed.select(*keep, "_obj", *[F.col(f"_t_{n}") for n in names], *coerced, *checks)
    out = {}
    for name, kind, default in template:
        missing = F.col(f"_t_{name}") == "VOID"
        fill = midnight if kind == "time" else F.lit(default).cast(_SPARK_TYPES[kind])
        out[name] = F.when(F.col("_obj"), F.when(missing, fill).otherwise(F.col(f"_x_{name}")))
    failed = [(n, F.col("_obj") & (F.col(f"_t_{n}") != "VOID") & ~F.col(f"_ok_{n}")) for n in error_order]
    absent = []
    for rule, fields_ in require_any.items():
        cond = F.lit(True)
        for f in fields_:
            cond = cond & (F.col(f"_t_{f}") == "VOID")
        absent.append((rule, cond))
    errors = F.when(F.col("_obj"), F.concat(_errors(failed), _errors(absent))).otherwise(F.array(F.lit("payload")))
    return stage.select(*keep, *[out[n].alias(n) for n in names], errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


def fill_order_defaults(plan: DataFrame, today: dt.date) -> DataFrame:
    """Order-plan rows as order records: whole numbers truncated toward zero with null as 0,
    ``pred_ratio`` a double with null as 0, both times ``today`` at midnight, and
    ``errors = ['predsum_or_shortage']`` when both were null before filling."""
    midnight = F.lit(f"{today.isoformat()} 00:00:00").cast("timestamp_ntz")
    cols = []
    for name, kind, _ in ORDER_TEMPLATE:
        if kind == "text":
            cols.append(F.col(name).cast("string").alias(name))
        elif kind == "whole":
            cols.append(F.coalesce(F.col(name).cast("double").try_cast("long"), F.lit(0).cast("long")).alias(name))
        elif kind == "real":
            cols.append(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name))
        else:
            cols.append(midnight.alias(name))
    both_null = F.col("predsum").isNull() & F.col("shortage").isNull()
    errors = F.when(both_null, F.array(F.lit("predsum_or_shortage"))).otherwise(F.array().cast("array<string>"))
    return plan.select(*cols, errors.alias("errors"))


def check_ranges(df: DataFrame, rules: Sequence[tuple[str, float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """Inclusive range rules ``(field, low, high)``; null and NaN pass. Adds ``errors`` (failing
    fields in rule order) and ``valid``."""
    flags = []
    for name, low, high in rules:
        value = nan_to_null(F.col(name).cast("double"))
        flags.append((name, F.coalesce(~value.between(low, high), F.lit(False))))
    return df.select(*keep, _errors(flags).alias("errors")).withColumn("valid", F.size("errors") == 0)


def one_hot(
    df: DataFrame,
    col: str,
    categories: Sequence[str],
    prefix: str,
    sep: str = "_",
    error: str = "unknown category",
) -> DataFrame:
    """Replace the ``prefix + sep + category`` columns by a one-hot encoding of ``col``. A value
    outside ``categories`` (null included) nulls them all and sets ``error``. Only the
    declared categories' columns change."""
    known = F.coalesce(F.col(col).isin(*categories), F.lit(False))
    return df.withColumns(
        {
            f"{prefix}{sep}{c}": F.when(known, (F.col(col) == F.lit(c)).cast("int"))
            for c in categories
        }
    ).withColumn("error", F.when(~known, F.lit(error)))


def feature_vector(df: DataFrame, cols: Sequence[str], name: str = "features") -> Column:
    """The fields packed in declared order as ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(name)


def raise_on_errors(df: DataFrame, errors: str = "errors") -> DataFrame:
    """Fail the job at the first record with errors; otherwise pass ``df`` through lazily."""
    return df.withColumn(
        errors,
        F.when(F.size(errors) == 0, F.col(errors)).otherwise(
            F.raise_error(F.concat(F.lit("invalid record: "), F.array_join(F.col(errors), ",")))
        ),
    )


def set_features(
    df: DataFrame, values: dict[str, Column], rules: Sequence[tuple[str, float, float]], keep: Sequence[str] = ()
) -> DataFrame:
    """Assign several features at once, then re-check every range rule on the result;
    adds ``errors`` and ``valid`` as :func:`check_ranges` does."""
    updated = df.withColumns(values)
    return check_ranges(updated, rules, keep=[*keep, *[c for c in updated.columns if c not in keep]])
