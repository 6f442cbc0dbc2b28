"""Scalar Column functions: all native Spark expressions, so they stay inside codegen."""

from stockplan.functions.dates import (
    calendar_parts,
    is_promo_month,
    is_promo_month_list,
    month_label,
    parse_month,
    snapshot_date,
    to_day,
)
from stockplan.functions.json import decode_body, encode_body, encode_text, is_json_object
from stockplan.functions.keys import key_string, map_site, normalize_sku, strip_unicode
from stockplan.functions.numbers import (
    nan_to_null,
    percentage_weight,
    ratio,
    row_sum,
    strict_sum,
    truncate_long,
    whole_units,
)

__all__ = [
    "calendar_parts",
    "decode_body",
    "encode_body",
    "encode_text",
    "is_json_object",
    "is_promo_month",
    "is_promo_month_list",
    "key_string",
    "map_site",
    "month_label",
    "nan_to_null",
    "normalize_sku",
    "parse_month",
    "percentage_weight",
    "ratio",
    "row_sum",
    "snapshot_date",
    "strict_sum",
    "strip_unicode",
    "to_day",
    "truncate_long",
    "whole_units",
]
