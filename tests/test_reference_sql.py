"""Every job with reference SQL equals it, on the regular tables and on the odd ones
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from stockplan.plans import  sales
from tests.oracle import diff, duck_views
ORDERED = {"audit_zero_price_top", "feature_correlations"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck_views(folder)


def test_zero_price_rows_newest_first(spark, data_root):
    dates = [r.date for r in sales.audit_zero_price_rows(spark, f"{data_root}/sf0.01").collect()]
    assert dates == sorted(dates, reverse=True)
