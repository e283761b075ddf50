"""Each job compared with the reference SQL that states its result, run by DuckDB
over the same source tables."""

import csv
import glob
import gzip
import os

import pytest

from orderloom.plans import (
    dashboards, extracts, warehouse, weather,
)
from reference import assert_same_rows

# Jobs that must fail on order ids whose copies still differ after cleaning.
CONFLICT_CHECKED = [
    (warehouse.run_order_header_upsert, warehouse.ORDER_HEADER_UPSERT_SQL),
    (warehouse.run_sales_fact_load, warehouse.SALES_FACT_LOAD_SQL),
]

ORDERED = [
    (extracts.run_newest_orders_preview, extracts.NEWEST_ORDERS_PREVIEW_SQL),
    (dashboards.run_top_products_by_revenue, dashboards.TOP_PRODUCTS_BY_REVENUE_SQL),
]

# The larger table set with nulls, repeats and repeated keys; its wide-table queries
# are covered at the smaller scale only, to keep the suite quick.
ODD_SKIP: set = set()


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("run,sql", ORDERED, ids=_ids(ORDERED))
def test_ordered_matches_reference(spark, sf001, run, sql):
    assert_same_rows(run(spark, sf001), sf001, sql, ordered=True)


@pytest.mark.parametrize("run", [fn for fn, _ in CONFLICT_CHECKED], ids=_ids(CONFLICT_CHECKED))
def test_conflicting_copies_fail(spark, data_root, run):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    with pytest.raises(ValueError, match="differ after cleaning"):
        run(spark, odd)
