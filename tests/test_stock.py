"""Stock questions on small tables with expected rows written by hand."""

import pytest

from stockline.operators import analytics
from stockline.spec import TABLES

from tests.fixtures import instant


@pytest.fixture(scope="module")
def table(spark):
    return lambda name, *rows: spark.createDataFrame(list(rows), TABLES[name].schema)


@pytest.fixture(scope="module")
def ds(table):
    early, late = instant("2026-09-01T00:00:00Z"), instant("2026-09-10T00:00:00Z")
    return {
        "suppliers": table("suppliers", ("S1", "One", 2), ("S1", "One", 3), ("S2", "Two", -1)),
        "products": table("products", ("P1", "S1", "a"), ("P2", "S2", "b"), ("P3", "S1", "c"), ("P3", "S2", "c")),
        "inventory": table(
            "inventory",
            ("I1", "P1", "W1", 99, early),
            ("I1", "P1", "W1", 5, late),
            ("I1", "P1", "W1", 5, late),
            ("I2", "P1", "W2", 1, None),
            ("I3", "P2", "W1", -4, late),
        ),
        "sales_orders": table(
            "sales_orders",
            ("O1", "Open", instant("2026-09-15T00:00:00Z")),
            ("O1", "Open", instant("2026-09-15T00:00:00Z")),
            ("O2", "Open", instant("2026-09-20T00:00:00Z")),
            ("O3", "Closed", instant("2026-09-15T00:00:00Z")),
            ("O4", "Open", None),
        ),
        "order_lines": table(
            "order_lines",
            ("L1", "O1", "P1", 4, 1, 3),
            ("L1", "O1", "P1", 4, 1, 3),
            ("L2", "O2", "P1", 6, 6, 0),
            ("L3", "O3", "P1", 100, 0, 100),
            ("L4", "O4", "P2", 2, None, None),
            ("L5", "O1", "P3", 1, 0, 1),
            ("L5", "O1", "P3", 2, 0, 2),
        ),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_take_the_last_count_not_after_their_due_instant(ds, table):
    due = instant("2026-09-15T00:00:00Z")
    counts = table(
        "inventory",
        ("I1", "P1", "W1", 7, instant("2026-09-01T00:00:00Z")),
        ("I2", "P1", "W1", 2, due),
        ("I3", "P1", "W2", 3, due),
        ("I4", "P1", "W1", 50, instant("2026-09-16T00:00:00Z")),
    )
    found = analytics.stock_asof_due(dict(ds, inventory=counts)).select("orderLineId", "onHandAtDue").distinct().na.fill(-1)
    assert rows(found) == [("L1", 5), ("L5", -1)]
