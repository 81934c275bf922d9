"""The stored graph follows published tables only when it is rebuilt, and never half of them."""

import pytest

from stockline.operators.generate import Sizes
from stockline.plans import recovery
from stockline.session import fresh_namespace

from tests.fixtures import demo


def test_the_graph_follows_each_scenario_once_rebuilt(spark):
    got = recovery.run_scenarios(spark, Sizes(), fresh_namespace(spark), "tests").collect()
    assert [tuple(r) for r in got] == [(1, "initial", 9, None, 9), (2, "replenished", 5, 9, 5), (3, "initial", 9, 5, 9)]


def test_a_broken_publish_is_completed_before_the_graph_is_rebuilt(spark):
    ds = demo(spark)
    ds = {name: df.union(df.limit(1)) if name in ("products", "order_lines") else df for name, df in ds.items()}
    got = {r[0]: tuple(r[1:]) for r in recovery.resume_publish(spark, ds, fresh_namespace(spark), "tests").collect()}
    assert got == {
        "suppliers": (3, 3, 3, 3),
        "products": (12, 12, 13, 12),
        "inventory": (12, 12, 12, 12),
        "sales_orders": (8, 8, 8, 8),
        "order_lines": (17, 16, 17, 16),
    }
