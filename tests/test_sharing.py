"""Sharing out stock against a plain loop, and rows written by hand."""

import random

import pytest
from pyspark.sql import functions as F

from stockline.operators import cleaning, sharing
from stockline.operators.cleaning import kept, quarantined, split_dataset
from stockline.operators.checks import validate_dataset
from stockline.operators.generate import Sizes, generate
from stockline.operators.joins import running_total
from stockline.session import stage
from stockline.spec import TABLES

from tests.fixtures import UTC, demo, instant


@pytest.fixture(scope="module")
def table(spark):
    return lambda name, *rows: spark.createDataFrame(list(rows), TABLES[name].schema)


@pytest.fixture(scope="module")
def busy(table):
    """600 short lines, a third of them for one product, with due instants that repeat or are missing."""
    rng = random.Random(6)
    due = [instant(f"2026-09-{day:02}T00:00:00Z") for day in range(10, 15)] + [None]
    orders = [(f"O{i}", "Open", rng.choice(due)) for i in range(90)]
    product = lambda: "P0" if rng.random() < 0.33 else f"P{rng.randrange(1, 40)}"
    lines = [(f"L{i}", f"O{rng.randrange(90)}", product(), asked := rng.randrange(1, 9), held := rng.randrange(asked), asked - held) for i in range(600)]
    stock = [(f"I{i}", f"P{i}", "W1", rng.randrange(900 if i == 0 else 60), due[0]) for i in range(35)]
    ds = {"sales_orders": table("sales_orders", *orders), "order_lines": table("order_lines", *lines), "inventory": table("inventory", *stock)}
    return ds, orders, lines, {p: qty for _, p, _, qty, _ in stock}


def by_due(lines, orders, missing):
    due = {order: at for order, _, at in orders}
    return sorted(lines, key=lambda l: (due[l[1]] or missing, l[1], l[0]))


def test_free_stock_goes_to_the_earliest_due_lines(busy):
    ds, orders, lines, stock = busy
    free = {p: max(qty - sum(l[4] for l in lines if l[2] == p), 0) for p, qty in stock.items()}
    want = {}
    for line, order, product, asked, held, _ in by_due(lines, orders, instant("2030-01-01T00:00:00Z")):
        granted = min(asked - held, free.get(product, 0))
        free[product] = free.get(product, 0) - granted
        want[line] = (order, product, asked - held, granted, asked - held - granted)
    got = {r[0]: tuple(r[1:]) for r in sharing.allocate_free_stock(ds).collect()}
    assert got == want and 0 < sum(g[3] > 0 for g in got.values()) < 600


def test_overbooked_stock_is_taken_from_the_latest_due_lines(busy):
    ds, orders, lines, stock = busy
    over = {p: sum(l[4] for l in lines if l[2] == p) - stock.get(p, 0) for p in {l[2] for l in lines}}
    want = {}
    for line, order, product, _, held, _ in reversed(by_due(lines, orders, instant("2030-01-01T00:00:00Z"))):
        released = min(held, max(over[product], 0))
        over[product] -= released
        if released:
            want[line] = (order, product, released, held - released)
    got = {r[0]: tuple(r[1:]) for r in sharing.release_overbooked_stock(ds).collect()}
    assert got == want and want


def test_orders_are_completed_in_turn_or_take_nothing(busy, table):
    ds, orders, lines, stock = busy
    # Few lines an order, one without a product, one repeated: some orders fit and leave units to later ones.
    lines = [*lines[:150], ("L600", "O1", None, 2, 1, 1)]
    free = {p: max(qty - sum(l[4] for l in lines if l[2] == p), 0) for p, qty in stock.items()}
    due = {order: at for order, _, at in orders}
    want = {}
    for order in sorted({l[1] for l in lines}, key=lambda o: (due[o] or instant("2030-01-01T00:00:00Z"), o)):
        needs = {}
        for _, _, product, asked, held, _ in (l for l in lines if l[1] == order):
            needs[product] = needs.get(product, 0) + asked - held
        done = all(free.get(p, 0) >= n for p, n in needs.items())
        for p in needs if done else ():
            free[p] -= needs[p]
        want[order] = (due[order], sum(needs.values()), done)
    got = sharing.complete_orders_from_stock(dict(ds, order_lines=table("order_lines", *lines, lines[0])))
    got = {r.orderId: (r.dueAt and r.dueAt.astimezone(UTC), r.shortageQty, r.completed) for r in got.collect()}
    assert got == want and {d for *_, d in want.values()} == {True, False}


def test_all_or_nothing_takes_several_passes(spark):
    rng = random.Random(2)
    free = {"a": 60, "b": 45, "c": 30}
    claims = [(i, p, rng.randrange(1, 12), free[p]) for i in range(120) for p in rng.sample("abc", rng.randrange(1, 4))]
    left, want = dict(free), set()
    for i in range(120):
        needs = {p: n for j, p, n, _ in claims if j == i}
        if all(n <= left[p] for p, n in needs.items()):
            want.add(i)
            left = {p: left[p] - needs.get(p, 0) for p in left}
    df = spark.createDataFrame(claims, "orderId long, productId string, wanted long, units long")
    assert {r.orderId for r in sharing.served_whole(df, [F.col("orderId")]).collect()} == want


def test_running_totals_cross_parts(spark):
    rows = [(("hot", "b", "c")[i % 7 if i % 7 < 3 else 0], i, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = running_total(df, "g", [F.col("i")], "v", "sum", partitions=9)
    assert got.columns == ["g", "i", "v", "sum"]
    assert {(r.g, r.i): r["sum"] for r in got.collect()} == {(g, i): sum(v for h, j, v in rows if h == g and j <= i) for g, i, _ in rows}


def test_changed_allocations_give_new_shortages(table):
    lines = table("order_lines", ("A", "O", "P", 5, 1, 4), ("B", "O", "P", 5, 9, 7), ("C", "O", "P", 5, None, None))
    changes = lines.sparkSession.createDataFrame([("A", 3), ("X", 1)], "orderLineId string, units long")
    got = {r[0]: (r.allocatedQty, r.shortageQty) for r in sharing.with_changed_allocation(lines, changes).collect()}
    assert got == {"A": (4, 1), "B": (9, 0), "C": (None, None)}


def test_only_lines_that_can_change_are_matched_with_changes(table):
    lines = table("order_lines", ("A", "O", "P", 5, 1, 4), ("A", "O", "P", 5, 1, 4), ("B", "O", "P", 5, 9, 7), ("C", "O", "P", None, 2, 1))
    changes = lines.sparkSession.createDataFrame([("A", 3), ("B", 1)], "orderLineId string, units long")
    got = sharing.with_changed_allocation(lines, changes, F.col("requestedQty") > F.col("allocatedQty"))
    assert sorted((r[0], r.allocatedQty, r.shortageQty) for r in got.collect()) == [("A", 4, 1), ("A", 4, 1), ("B", 9, 0), ("C", 2, None)]


def test_lines_with_a_shared_key_get_nothing(table):
    """A key may be shared with a line of a closed order; equal lines count once."""
    at = instant("2026-09-12T00:00:00Z")
    lines = table("order_lines", *[("A", "O1", "P", 5, 1, 4)] * 2, ("B", "O1", "P", 5, 1, 4), ("B", "O2", "P", 5, 1, 4), ("", "O1", "P", 5, 1, 4), (None, "O1", "P", 5, 1, 4))
    orders = table("sales_orders", ("O1", "Open", at), ("O1", "Closed", at), ("O2", "Closed", at))
    ds = {"order_lines": lines, "sales_orders": orders, "inventory": table("inventory", ("I", "P", "W1", 6, at))}
    assert [tuple(r) for r in sharing.allocate_free_stock(ds).collect()] == [("A", "O1", "P", 4, 2, 2)]


def test_rows_are_set_aside_with_the_reason(spark, table):
    at = instant("2026-09-15T00:00:00Z")
    ds = {
        "suppliers": table("suppliers", ("S1", "One", 1), ("S1", "One", 1), ("S2", "Two", None), ("S3", "Three", 1), ("S3", "Three", 2), ("", "None", 1)),
        "products": table("products", ("P1", "S1", "a"), ("P2", "S2", "b"), ("P3", "S1", "c"), ("P4", "S1", "d")),
        "inventory": table("inventory", ("I1", "P1", "W1", 5, at), ("I2", "P2", "W1", 5, at), ("I3", "P3", "W1", 5, at), ("I4", "P3", "W2", 5, at), ("I5", "P4", "W1", -1, at)),
        "sales_orders": table("sales_orders", ("O1", "Open", at), ("O2", "Closed", at), ("O3", "Open", None)),
        "order_lines": table(
            "order_lines",
            ("A", "O1", "P1", 9, 5, 4),
            ("B", "O2", "P1", 9, 9, 0),
            ("C", "O1", "P3", 2, 1, 1),
            ("D", "O2", "P3", 2, 1, 1),
            ("E", "O3", "P1", 2, 1, 1),
            ("F", "O1", "P2", 2, 1, 1),
            ("G", "O1", "P1", 2, 3, 0),
            ("H", "O1", "P1", 2, 1, 2),
        ),
    }
    rows = split_dataset(ds)
    aside = {name: {r[0]: r.reason for r in quarantined(df).collect()} for name, df in rows.items()}
    assert aside == {
        "suppliers": {"S2": "missing value", "S3": "key of differing rows", "": "empty key"},
        "products": {"P2": "unknown supplier"},
        "inventory": {"I2": "unknown product", "I3": "several stock rows of a product", "I4": "several stock rows of a product", "I5": "negative quantity"},
        "sales_orders": {"O3": "missing value"},
        "order_lines": {
            "C": "open orders hold more than the stock",
            "E": "unknown order",
            "F": "unknown product",
            "G": "allocated more than requested",
            "H": "wrong shortage",
        },
    }
    clean = {name: kept(df) for name, df in rows.items()}
    assert validate_dataset(clean).isEmpty()
    assert sorted(r[0] for r in clean["order_lines"].collect()) == ["A", "B", "D"]


def test_a_clean_dataset_is_kept_whole(spark):
    rows = split_dataset(demo(spark))
    assert {name: kept(df).count() for name, df in rows.items()} == {"suppliers": 3, "products": 12, "inventory": 12, "sales_orders": 8, "order_lines": 16}


def test_lines_stay_in_place_when_few_keys_are_at_fault(spark, monkeypatch):
    plans = []

    def recorded(df, prefix):
        if prefix == "order_lines":
            plans.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return stage(df, prefix)

    monkeypatch.setattr(cleaning, "stage", recorded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Too little for the products or orders, but enough for the keys at fault.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        rows = split_dataset(generate(spark, "initial", Sizes(suppliers=5, products=5000, orders=5000)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert kept(rows["order_lines"]).count() == 10000
    # Lines and orders meet once; after that no line moves.
    assert plans == [2, 0]
