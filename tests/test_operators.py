"""Operators checked against brute force, round trips and edge cases."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stockline.operators import allocation, analytics, merge, reconcile, receipts
from stockline.operators.components import connected_orders
from stockline.operators.joins import global_rank
from stockline.session import fresh_path
from stockline.sources.tables import SchemaMismatch, conform
from stockline.spec import INVENTORY, ORDER_LINES, RECEIPTS
from stockline.streaming import receipts as receipt_streams

UTC = timezone.utc


def test_conform_refuses_lossy_and_renamed(spark):
    ok = spark.createDataFrame([("a", "o", "p", 1.0, 2.0, 0.0)], "orderLineId string, orderId string, productId string, requestedQty double, allocatedQty double, shortageQty double")
    assert conform(ok, ORDER_LINES).schema.simpleString() == ORDER_LINES.schema.simpleString()
    lossy = spark.createDataFrame([("a", "o", "p", 2.7, 2.0, 0.0)], ok.schema)
    with pytest.raises(Exception):
        conform(lossy, ORDER_LINES).collect()
    with pytest.raises(SchemaMismatch):
        conform(ok.withColumnRenamed("orderId", "order_id"), ORDER_LINES)


def test_parse_instants(spark):
    # Made-up receive times covering offsets, fractions and broken text.
    texts = [
        ("2026-09-14T02:00:00+02:00", "2026-09-14T00:00:00"),
        ("2026-09-14T00:00:00Z", "2026-09-14T00:00:00"),
        ("2026-09-14T00:00:00.250Z", "2026-09-14T00:00:00.250000"),
        ("2026-09-13T20:00:00-04:00", "2026-09-14T00:00:00"),
        ("2026-02-30T00:00:00Z", None),
        ("2026-09-14 00:00:00Z", None),
        ("2026-09-14T00:00:00", None),
        ("", None),
        ("yesterday", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "receiptId bigint, receivedAt string")
    got = {r.receiptId: r for r in receipts.parse_received(df).collect()}
    for i, (text, want) in enumerate(texts):
        value = got[i].receivedAt
        assert (value.replace(tzinfo=None).isoformat() if value else None) == want, text
        assert got[i].valid == (None if text is None else want is not None), text


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"))
    ranked = global_rank(df, [F.col("k")], "r", partitions=7).collect()
    assert sorted(r.r for r in ranked) == list(range(1, 5001))
    assert all(r.k == f"K{r.r - 1:05d}" for r in ranked)


def test_multiset_diff_counts_copies_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    e = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    got = sorted(tuple(r) for r in reconcile.multiset_diff(a, e).collect())
    assert got == [("extra", 1, None, 1), ("extra", 2, "x", 1), ("missing", 3, "y", 1)]
    assert reconcile.multiset_diff(a, a).isEmpty()


def test_multiset_diff_of_equal_tables_moves_no_rows(spark):
    a = spark.range(1000).select(F.col("id").alias("a"), F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("b"))
    diff = reconcile.multiset_diff(a, a.orderBy("b"))
    assert diff.collect() == []
    final = diff._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "EmptyRelation" in final and "hashpartitioning(a" not in final


def test_multiset_diff_and_checksum_see_where_nulls_stand(spark):
    a = spark.createDataFrame([("x", None)], "a string, b string")
    e = spark.createDataFrame([(None, "x")], "a string, b string")
    assert sorted(r.side for r in reconcile.multiset_diff(a, e).collect()) == ["extra", "missing"]
    assert not reconcile.checksums_equal(a, e)


def test_replenished_stock_reads_the_lines_once(spark):
    lines = spark.createDataFrame([("L1", "O1", "P1", 5, 1, 4), ("L2", "O1", "P1", 5, 5, 0)], ORDER_LINES.schema)
    stock = spark.createDataFrame([("I1", "P1", "W1", 6, None)], INVENTORY.schema)
    at = datetime(2026, 9, 14, 2, tzinfo=timezone.utc)
    feed = spark.createDataFrame(
        [(1, "L1", 3, "2026-09-14T01:00:00Z", at), (2, "L9", 7, "2026-09-14T01:00:00Z", at), (3, None, 7, "2026-09-14T01:00:00Z", at)], RECEIPTS.schema
    )
    new_lines, new_stock = allocation.replenish({"order_lines": lines, "inventory": stock}, feed)
    assert sorted((r.orderLineId, r.allocatedQty, r.shortageQty) for r in new_lines.collect()) == [("L1", 4, 1), ("L2", 5, 0)]
    assert [r.onHandQty for r in new_stock.collect()] == [9]
    assert new_stock._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [orderLineId") == 1


def test_ordered_diff_positions(spark):
    a = spark.createDataFrame([("O1", "L1"), ("O2", "L2")], "orderId string, orderLineId string")
    e = spark.createDataFrame([("O1", "L1"), ("O2", "L3"), ("O3", "L4")], "orderId string, orderLineId string")
    got = {r.position: r.equal for r in reconcile.ordered_diff(a, e, ["orderId", "orderLineId"]).collect()}
    assert got == {1: True, 2: False, 3: False}


def _components_brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_product = {}
    for o, p in edges:
        find(o)
        if p is not None:
            by_product.setdefault(p, []).append(o)
    for orders in by_product.values():
        for o in orders[1:]:
            a, b = find(orders[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for o in parent:
        groups.setdefault(find(o), []).append(o)
    return {o: (min(g), len(g)) for g in groups.values() for o in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"O{rng.randrange(400):04d}", f"P{rng.randrange(300):03d}" if rng.random() > 0.05 else None) for _ in range(500)]
    # A chain, so labels need many rounds to travel.
    edges += [(f"C{i:03d}", f"Q{i:03d}") for i in range(30)] + [(f"C{i + 1:03d}", f"Q{i:03d}") for i in range(30)]
    df = spark.createDataFrame(sorted(set(edges), key=str), "orderId string, productId string")
    got = {r.orderId: (r.componentId, r.componentSize) for r in connected_orders(df).collect()}
    assert got == _components_brute_force(set(edges))


def test_merges_are_idempotent_and_order_free(spark):
    t0 = datetime(2026, 9, 1, tzinfo=UTC)
    rows = [
        ("I1", "P1", "W01", 5, t0),
        ("I1", "P1", "W01", 7, t0 + timedelta(days=1)),
        ("I1", "P1", "W02", 9, t0 + timedelta(days=1)),
        ("I2", "P2", "W01", None, None),
        ("I2", "P2", "W01", 3, None),
        ("", "P3", "W01", 1, t0),
    ]
    df = spark.createDataFrame(rows, "inventoryId string, productId string, warehouseId string, onHandQty bigint, snapshotAt timestamp")
    once = sorted(tuple(r) for r in merge.merge_inventory_snapshots(None, df).collect())
    assert [r[:4] for r in once] == [("I1", "P1", "W02", 9), ("I2", "P2", "W01", 3)]
    twice = merge.merge_inventory_snapshots(merge.merge_inventory_snapshots(None, df), df)
    assert sorted(tuple(r) for r in twice.collect()) == once
    split = merge.merge_inventory_snapshots(merge.merge_inventory_snapshots(None, df.limit(2)), df.subtract(df.limit(2)))
    assert sorted(tuple(r) for r in split.collect()) == once


def test_upsert_quarantines_conflicts(spark):
    # Made-up lines: an exact repeat, a conflicting key and keyless rows.
    rows = [
        ("L1", "O1", "P1", 10, 10, 0),
        ("L1", "O1", "P1", 10, 10, 0),
        ("L2", "O1", "P1", 10, 8, 2),
        ("L2", "O1", "P1", 10, 9, 1),
        ("", "O1", "P1", 1, 1, 0),
        (None, "O1", "P1", 1, 1, 0),
    ]
    df = spark.createDataFrame(rows, ORDER_LINES.ddl)
    merged, quarantine = merge.upsert_order_lines(None, df)
    assert [tuple(r) for r in merged.collect()] == [("L1", "O1", "P1", 10, 10, 0)]
    reasons = sorted(("<null>" if r.orderLineId is None else r.orderLineId, r.reason) for r in quarantine.collect())
    assert reasons == [("", "missing key"), ("<null>", "missing key"), ("L2", "conflicting versions"), ("L2", "conflicting versions")]
    again, _ = merge.upsert_order_lines(merged, df)
    assert [tuple(r) for r in again.collect()] == [("L1", "O1", "P1", 10, 10, 0)]


def test_approximate_aggregates_are_close(spark, small_dir):
    from stockline.sources.tables import read_dataset

    ds = read_dataset(spark, small_dir)
    exact = {r.supplierId: r.orders for r in analytics.shortage_by_supplier(ds).collect()}
    approx = {r.supplierId: r.orders for r in analytics.approx_distinct_short_orders(ds).collect()}
    assert approx == exact
    values = sorted(r.v for r in ds["order_lines"].where(F.col("requestedQty") > F.col("allocatedQty")).select((F.col("requestedQty") - F.col("allocatedQty")).alias("v")).collect())
    n = len(values)
    for r in analytics.approx_shortage_quantiles(ds["order_lines"]).collect():
        import math

        rank = math.ceil(r.p * n)
        lo, hi = values[max(0, rank - 1 - n // 100)], values[min(n - 1, rank - 1 + n // 100)]
        assert lo <= r.shortageQty <= hi


def _write_feed(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECEIPTS.ddl).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_receipt_stream_restarts_without_double_counting(spark):
    base = fresh_path(spark, "feed")
    feed = f"{base}/in"
    lines = spark.createDataFrame([("L1", "O1", "P1", 10, 5, 5), ("L2", "O1", "P2", 10, 0, 10)], ORDER_LINES.ddl)
    t = datetime(2026, 9, 14, tzinfo=UTC)
    # A made-up feed: receipt 1 delivered again in a later file, a late row,
    # a receipt for an unknown line and one with a broken time.
    first = [(1, "L1", 3, "2026-09-14T01:00:00Z", t), (2, "L2", 4, "2026-09-14T02:00:00+02:00", t)]
    second = [(1, "L1", 3, "2026-09-14T01:00:00Z", t + timedelta(days=1)), (3, "L9", 4, "2026-09-14T01:00:00Z", t),
              (4, "L2", 2, "broken", t), (5, "L1", 0, "2026-09-14T01:00:00Z", t),
              (6, "L1", 1, "2026-09-01T00:00:00Z", t + timedelta(days=13))]
    _write_feed(spark, feed, [first])
    checkpoint, output = f"{base}/checkpoint", f"{base}/totals"
    receipt_streams.replenish_lines_stream(spark, f"{feed}/*", lines, checkpoint, output)
    spark.createDataFrame(second, RECEIPTS.ddl).coalesce(1).write.parquet(f"{feed}/part=001")
    totals = receipt_streams.replenish_lines_stream(spark, f"{feed}/*", lines, checkpoint, output)
    got = {r.orderLineId: (r.receivedQty, r.receipts) for r in totals.collect()}
    assert got == {"L1": (4, 2), "L2": (6, 2)}
    rerun = receipt_streams.replenish_lines_stream(spark, f"{feed}/*", lines, checkpoint, output)
    assert {r.orderLineId: (r.receivedQty, r.receipts) for r in rerun.collect()} == got


def test_every_short_line_is_accounted_for(spark, small_dir):
    from stockline.plans import reports

    rows = {r.outcome: r for r in reports.shortage_report_gaps(spark, small_dir).collect()}
    assert len(rows) == 6 and rows["reported"].lines > 0
    assert sum(r.lines for r in rows.values()) == reports.short_lines(spark, small_dir).count()
    assert sum(r.reportRows for r in rows.values()) == reports.shortage_report(spark, small_dir).count()


def test_repeated_batches_count_once_and_old_totals_go(spark, tmp_path):
    from stockline.streaming.totals import latest_batch, read_totals, totals_writer

    path, schema = str(tmp_path / "totals"), "k string, n bigint"
    add = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    batches = [spark.createDataFrame(rows, schema) for rows in ([("a", 1), (None, 5)], [("a", 2), ("b", 1)], [], [("b", 4)])]
    totals = lambda: {r.k: r.n for r in read_totals(spark, path, schema).collect()}
    assert totals() == {}
    write = totals_writer(path, add, add)
    write(batches[0], 0)
    write(batches[1], 1)
    assert totals() == {"a": 3, None: 5, "b": 1}
    # Stopped after the totals were written, before the stream noted the batch as done.
    restarted = totals_writer(path, add, add)
    restarted(batches[1], 1)
    assert totals() == {"a": 3, None: 5, "b": 1}
    # Stopped while writing: a table without its success mark is passed over and written anew.
    restarted(batches[2], 2)
    (tmp_path / "totals" / "after_batch_2" / "_SUCCESS").unlink()
    assert latest_batch(spark, path) == 1
    for batch_id in (2, 3):
        totals_writer(path, add, add)(batches[batch_id], batch_id)
    assert totals() == {"a": 3, None: 5, "b": 5}
    steady = totals_writer(path, add, add)
    for batch_id in range(4, 8):
        steady(batches[3], batch_id)
    assert totals()["b"] == 21 and not (tmp_path / "totals" / "after_batch_5").exists()


def test_daily_receipts_stream_counts_late_rows_once(spark):
    base = fresh_path(spark, "daily")
    feed = f"{base}/in"
    t = datetime(2026, 9, 20, tzinfo=UTC)
    # Made-up receipts: a repeat, a row arriving days late, a broken time and a null quantity.
    first = [(1, "L1", 3, "2026-09-14T23:30:00-02:00", t), (2, "L2", -1, "2026-09-14T00:00:00Z", t)]
    second = [(1, "L1", 3, "2026-09-14T23:30:00-02:00", t + timedelta(days=2)), (3, "L1", 5, "2026-09-10T08:00:00Z", t + timedelta(days=9)),
              (4, "L1", 5, "not a time", t), (5, "L1", None, "2026-09-10T08:00:00Z", t)]
    _write_feed(spark, feed, [first])
    args = (f"{base}/checkpoint", f"{base}/totals")
    receipt_streams.daily_receipts_stream(spark, f"{feed}/*", *args)
    spark.createDataFrame(second, RECEIPTS.ddl).coalesce(1).write.parquet(f"{feed}/part=001")
    got = {r.day.isoformat(): (r.receipts, r.units) for r in receipt_streams.daily_receipts_stream(spark, f"{feed}/*", *args).collect()}
    assert got == {"2026-09-15": (1, 3), "2026-09-14": (1, -1), "2026-09-10": (1, 5)}


def test_open_shortage_stream_equals_batch(spark, small_dir):
    from stockline.sources.tables import read_table, stream_path
    from stockline.streaming.shortage import open_shortage_stream

    base = fresh_path(spark, "shortage")
    orders = read_table(spark, small_dir, "sales_orders")
    got = open_shortage_stream(spark, stream_path(small_dir, "order_lines"), orders, f"{base}/checkpoint", f"{base}/totals")
    lines = read_table(spark, small_dir, "order_lines")
    open_ids = orders.where(F.col("status") == "Open").select("orderId").distinct()
    want = (
        lines.where((F.col("requestedQty") > F.col("allocatedQty")) & F.col("productId").isNotNull())
        .join(open_ids, "orderId", "left_semi")
        .groupBy("productId")
        .agg(F.count(F.lit(1)).alias("shortLines"), F.sum(F.col("requestedQty") - F.col("allocatedQty")).alias("shortageQty"))
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from stockline.plans import allocation as allocation_jobs
    from stockline.plans import reports as report_jobs

    def run():
        return (
            sorted(tuple(r) for r in report_jobs.daily_shortage_by_due_date(spark, small_dir).collect()),
            sorted(str(tuple(r)) for r in report_jobs.weekly_orders_at_risk(spark, small_dir).selectExpr("unix_micros(windowStart)", "orders").collect()),
            sorted(r[0] for r in allocation_jobs.gen_orders(spark, small_dir).selectExpr("unix_micros(dueAt)").collect()),
        )

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_checksum_sees_copies_and_changes(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    same = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "a int, b string")
    fewer = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    changed = spark.createDataFrame([(1, None), (1, ""), (2, "x")], "a int, b string")
    assert reconcile.checksums_equal(a, same)
    assert not reconcile.checksums_equal(a, fewer)
    assert not reconcile.checksums_equal(a, changed)


def test_merge_jobs_update_tables_in_place(spark):
    from stockline.plans import merges
    from stockline.sources.versions import latest

    t0 = datetime(2026, 9, 1, tzinfo=UTC)
    rows = [("I1", "P1", "W01", 5, t0), ("I1", "P1", "W01", 7, t0 + timedelta(days=1)), ("I2", "P2", "W01", 3, t0)]
    updates = spark.createDataFrame(rows, "inventoryId string, productId string, warehouseId string, onHandQty bigint, snapshotAt timestamp")
    target = fresh_path(spark, "stock")
    first = sorted(tuple(r)[:4] for r in merges.merge_inventory(spark, target, updates).collect())
    again = sorted(tuple(r)[:4] for r in merges.merge_inventory(spark, target, updates).collect())
    assert first == again == [("I1", "P1", "W01", 7), ("I2", "P2", "W01", 3)]
    lines = spark.createDataFrame([("L1", "O1", "P1", 10, 10, 0), ("L2", "O1", "P1", 1, 0, 1), ("L2", "O1", "P1", 1, 1, 0)], ORDER_LINES.ddl)
    run = fresh_path(spark, "lines")
    merged = merges.upsert_lines(spark, f"{run}/t", f"{run}/q", lines)
    assert [r.orderLineId for r in merged.collect()] == ["L1"]
    assert latest(spark, f"{run}/q").count() == 2
    again = merges.upsert_lines(spark, f"{run}/t", f"{run}/q", lines)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in merged.collect()]
    assert latest(spark, f"{run}/q").count() == 2
