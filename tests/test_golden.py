"""The demo dataset in both scenarios and the answers it must give."""

from pyspark.sql import functions as F

from stockline.operators import allocation, analytics, checks, reports
from stockline.operators.generate import Sizes, dataset_summary, generate

from tests.fixtures import demo, edit, instant

INITIAL_REPORT = [
    ("O001", "OL001", "P01", "S01", 4),
    ("O002", "OL003", "P03", "S03", 2),
    ("O003", "OL005", "P05", "S02", 3),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_generated_tables_have_demo_shape(spark):
    ds = demo(spark)
    counts = {r.tableName: r.rowCount for r in reports.table_counts(ds).collect()}
    assert counts == {"suppliers": 3, "products": 12, "inventory": 12, "sales_orders": 8, "order_lines": 16}
    assert rows(ds["suppliers"].orderBy("supplierId")) == [
        ("S01", "Demo Supplier 1", 2),
        ("S02", "Demo Supplier 2", 3),
        ("S03", "Demo Supplier 3", 4),
    ]
    on_hand = {r.productId: r.onHandQty for r in ds["inventory"].collect()}
    assert on_hand == {"P01": 16, "P02": 20, "P03": 18, "P04": 20, "P05": 7, "P06": 10, "P07": 10,
                       "P08": 10, "P09": 10, "P10": 10, "P11": 10, "P12": 10}
    due = ds["sales_orders"].where(F.col("orderId") == "O008").first().dueAt
    assert due.replace(tzinfo=None).isoformat() == "2026-09-21T12:00:00"


def test_generation_is_deterministic_and_validates(spark):
    a = generate(spark, "initial", Sizes())
    b = generate(spark, "initial", Sizes())
    for name in a:
        assert sorted(rows(a[name])) == sorted(rows(b[name]))
    assert checks.validate_dataset(a).isEmpty()
    assert checks.validate_dataset(generate(spark, "replenished", Sizes())).isEmpty()


def test_unknown_scenario_is_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        generate(spark, "tomorrow", Sizes())


def test_summary_totals(spark):
    initial = {r.tableName: r for r in dataset_summary(demo(spark)).collect()}
    assert initial["inventory"].totalOnHand == 151 and initial["order_lines"].totalAllocated == 151
    replenished = {r.tableName: r for r in dataset_summary(demo(spark, "replenished")).collect()}
    assert replenished["inventory"].totalOnHand == 155 and replenished["order_lines"].totalAllocated == 155


def test_shortage_report_initial_and_replenished(spark):
    assert rows(reports.shortage_report(demo(spark))) == INITIAL_REPORT
    assert rows(reports.shortage_report(demo(spark, "replenished"))) == INITIAL_REPORT[1:]
    assert rows(reports.shortage_report_sql(spark, demo(spark))) == INITIAL_REPORT


def test_acceptance_questions(spark):
    ds = demo(spark)
    assert rows(reports.supplier_impact(ds, "S01")) == [("O001",)]
    assert rows(reports.supplier_impact(demo(spark, "replenished"), "S01")) == []
    assert rows(reports.supplier_impact(ds, "s01")) == []
    answers = {r.orderId: r.hasShortage for r in reports.order_has_shortage(ds, ["O004", "O999", "O001", None, "O001"]).collect()}
    assert answers == {"O004": False, "O999": None, "O001": True, None: None}
    lookup = rows(reports.order_lookup(ds, ["O999", "o001"]).select("orderId", "found", "status"))
    assert sorted(lookup) == [("O999", False, None), ("o001", False, None)]
    at_risk = reports.orders_at_risk(ds).orderBy("orderId").collect()
    assert [r.orderId for r in at_risk] == ["O001", "O002", "O003"]
    assert at_risk[0].windowStart.replace(tzinfo=None).isoformat() == "2026-09-14T00:00:00"
    assert {r.orderId: (r.shortageQty, r.shortLines) for r in reports.shortage_by_order(ds["order_lines"]).collect()} == {
        "O001": (4, 1), "O002": (2, 1), "O003": (3, 1)
    }


def test_window_boundaries(spark):
    ds = demo(spark)
    is_o001 = F.col("orderId") == "O001"
    def report_orders(d):
        return [r.orderId for r in reports.shortage_report(d).collect()]

    assert "O001" not in report_orders(edit(ds, "sales_orders", is_o001, status="Closed"))
    assert "O001" not in report_orders(edit(ds, "sales_orders", is_o001, status="open"))
    assert "O001" not in report_orders(edit(ds, "sales_orders", is_o001, dueAt=instant("2026-09-21T00:00:00Z")))
    assert "O001" not in report_orders(edit(ds, "sales_orders", is_o001, dueAt=instant("2026-09-13T23:59:59Z")))
    assert "O001" in report_orders(edit(ds, "sales_orders", is_o001, dueAt=instant("2026-09-14T00:00:00Z")))


def _rules(ds):
    return {r.rule for r in checks.validate_dataset(ds).select("rule").distinct().collect()}


def test_mutations_fail_the_right_rules(spark):
    ds = demo(spark)
    repeated = dict(ds, sales_orders=ds["sales_orders"].unionByName(ds["sales_orders"].where(F.col("orderId") == "O001")))
    assert _rules(repeated) == {"C1"}
    assert "C4" in _rules(edit(ds, "products", F.col("productId") == "P01", supplierId="S99"))
    assert "C10" in _rules(edit(ds, "inventory", F.col("inventoryId") == "I001", onHandQty=0))
    negative = _rules(edit(ds, "order_lines", F.col("orderLineId") == "OL001", allocatedQty=-1))
    assert {"C7", "C9"} <= negative
    assert _rules(edit(ds, "order_lines", F.col("orderLineId") == "OL001", shortageQty=99)) == {"C9"}


def test_strict_validation_raises(spark):
    import pytest

    ds = edit(demo(spark), "order_lines", F.col("orderLineId") == "OL001", shortageQty=99)
    with pytest.raises(checks.ValidationError):
        checks.assert_valid(checks.validate_dataset(ds))


def test_allocation_transforms(spark):
    ds = demo(spark)
    alloc = {r.productId: r.allocated for r in allocation.allocated_by_product(ds).collect()}
    assert alloc["P01"] == 16 and alloc["P05"] == 7
    snapshot = {r.productId: (r.inventoryId, r.onHandQty) for r in allocation.inventory_snapshot(ds).collect()}
    assert snapshot["P01"] == ("I001", 16) and snapshot["P12"] == ("I012", 10)


def test_replenish_reproduces_the_replenished_scenario(spark):
    ds = demo(spark)
    # A made-up receipt of four units for line OL001.
    receipts = spark.createDataFrame(
        [(1, "OL001", 4, "2026-09-14T01:00:00Z", instant("2026-09-14T01:05:00Z"))],
        "receiptId bigint, orderLineId string, qty bigint, receivedAt string, loadedAt timestamp",
    )
    lines, inventory = allocation.replenish(ds, receipts)
    want = demo(spark, "replenished")
    assert sorted(rows(lines)) == sorted(rows(want["order_lines"]))
    assert sorted(rows(inventory)) == sorted(rows(want["inventory"]))


def test_group_by_supplier(spark):
    by_supplier = {r.supplierId: (r.shortLines, r.orders, r.shortageQty) for r in analytics.shortage_by_supplier(demo(spark)).collect()}
    assert by_supplier == {"S01": (1, 1, 4), "S02": (1, 1, 3), "S03": (1, 1, 2)}


def test_acceptance_answers(spark):
    from stockline.plans.publishing import answer_acceptance_cases

    answers = answer_acceptance_cases(demo(spark), "S01", "O004", "O999").collect()
    by_case = {}
    for r in answers:
        by_case.setdefault(r.caseId, []).append(r)
    assert sorted((r.itemId, r.quantity) for r in by_case["shortages"]) == [("OL001", 4), ("OL003", 2), ("OL005", 3)]
    assert [r.itemId for r in by_case["supplier"]] == ["O001"]
    assert [(r.status, r.quantity) for r in by_case["allocated"]] == [("answered", 0)]
    assert [(r.status, r.itemId) for r in by_case["missing"]] == [("not_found", "O999")]
    assert sorted(r.itemId for r in by_case["ambiguous"]) == ["O001", "O002", "O003"]
    assert all(r.status == "window_stated" for r in by_case["ambiguous"])
    assert [r.status for r in by_case["unknown-cause"]] == ["cannot_determine"]
    assert [r.status for r in by_case["access"]] == ["outside_data"]
