"""The declared spec is consistent, and column rules hold for any input."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from stockline.spec import DATASET_TABLES, FOREIGN_KEYS, LABELS, RELATIONSHIPS, TABLES


def test_keys_come_first_and_exist():
    for name in DATASET_TABLES:
        spec = TABLES[name]
        assert spec.column_names[0] == spec.key
        assert len(set(spec.column_names)) == len(spec.column_names)


def test_relationships_bind_existing_columns_and_labels():
    for r in RELATIONSHIPS.values():
        table = TABLES[r.table]
        assert r.src_label in LABELS and r.dst_label in LABELS
        assert r.src_column in table.column_names and r.dst_column in table.column_names
        home_label = r.dst_label if r.home == "dst" else r.src_label
        home_column = r.dst_column if r.home == "dst" else r.src_column
        # The home endpoint is the backing table itself, keyed by its own key.
        assert LABELS[home_label].name == r.table and table.key == home_column
        other_label = r.src_label if r.home == "dst" else r.dst_label
        other_column = r.src_column if r.home == "dst" else r.dst_column
        # The other endpoint is found by that label's key.
        assert other_column == LABELS[other_label].key


def test_foreign_keys_point_at_keys():
    for fk in FOREIGN_KEYS:
        assert fk.column in TABLES[fk.child].column_names
        assert TABLES[fk.parent].key == fk.parent_key


quantities = st.one_of(st.none(), st.integers(min_value=-10**6, max_value=10**6))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(quantities, quantities), min_size=1, max_size=30))
def test_floored_shortage(spark, pairs):
    from pyspark.sql import functions as F

    from stockline.functions.columns import floored_shortage

    df = spark.createDataFrame(pairs, "requestedQty bigint, allocatedQty bigint")
    got = [r[0] for r in df.select(floored_shortage()).collect()]
    want = [None if r is None or a is None else max(r - a, 0) for r, a in pairs]
    assert got == want
    assert df.where(F.lit(True)).count() == len(pairs)


instants = st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2099, 12, 31)).map(lambda d: d.replace(microsecond=0))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(instants, offsets, st.booleans()), min_size=1, max_size=20))
def test_iso_instants_round_trip(spark, items):
    from stockline.functions.columns import iso_instant

    texts, want = [], []
    for moment, minutes, zulu in items:
        utc_moment = moment.replace(tzinfo=timezone.utc)
        if zulu:
            texts.append(utc_moment.strftime("%Y-%m-%dT%H:%M:%SZ"))
        else:
            local = utc_moment.astimezone(timezone(timedelta(minutes=minutes)))
            texts.append(local.isoformat())
        want.append(utc_moment)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_instant("t")).collect()]
    assert [g.replace(tzinfo=timezone.utc) if g.tzinfo is None else g.astimezone(timezone.utc) for g in got] == want


def test_command_line_finds_jobs():
    import pytest

    from stockline.__main__ import find_job
    from stockline.plans import reports

    assert find_job("shortage_report") is reports.shortage_report
    with pytest.raises(SystemExit):
        find_job("no_such_job")
