"""Ordering operators against plain Python over small tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridepulse.operators.ordering import carry_forward, next_value, with_row_index
from ridepulse.plans.demand import load_valid_trips
from ridepulse.plans.descriptive import trip_listing_page


def _ts(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


# (id, timestamp, value): a month that opens with nulls, a month with no value
# at all, a row without a timestamp, and equal timestamps split by id.
ROWS = [
    (1, None, 5.0),
    (2, _ts(1, 3), None),
    (3, _ts(1, 4), 1.0),
    (4, _ts(1, 4), None),
    (5, _ts(1, 30), 2.0),
    (6, _ts(2, 1), None),
    (7, _ts(2, 9), None),
    (8, _ts(3, 2), None),
    (9, _ts(3, 5), 3.0),
    (10, _ts(3, 5, 1), None),
    (11, _ts(5, 1), None),
]


def _brute_carry(rows):
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[0]))
    out, last = {}, None
    for rid, _, v in ordered:
        if v is not None:
            last = v
        out[rid] = last
    return out


def test_carry_forward_matches_one_ordered_pass(spark):
    df = spark.createDataFrame(ROWS, "id int, ts timestamp, v double")
    got = carry_forward(df, "v", ["ts", "id"], F.trunc("ts", "month"), "filled")
    assert got.columns == ["id", "ts", "v", "filled"]
    assert {r["id"]: r["filled"] for r in got.collect()} == _brute_carry(ROWS)


def test_carry_forward_by_group_keeps_groups_apart(spark):
    rows = [("a", *r) for r in ROWS] + [("b", 100 + i, t, None if v is None else v * 10)
                                        for i, t, v in ROWS[1:6]]
    df = spark.createDataFrame(rows, "g string, id int, ts timestamp, v double")
    got = {(r["g"], r["id"]): r["filled"]
           for r in carry_forward(df, "v", ["ts", "id"], F.trunc("ts", "month"), "filled",
                                  by=["g"]).collect()}
    want = {("a", k): v for k, v in _brute_carry(ROWS).items()}
    want |= {("b", k): v for k, v in _brute_carry([(100 + i, t, None if v is None else v * 10)
                                                   for i, t, v in ROWS[1:6]]).items()}
    assert got == want


def test_next_value_crosses_empty_months(spark):
    times = sorted({r[1] for r in ROWS if r[1] is not None})
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = {r["ts"]: r["nxt"] for r in next_value(df, "ts", F.trunc("ts", "month"), "nxt").collect()}
    assert got == {t: (times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)}


def test_row_index_is_dense_with_a_hot_value(spark):
    # A third of the rows share one key; the id tiebreaker keeps the order total.
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k int")
    got = with_row_index(df, ["k", "id"], "pos", num_partitions=5).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted((r["pos"], r["id"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_listing_pages_match_a_plain_ordered_pass(spark, sf0001, odd):
    columns = ["trip_id", "trip_start", "pu_zone", "fare"]
    for data_dir in (sf0001, odd):
        trips = load_valid_trips(spark, data_dir, columns).select(*columns).collect()
        rows = [(i + 1, *t) for i, t in enumerate(sorted(trips, key=lambda t: (t["trip_start"], t["trip_id"])))]
        for offset, n in ((0, 10), (57, 40), (len(rows) - 3, 10), (len(rows), 5)):
            page = trip_listing_page(spark, data_dir, offset, n).collect()
            assert [tuple(r) for r in page] == rows[offset:offset + n]


def test_small_tables_get_few_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        placed = with_row_index(spark.range(1000).select((F.col("id") * 7 % 1000).alias("k")), ["k"], "pos")
        assert placed.rdd.getNumPartitions() < 10
        assert placed.where("pos != k + 1").isEmpty() and placed.count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
