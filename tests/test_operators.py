"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.functions.dates import DATE_ORDERS, parse_by_order, parse_ordered_date, without_time
from tidewater.operators import manifest as mf
from tidewater.operators import receivers as rcv
from tidewater.operators import spline
from tidewater.operators.asof import nearest_in_time
from tidewater.operators.sequence import number_in_order, number_within, previous_within, rank_times_within
from tidewater.operators.ledger import Load
from tidewater.operators.store import Store
from tidewater.session import run_dir


def T(h, m=0, d=1):
    return dt.datetime(2023, 5, d, h, m)


def test_trim_to_windows_expand_and_overlap(spark):
    readings = spark.createDataFrame(
        [(1, i, T(i), float(i)) for i in range(10)] + [(2, 0, T(3), 1.0)],
        "file_id long, line_no long, t_date timestamp, temp double")
    windows = spark.createDataFrame(
        [("A-1", 1, T(2), T(4)), ("A-2", 1, T(4), T(6)), ("A-3", 1, T(8), T(8)),
         ("A-4", 1, None, T(9)), ("B-1", 2, T(5), T(1))],
        "t_uid string, file_id long, start_time timestamp, end_time timestamp")
    got = sorted((r.t_uid, r.line_no) for r in mf.trim_to_windows(readings, windows).collect())
    assert got == [("A-1", 2), ("A-1", 3), ("A-1", 4), ("A-2", 4), ("A-2", 5), ("A-2", 6),
                   ("A-3", 8), ("A-3", 9)]
    not_expanded = mf.trim_to_windows(readings, windows, expand=False).where("t_uid = 'A-3'")
    assert [r.line_no for r in not_expanded.collect()] == [8]


def test_nearest_in_time_equals_brute_force(spark):
    rnd = random.Random(7)
    reads, cands = [], []
    for s in ("a", "b", "c"):
        for i in range(60):
            reads.append((s, i, T(0, 0) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))))
        for k in range(0, 24 * 5, 3):
            if rnd.random() < 0.8:
                cands.append((s, T(0, 0) + dt.timedelta(hours=k, minutes=1),
                              None if rnd.random() < 0.1 else rnd.random()))
    cands.append(("c", T(12, 1), 0.5))
    reads.append(("d", 0, T(5)))
    r = spark.createDataFrame(reads, "k string, line_no long, t timestamp")
    c = spark.createDataFrame(cands, "k string, ct timestamp, v double").dropDuplicates(["k", "ct"])
    got = {(x.k, x.line_no): (x.ct, x.v) for x in
           nearest_in_time(r, c, "k", "t", "ct", ["v"]).collect()}
    cl = c.collect()
    for k, line_no, t in reads:
        mine = sorted((abs((x.ct - t).total_seconds()), x.ct, x.v) for x in cl if x.k == k)
        want = (mine[0][1], mine[0][2]) if mine else (None, None)
        assert got[(k, line_no)] == want


def test_number_and_previous_within_split_groups(spark):
    rows = [("hot", i, T(0) + dt.timedelta(minutes=i % 500), float(i)) for i in range(1200)]
    rows += [("cold", i, T(1) + dt.timedelta(minutes=i), float(-i)) for i in range(5)]
    rows += [(None, 0, T(2), 1.0)]
    df = spark.createDataFrame(rows, "g string, line_no long, t timestamp, v double")
    got = number_within(df, ["g"], ["t", "line_no"], "t", rows_per_bucket=100)
    want = sorted(rows, key=lambda x: (str(x[0]), x[2], x[1]))
    seq = {}
    for g, line_no, t, v in want:
        seq.setdefault(g, []).append(line_no)
    for r in got.collect():
        assert seq[r.g][r.seq - 1] == r.line_no
    prev = previous_within(df, ["g"], ["t", "line_no"], "t", ["v"], rows_per_bucket=100)
    by_key = {(x[0], x[1]): x for x in rows}
    for r in prev.collect():
        i = seq[r.g].index(r.line_no)
        if i == 0:
            assert not r.prev_exists and r.prev_v is None
        else:
            assert r.prev_exists and r.prev_v == by_key[(r.g, seq[r.g][i - 1])][3]


def test_spline_keeps_straight_lines_and_smooths_noise(spark):
    rows = []
    for i in range(300):
        rows.append(("line", T(0) + dt.timedelta(minutes=10 * i), 2.0 + 0.01 * i))
    rnd = np.random.default_rng(1)
    for i in range(120):
        rows.append(("noisy", T(0) + dt.timedelta(minutes=10 * i), float(5 * (i > 60) + rnd.normal(0, 1))))
    rows += [("tiny", T(0), 3.0), ("tiny", T(1), 4.0)]
    df = spark.createDataFrame(rows, "t_uid string, t_date timestamp, confidence double")
    out = spline.smooth_scores(df).collect()
    line = [(r.confidence, r.smoothed) for r in out if r.t_uid == "line"]
    assert max(abs(a - b) for a, b in line) < 1e-6
    tiny = sorted((r.confidence, r.smoothed) for r in out if r.t_uid == "tiny")
    assert tiny == [(3.0, 3.0), (4.0, 4.0)]
    noisy = [r for r in out if r.t_uid == "noisy"]
    raw_var = np.var([r.confidence for r in noisy])
    fit_var = np.var([r.confidence - r.smoothed for r in noisy])
    assert fit_var < raw_var


def test_store_append_and_promote_are_idempotent(spark):
    store = Store(spark, run_dir(spark, "store-test"))
    store.reset_staging()
    readings = spark.createDataFrame(
        [("X-1", T(1), 45.0, -60.0, 4.0, None, None), ("X-1", T(2), 45.0, -60.0, 4.0, None, None)],
        "t_uid string, t_date timestamp, lat_dd double, lon_dd double, temp double, depth_m double, "
        "inwater int")
    deps = spark.createDataFrame([("X-1", "X", "f.csv")], "m_uid string, pid string, file_s string")
    for _ in range(2):
        store.append(readings, deps, staged=True)
    assert store.readings(staged=True).count() == 2
    for _ in range(2):
        store.promote()
    assert store.readings().count() == 2 and store.deployments().count() == 1


def test_a_load_that_stops_halfway_leaves_nothing_visible(spark, monkeypatch, tmp_path):
    store = Store(spark, str(tmp_path))
    readings = spark.createDataFrame([("X-1", T(1), 4.0)], "t_uid string, t_date timestamp, temp double")
    deps = spark.createDataFrame([("X-1", "X")], "m_uid string, pid string")
    rejects = spark.createDataFrame([("a.csv", "no_header")], "path string, reason string")
    write = Load.write

    def failing(self, table, rows, partition_by=()):
        if table == "deployments":
            raise OSError("made up: the disk is full")
        return write(self, table, rows, partition_by)
    monkeypatch.setattr(Load, "write", failing)
    with pytest.raises(OSError):
        store.append(readings, deps, staged=True, rejects=rejects)
    assert store.readings(True).count() == store.deployments(True).count() == store.rejects().count() == 0
    monkeypatch.undo()
    store.append(readings, deps, staged=True, rejects=rejects)
    assert store.readings(True).count() == store.deployments(True).count() == store.rejects().count() == 1


def test_staged_rows_are_replaced_by_owner(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def rows(*uids):
        return (spark.createDataFrame([(u, T(1), float(len(uids))) for u in uids], "t_uid string, t_date timestamp, temp double"),
                spark.createDataFrame([(u, u.rsplit("-", 1)[0]) for u in uids], "m_uid string, pid string"))
    store.append(*rows("X-1", "X-2", "Y-1", "Y-1-1"), staged=True)
    store.replace(spark.createDataFrame([("X",), ("Z",)], "pid string"), *rows("X-1", "Z-1"))
    assert sorted((r.t_uid, r.temp) for r in store.readings(True).collect()) == [("X-1", 2), ("Y-1", 4), ("Y-1-1", 4), ("Z-1", 2)]
    assert sorted(r.m_uid for r in store.deployments(True).collect()) == ["X-1", "Y-1", "Y-1-1", "Z-1"]
    store.append(*rows("X-2", "X-1"), staged=True)  # X-2 is gone, so it can come again
    assert sorted(r.t_uid for r in store.readings(True).collect()) == ["X-1", "X-2", "Y-1", "Y-1-1", "Z-1"]
    store.reset_staging()
    assert store.readings(True).count() == store.deployments(True).count() == 0


def test_a_time_range_opens_only_its_months(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    times = [dt.datetime(2023, 11, 30, 23, 59), dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 2, 1), None]
    readings = spark.createDataFrame([("X-1", t) for t in times], "t_uid string, t_date timestamp")
    store.append(readings, spark.createDataFrame([("X-1", "X")], "m_uid string, pid string"), staged=False)
    part = store.readings(start=dt.datetime(2023, 12, 1), end=dt.datetime(2024, 1, 31, 12))
    assert sorted(r.t_date for r in part.collect()) == times[1:3]
    plan = part._jdf.queryExecution().toString()
    scan = next(x for x in plan.split("PartitionFilters: [")[1:])
    assert "year" in scan.split("]")[0] and "month" in scan.split("]")[0]
    assert store.readings().count() == 5


@pytest.mark.parametrize("n,expected", [(10, 10), (49, 49), (50, 50), (200, 100), (800, 140)])
def test_knot_count(n, expected):
    assert spline.knot_count(n) in (expected - 1, expected)


def test_number_in_order_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [("hot", f"p{rnd.randrange(10**6):07d}", i) for i in range(3000)]
    rows += [("cold", f"q{i}", i) for i in range(7)] + [(None, "z", 1), (None, "a", 2)]
    df = spark.createDataFrame(rows, "g string, path string, file_id long").repartition(16)
    got = {(r.g, r.path, r.file_id): r.seq for r in number_in_order(df, ["g"], ["path", "file_id"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[r] = i
    assert got == want


def test_header_zones_resolve_or_become_null(spark):
    # Made-up header values, including zone text Spark would reject.
    rows = [(1, "America/St_Johns"), (2, "AST"), (3, "ADT"), (4, "Nonsense/Zone"), (5, "-03:00"),
            (6, "UTC"), (7, None)]
    df = spark.createDataFrame(rows, "file_id long, tz string")
    got = {r.file_id: r.tz for r in mf.resolve_zone(df, "tz").collect()}
    assert got == {1: "America/St_Johns", 2: "America/Halifax", 3: "America/Halifax", 4: None,
                   5: "-03:00", 6: "UTC", 7: None}


def test_receiver_dates_are_read_with_few_patterns(spark):
    """Every row of an export is parsed, so a date must not be split anew for each of its fields."""
    texts = [("29/02/2024 1:02",), ("30/02/2024",), (" 5/1/2023T23:59:59\n",), ("05/13/2023",), ("5/1/2023 24:00",), (None,)]
    read = spark.createDataFrame(texts, "v string").select(parse_ordered_date(F.col("v"), "dmy", 12).cast("string").alias("t"))
    assert [r.t for r in read.collect()] == ["2024-02-29 01:02:00", None, "2023-01-05 23:59:59", None, None, None]
    plan = spark.range(3).select(parse_ordered_date(F.col("id").cast("string"), "dmy", 12).alias("t"))
    text = plan._jdf.queryExecution().optimizedPlan().toString().lower()
    assert 0 < sum(text.count(f) for f in ("rlike", "split(", "regexp_")) <= 2


def test_a_date_is_matched_once_whatever_its_order(spark):
    """Code that holds a parser for every field order is too long for the JVM to compile."""
    rows = [("3/4/2023 5:06", "dmy"), ("3/4/2023", "mdy"), ("2023-3-4T05:06:07", "ymd"), ("2023-3-4", "dmy"), ("2023-3", "ymd"), ("3/4/2023", None)]
    df = spark.createDataFrame(rows, "v string, o string").repartition(1)
    read = df.select(parse_by_order(F.col("v"), F.col("o"), 12).alias("t"))
    assert [r.t for r in read.select(F.col("t").cast("string")).collect()] == [
        "2023-04-03 05:06:00", "2023-03-04 12:00:00", "2023-03-04 05:06:07", None, None, None]
    text = read._jdf.queryExecution().optimizedPlan().toString().lower()
    assert sum(text.count(f) for f in ("rlike", "split(", "regexp_")) == 1


def test_date_orders_are_counted_by_day(spark):
    """Times of day do not change the votes on date orders, and the orders are tried on days, not rows."""
    # Made-up date texts, some of them no dates.
    texts = ["3/4/2023 5:06", "3/4/2023T05:07", "3/4/2023 25:00", "3/4/2023 5:06 5:07", "13/4/2023", "2023-04-13 1:02:03", "NA", None]
    rx = spark.createDataFrame([("a", t, "4/13/2023", None) for t in texts], "export_path string, date string, deploy_date string, recover_date string")
    counts = rcv.date_order_counts(rx)
    got = {r.column_name: tuple(r[o] for o in DATE_ORDERS) for r in counts.collect()}
    assert got == {"date": (3, 2, 1), "deploy_date": (0, 8, 0), "recover_date": (0, 0, 0)}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2


def test_dates_are_matched_with_the_blanks_around_them(spark):
    texts = spark.createDataFrame([(" 02/03/2023 04:05\t",), ("02/03/2023\r\n",), ("02/03/2023 x",)], "v string")
    parsed = texts.select(parse_ordered_date(F.col("v"), "dmy").cast("string").alias("t"),
                          parse_ordered_date(without_time(F.col("v")), "dmy").cast("string").alias("d"))
    assert "trim" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in parsed.collect()] == [
        ("2023-03-02 04:05:00", "2023-03-02 00:00:00"), ("2023-03-02 00:00:00", "2023-03-02 00:00:00"), (None, None)]


def test_spline_is_solved_from_one_row_per_knot_interval():
    """Without noise the fit of a constant is that constant, whatever the order of the intervals."""
    knots = np.array([0.0, 0.2, 0.3, 0.7, 1.0])
    rng = np.random.default_rng(0)
    rows = []
    for i in (2, 0, 3, 1):
        b = rng.dirichlet(np.ones(4), size=5)  # basis values add up to 1
        sums = {f"a{p}{q}": (b[:, p] * b[:, q]).sum() for p in range(4) for q in range(p, 4)}
        rows.append({"__key": "s", "ival": i, "left": knots[i], "right": knots[i + 1], **sums, **{f"y{p}": 3 * b[:, p].sum() for p in range(4)}})
    assert np.allclose(spline._solve_group(pd.DataFrame(rows))["coef"][0], 3)


def test_distinct_times_are_ranked_across_buckets(spark):
    hours = [0, 0, 1, 2, 2, 2, 5, 7, 7, 9]
    df = spark.createDataFrame([("a", T(h)) for h in hours] + [("a", None), ("b", T(3))], "g string, t timestamp")
    for size in (3, 100):
        out = rank_times_within(df, ["g"], "t", "rank", rows_per_bucket=size).collect()
        assert sorted((r.t, r["rank"]) for r in out if r.g == "a" and r.t) == [
            (T(h), 1 + sorted(set(hours)).index(h)) for h in hours]
        assert [r["rank"] for r in out if r.t is None] == [None] and [r["rank"] for r in out if r.g == "b"] == [1]


def test_a_reading_without_a_time_does_not_shift_the_spline(spark):
    rows = [("s", T(i % 24, d=1 + i // 24), 2.0 + i) for i in range(60)] + [("s", None, 1.0)]
    out = spline.smooth_scores(spark.createDataFrame(rows, "t_uid string, t_date timestamp, confidence double")).collect()
    assert len(out) == 60 and max(abs(r.confidence - r.smoothed) for r in out) < 1e-6


def test_spline_basis_between_knots():
    """At every place the four basis functions are positive, add up to 1 and meet the next interval's."""
    cubics = spline.basis_cubics(np.array([0.0, 0.2, 0.3, 0.7, 1.0]))
    for s in (0.0, 0.3, 1.0):
        values = cubics @ s ** np.arange(4)
        assert np.allclose(values.sum(axis=1), 1) and (values > -1e-12).all()
    assert np.allclose(cubics[:-1].sum(axis=2)[:, 1:], cubics[1:, :, 0][:, :3])
