"""Cleaning rules on hand-made edge rows."""

from ridelake.operators import cleaning as C
from ridelake.plans import insights
from tests.edge_rows import EDGE_ROWS, edge_raw, expected_kept


def _name_of(row):
    """The first edge row with the same raw values (exact copies share one name)."""
    import datetime as dt

    for r in EDGE_ROWS:
        name, vendor, pickup, secs, dist, pu, do, pay, fare, tip, total = r[:11]
        p = dt.datetime.fromisoformat(pickup) if pickup else None
        if (vendor, p, float(dist), pu, do, float(fare), float(tip), float(total)) == (
            row["VendorID"], row["tpep_pickup_datetime"], row["trip_distance"], row["PULocationID"],
            row["DOLocationID"], row["fare_amount"], row["tip_amount"], row["total_amount"],
        ):
            return name
    raise AssertionError(f"unknown row {row}")


def _clean_by_name(spark, key_mode="columns"):
    clean = C.clean_trips(edge_raw(spark), [2020], key_mode)
    rows = clean.collect()
    named = {_name_of(r): r for r in rows}
    assert len(named) == len(rows)
    return named


def test_kept_rows_and_metrics(spark):
    got = _clean_by_name(spark)
    want = expected_kept()
    assert set(got) == set(want)
    for name, (pct, hours, speed) in want.items():
        r = got[name]
        assert r["tip_percentage"] == pct, name
        assert r["trip_duration_in_hour"] == hours, name
        assert r["trip_speed"] == speed, name


def test_concat_key_merges_colliding_texts(spark):
    got = _clean_by_name(spark, "concat")
    want = set(expected_kept()) - {"collision_b", "null_vendor_b"}
    assert set(got) == want


def test_tip_winners_keep_ties(spark):
    clean = C.clean_trips(edge_raw(spark), [2020])
    for materialized in (False, True):
        top = insights.top_tip_trips(clean, [2020], materialized)
        rows = sorted((r["trip_quarter"], r["tip_percentage"], r["max_tip_pctg"]) for r in top.collect())
        assert rows == [(1, 20.0, 20.0), (1, 20.0, 20.0), (2, 12.5, 12.5)]


def test_speed_winners_per_hour(spark):
    clean = C.clean_trips(edge_raw(spark), [2020])
    a = sorted((tuple(r) for r in insights.top_speed_trips(clean, [2020], False).collect()), key=str)
    b = sorted((tuple(r) for r in insights.top_speed_trips(clean, [2020], True).collect()), key=str)
    assert a == b
    ten_oclock = [r for r in a if r[8] == 10 and r[5] == 1]
    assert len(ten_oclock) == 2  # base and ties_with_base tie at 20 mph


def test_result_ignores_partitioning(spark):
    raw = edge_raw(spark)
    one = sorted((tuple(r) for r in C.clean_trips(raw.coalesce(1), [2020]).collect()), key=str)
    many = sorted((tuple(r) for r in C.clean_trips(raw.repartition(7), [2020]).collect()), key=str)
    assert one == many
