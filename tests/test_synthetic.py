import math

import pytest

from cabmeter.operators import synthetic as S
from cabmeter.plans import synthetic_reports as sr
from tests.sql_check import assert_matches_sql


def within(share, p, n, k=5.0):
    return abs(share - p) <= k * math.sqrt(p * (1 - p) / n) + 1e-12


@pytest.fixture(scope="module")
def big_dir(data_root):
    import os

    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def hotspots(spark, big_dir):
    return {r.zone: r for r in sr.hotspot_lookup(spark, big_dir).collect()}


def test_hotspot_lookup_matches_sql(spark, odd_dir):
    assert_matches_sql(sr.hotspot_lookup(spark, odd_dir), odd_dir, sr.HOTSPOT_LOOKUP_SQL)


def test_hotspot_draw_laws(spark, big_dir, hotspots):
    rows = sr.sample_hotspots(spark, big_dir).collect()
    n = len(rows)
    assert n == spark.read.parquet(f"{big_dir}/ride_requests.parquet").count()
    for r in rows:
        spot = hotspots[r.zone]
        assert r.borough == spot.borough
        assert abs(r.latitude - spot.latitude) <= 0.0010005
        assert abs(r.longitude - spot.longitude) <= 0.0010005
    for zone, spot in hotspots.items():
        share = sum(1 for r in rows if r.zone == zone) / n
        assert within(share, spot.probability, n), zone
    offsets = [r.latitude - hotspots[r.zone].latitude for r in rows]
    mean = sum(offsets) / n
    sd = 0.002 / math.sqrt(12)
    assert abs(mean) <= 5 * sd / math.sqrt(n)


def test_street_point_laws(spark, big_dir):
    boxes = {r.borough: r for r in spark.read.parquet(f"{big_dir}/borough_bounds.parquet").collect()}
    rows = sr.sample_street_points(spark, big_dir).collect()
    n = len(rows)
    for r in rows:
        box = boxes[r.borough]
        assert r.zone == "Street Location"
        assert box.lat_min - 5e-7 <= r.latitude <= box.lat_max + 5e-7
        assert box.lon_min - 5e-7 <= r.longitude <= box.lon_max + 5e-7
    for name, box in boxes.items():
        mine = [r for r in rows if r.borough == name]
        assert within(len(mine) / n, 1 / 3, n)
        m = len(mine)
        mean_lat = sum(r.latitude for r in mine) / m
        sd = (box.lat_max - box.lat_min) / math.sqrt(12)
        assert abs(mean_lat - (box.lat_min + box.lat_max) / 2) <= 5 * sd / math.sqrt(m)


def test_pickup_and_dropoff_laws(spark, big_dir, hotspots):
    pickups = sr.sample_pickups(spark, big_dir).collect()
    n = len(pickups)
    at_spot = sum(1 for r in pickups if r.pickup_zone != "Street Location") / n
    assert within(at_spot, 0.6, n)
    for zone, spot in hotspots.items():
        share = sum(1 for r in pickups if r.pickup_zone == zone) / n
        assert within(share, 0.6 * spot.probability, n), zone
    drops = sr.sample_dropoffs(spark, big_dir).collect()
    street = sum(1 for r in drops if r.dropoff_zone == "Street Location") / n
    assert within(street, 0.82, n)
    same = sum(1 for r in drops if r.dropoff_borough == r.pickup_borough) / n
    # 0.7 + 0.3 x chance that two independent pickups share a borough
    by_borough = {}
    for spot in hotspots.values():
        by_borough[spot.borough] = by_borough.get(spot.borough, 0) + 0.6 * spot.probability
    q = [by_borough.get(b, 0) + 0.4 / 3 for b in ("Manhattan", "Brooklyn", "Queens")]
    expected = 0.7 + 0.3 * sum(x * x for x in q)
    assert abs(expected - 0.8216) < 1e-3
    assert within(same, expected, n)


def test_attribute_laws(spark, big_dir):
    rows = sr.sample_attributes(spark, big_dir).collect()
    n = len(rows)
    assert all(r.passenger_count and r.payment_method and r.taxi_company and r.trip_status for r in rows)
    total = sum(S.PASSENGER_WEIGHTS)
    for count, weight in zip(S.PASSENGER_COUNTS, S.PASSENGER_WEIGHTS):
        assert within(sum(1 for r in rows if r.passenger_count == count) / n, weight / total, n)
    mean = sum(r.passenger_count for r in rows) / n
    var = sum((c - 1.89) ** 2 * w / total for c, w in zip(S.PASSENGER_COUNTS, S.PASSENGER_WEIGHTS))
    assert abs(mean - 1.89) <= 5 * math.sqrt(var / n)
    for method in S.PAYMENT_METHODS:
        assert within(sum(1 for r in rows if r.payment_method == method) / n, 0.25, n)
    for company in S.TAXI_COMPANIES:
        assert within(sum(1 for r in rows if r.taxi_company == company) / n, 0.2, n)
    assert within(sum(1 for r in rows if r.trip_status == "completed") / n, 0.95, n)


def test_generated_trips_keep_bounds_and_repeat(spark, small_dir):
    trips = sr.generate_trips(spark, small_dir)
    rows = trips.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/ride_requests.parquet").count()
    for r in rows:
        assert 0.1 <= r.trip_distance <= 60
        assert r.trip_duration_minutes >= 5
        assert r.trip_duration_minutes >= math.floor(r.trip_distance * 2 * 0.8) - 1
        assert r.trip_duration_minutes <= max(5, math.floor(r.trip_distance * 8 * 2))
        lag = (r.created_at - r.pickup_datetime).total_seconds() / 60
        assert 0 <= lag <= 180 and lag == int(lag)
        assert (r.dropoff_datetime - r.pickup_datetime).total_seconds() == 60 * r.trip_duration_minutes
        airport = "Airport" in r.pickup_zone or "Airport" in r.dropoff_zone
        assert (r.rate_type == "airport") == airport
        assert r.fare_amount >= 5.67
    # same seed and ids, other partitioning: same rows
    again = sr.generate_trips(spark, small_dir)
    shuffled = again.repartition(7)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))
    other_seed = sr.generate_trips(spark, small_dir, seed=7).collect()
    assert sorted(map(tuple, other_seed)) != sorted(map(tuple, rows))


def test_generated_trips_fit_the_trip_store(spark, small_dir):
    from cabmeter.schemas import STORED_TRIP_SCHEMA

    stored = S.as_stored_trips(sr.generate_trips(spark, small_dir))
    assert stored.schema == STORED_TRIP_SCHEMA or [f.dataType for f in stored.schema] == [
        f.dataType for f in STORED_TRIP_SCHEMA
    ]


def test_generation_plan_has_no_shuffle(spark, small_dir):
    plan = sr.generate_trips(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan


def test_places_come_from_their_own_table(spark, big_dir, tmp_path):
    import os

    for name, query in (("hotspots", sr.sample_hotspots), ("borough_bounds", sr.sample_street_points)):
        folder = tmp_path / name
        folder.mkdir()
        for table in (name, "ride_requests"):
            os.symlink(f"{big_dir}/{table}.parquet", folder / f"{table}.parquet")
        assert query(spark, str(folder)).count() > 0


def test_each_end_of_a_trip_is_one_join(spark, small_dir):
    plan = sr.generate_trips(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") <= 4  # two ends, each with the home borough inside its lookup
