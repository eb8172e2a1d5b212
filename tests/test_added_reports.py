import pytest

from cabmeter.plans import audit_reports as ar
from cabmeter.plans import route_reports as rr
from tests.sql_check import assert_matches_sql

CASES = [
    (rr.route_daily_trends, rr.ROUTE_DAILY_TRENDS_SQL),
    (rr.company_route_share, rr.COMPANY_ROUTE_SHARE_SQL),
    (rr.hourly_rate_mix, rr.HOURLY_RATE_MIX_SQL),
    (rr.route_fare_per_mile, rr.ROUTE_FARE_PER_MILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_company_share_agrees_with_top_company(spark, odd_dir):
    top = {(r[0], r[1]): r[2] for r in rr.route_top_company(spark, odd_dir).collect()}
    shares = rr.company_route_share(spark, odd_dir).where("rank = 1").collect()
    for r in shares:
        if r.taxi_company is not None:
            assert top[(r.pickup_borough, r.dropoff_borough)] == r.taxi_company


def test_hotspot_share_against_brute_force(spark, odd_dir):
    got = {r.zone: r for r in ar.hotspot_pickup_share(spark, odd_dir).collect()}
    trips = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet").select("pickup_zone").collect()
    spots = {r.zone: r.weight for r in spark.read.parquet(f"{odd_dir}/hotspots.parquet").collect()}
    counts = {}
    for (zone,) in trips:
        if zone in spots:
            counts[zone] = counts.get(zone, 0) + 1
    total = sum(counts.values())
    assert set(got) == set(counts)
    for zone, n in counts.items():
        assert got[zone].pickups == n
        assert got[zone].share == pytest.approx(n / total)
        assert got[zone].probability == pytest.approx(spots[zone] / sum(spots.values()))


def test_late_commits_match_sql_with_small_buckets(spark, odd_dir):
    from cabmeter.operators import audits
    from cabmeter.sources.tables import read_trips

    trips = read_trips(spark, f"{odd_dir}/taxi_rides.parquet")
    # tiny buckets: many bucket boundaries are crossed
    assert_matches_sql(audits.late_commits(trips, bucket_ids=7), odd_dir, ar.LATE_COMMIT_REPORT_SQL)
    assert_matches_sql(ar.late_commit_report(spark, odd_dir), odd_dir, ar.LATE_COMMIT_REPORT_SQL)
