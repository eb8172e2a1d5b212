import pytest

from cabmeter.plans import route_reports as rr
from tests.sql_check import assert_matches_sql

CASES = [
    (rr.route_summary, rr.ROUTE_SUMMARY_SQL),
    (rr.route_trip_counts, rr.ROUTE_TRIP_COUNTS_SQL),
    (rr.route_averages, rr.ROUTE_AVERAGES_SQL),
    (rr.route_label_sets, rr.ROUTE_LABEL_SETS_SQL),
    (rr.route_top_company, rr.ROUTE_TOP_COMPANY_SQL),
    (rr.report_columns, rr.REPORT_COLUMNS_SQL),
    (rr.top_routes, rr.TOP_ROUTES_SQL),
    (rr.preview_summary, rr.PREVIEW_SUMMARY_SQL),
    (rr.cross_borough_share, rr.CROSS_BOROUGH_SHARE_SQL),
    (rr.completed_trip_rows, rr.COMPLETED_TRIPS_SQL),
    (rr.numeric_fare, rr.NUMERIC_FARE_SQL),
    (rr.trip_high_water_mark, rr.HIGH_WATER_MARK_SQL),
    (rr.scan_trips, rr.SCAN_TRIPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_check_sql_at_scale(spark, mid_dir, query, sql):
    assert_matches_sql(query(spark, mid_dir), mid_dir, sql)


def test_counts_sum_to_completed_rows(spark, odd_dir):
    counts = rr.route_trip_counts(spark, odd_dir)
    total = counts.agg({"total_trips": "sum"}).first()[0]
    assert total == rr.completed_trip_rows(spark, odd_dir).count()
    # routes are unique, NULL boroughs included
    assert counts.count() == counts.dropDuplicates(["pickup_borough", "dropoff_borough"]).count()
