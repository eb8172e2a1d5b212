import pytest

from cabmeter.plans import audit_reports as ar
from tests.sql_check import assert_matches_sql

CASES = [
    (ar.fare_audit, ar.FARE_AUDIT_SQL),
    (ar.rate_type_audit, ar.RATE_TYPE_AUDIT_SQL),
    (ar.trip_measure_audit, ar.TRIP_MEASURE_AUDIT_SQL),
    (ar.validate_trips, ar.VALIDATE_TRIPS_SQL),
    (ar.dedupe_trips, ar.DEDUPE_TRIPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_validation_counts_add_up(spark, odd_dir):
    result = ar.validate_trips(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet").count()
    assert result.count() == total
    reasons = {r["reason"] for r in result.select("reason").distinct().collect()}
    assert reasons <= {None, "bad_status", "bad_fare", "unknown_borough", "missing_field"}
    assert {"bad_status", "bad_fare", "unknown_borough"} <= reasons


def test_dedupe_keeps_first_of_retried_inserts(spark, odd_dir):
    deduped = ar.dedupe_trips(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet")
    assert deduped.count() < raw.dropDuplicates(["trip_id"]).count()
    assert deduped.count() == deduped.dropDuplicates(["trip_id"]).count()


def test_validation_with_no_bad_rows(spark, small_dir, tmp_path):
    from cabmeter.operators import audits
    from cabmeter.sources.tables import read_trips

    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet")
    bounds = spark.read.parquet(f"{small_dir}/borough_bounds.parquet").select("borough")
    clean = audits.validate_trips(trips, bounds).where("valid").drop("valid", "reason")
    checked = audits.validate_trips(clean, bounds)
    out = str(tmp_path / "validated")
    checked.write.partitionBy("valid").parquet(out)
    back = ar.read_validated(spark, out)
    assert back.count() == clean.count() and back.where("NOT valid").count() == 0
