"""The physical plans keep the properties large inputs depend on."""

from cabmeter.operators import audits
from cabmeter.plans import audit_reports, increment_reports, route_reports
from cabmeter.sources.tables import read_trips


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_summary_pushes_status_filter_and_prunes_columns(spark, small_dir):
    plan = plan_of(route_reports.route_summary(spark, small_dir))
    assert "EqualTo(trip_status,completed)" in plan
    read_schema = plan[plan.index("ReadSchema"):]
    for unused in ("pickup_latitude", "dropoff_zone", "created_at", "trip_id"):
        assert unused not in read_schema.split("\n")[0]
    # the raw rows meet a code-generated hash aggregate first
    lowest_aggregate = [line for line in plan.split("\n") if "Aggregate" in line][-1]
    assert "HashAggregate" in lowest_aggregate and "ObjectHashAggregate" not in lowest_aggregate


def test_increment_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(increment_reports.trips_since_mark(spark, small_dir))
    assert "GreaterThan(created_at," in plan


def test_dedupe_is_a_hash_aggregate(spark, small_dir):
    plan = plan_of(audits.dedupe_trips(read_trips(spark, f"{small_dir}/taxi_rides.parquet")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_no_python_in_library_plans(spark, small_dir):
    frames = [
        route_reports.route_summary(spark, small_dir),
        route_reports.numeric_fare(spark, small_dir),
        increment_reports.upsert_summary(spark, small_dir),
        audit_reports.fare_audit(spark, small_dir),
        audit_reports.trip_measure_audit(spark, small_dir),
    ]
    for frame in frames:
        plan = plan_of(frame)
        assert "Python" not in plan and "ArrowEval" not in plan
