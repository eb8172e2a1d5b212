"""Repairing misspelt trips."""

import pytest

from cabmeter.plans import audit_reports as ar
from cabmeter.schemas import STORED_TRIP_COLUMNS, STORED_TRIP_SCHEMA
from cabmeter.session import new_work_dir
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def lookups(spark):
    return spark.createDataFrame([("Queens",), ("Brooklyn",)], "borough string"), spark.createDataFrame([("Midtown Plaza",)], "zone string")


def made_up(spark, rows):
    values = [dict(zip(("trip_id", "trip_status", "pickup_borough", "pickup_zone", "fare_amount"), row, strict=True)) | {"dropoff_borough": "Queens", "passenger_count": 1} for row in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in STORED_TRIP_COLUMNS) for v in values], STORED_TRIP_SCHEMA)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_sql(spark, data_root, folder):
    assert_matches_sql(ar.repair_trips(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ar.REPAIR_TRIPS_SQL)


def test_repairs_drops_and_quarantine(spark, lookups):
    # Made-up rows with misspelt values.
    trips = made_up(spark, [
        (4, "completed", "Queens", "Midtown Plaza", "5.00"), (2, " Completed ", "queens ", "midtown plaza", "$5.00"), (3, "CANCELLED", "BROOKLYN", " corner of 5th ", " 7 "),
        (5, "lost", "Queens", None, "1"), (6, "completed", "Bronx", None, "1"), (7, "completed", None, None, "1"), (8, "completed", "Queens", None, "$$1"), (9, "completed", "Queens", None, "$ 1"), (10, "completed", "Queens", None, None),
    ])
    store = ar.RepairedTrips(spark, new_work_dir(spark, "test-repairs"))
    found = store.commit(trips, *lookups)
    assert {k: v for k, v in found.items() if k.startswith("rows_")} == {"rows_read": 9, "rows_repaired": 2, "rows_quarantined": 6, "rows_dropped": 1}
    columns = ["trip_id", "trip_status", "pickup_borough", "pickup_zone", "fare_amount"]
    repaired = sorted(map(tuple, store.read().select(columns).collect()))
    assert repaired == [(2, "completed", "Queens", "Midtown Plaza", "5.00"), (3, "cancelled", "Brooklyn", "corner of 5th", "7")]
    reasons = {row.trip_id: (row.reason, row.fare_amount) for row in store.read("quarantine").collect()}
    assert reasons == {5: ("bad_status", "1"), 6: ("unknown_borough", "1"), 7: ("unknown_borough", "1"), 8: ("bad_fare", "$$1"), 9: ("bad_fare", "$ 1"), 10: ("bad_fare", None)}

    again = store.commit(store.read(), *lookups)
    assert (again["rows_repaired"], again["rows_dropped"], again["rows_quarantined"]) == (0, 0, 0)
    assert sorted(map(tuple, store.read().select(columns).collect())) == repaired


def test_a_failed_run_leaves_neither_table(spark, lookups, monkeypatch):
    store = ar.RepairedTrips(spark, new_work_dir(spark, "test-repairs-fail"))
    trips = made_up(spark, [(1, "completed", "Queens", None, "1")])
    store.commit(trips, *lookups)

    def crash(*_):
        raise OSError("storage is away")

    monkeypatch.setattr(store, "commit_facts", crash)
    with pytest.raises(OSError):
        store.commit(trips.limit(0), *lookups)
    assert store.read().count() == 1 and store.read("quarantine").count() == 0
