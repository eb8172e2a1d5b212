"""Every step of folding an increment into a stored summary, against rows worked out by hand."""

from datetime import datetime

import pytest

from cabmeter.operators import merge
from cabmeter.plans.increment_reports import union_merge_parts
from cabmeter.schemas import SUMMARY_SCHEMA

FIRST_RUN, SECOND_RUN = datetime(2025, 9, 3, 10, 10), datetime(2025, 9, 3, 10, 20)

BOTH, QUIET, FRESH, UNKNOWN = ("Manhattan", "Manhattan"), ("Brooklyn", "Queens"), ("Queens", "Manhattan"), (None, "Queens")
STORED = [
    (*BOTH, 3, 1.67, 10.67, 16.67, "Cash, Credit Card", "Uber", "completed", "peak_hours, standard", FIRST_RUN),
    (*QUIET, 1, 5.0, 30.0, 40.0, "Cash", "Via", "completed", "standard", FIRST_RUN),
    (*UNKNOWN, 2, 3.0, 10.0, 12.0, "Cash", "Lyft", "completed", "standard", FIRST_RUN),
]
NEW = [
    (*BOTH, 2, 2.51, 15.0, 25.01, "Cash", "Lyft", "completed", "standard", SECOND_RUN),
    (*FRESH, 1, 7.0, 25.0, 35.0, "Debit Card", "Via", "completed", "airport", SECOND_RUN),
    (*UNKNOWN, 1, 6.0, 20.0, 15.0, "Cash", None, "completed", "airport", SECOND_RUN),
]
FOLDED = [
    (*BOTH, 5, 2.01, 12.4, 20.01, "Cash, Credit Card, Cash", "Lyft", "completed, completed", "peak_hours, standard, standard", SECOND_RUN),
    (*UNKNOWN, 3, 4.0, 13.33, 13.0, "Cash, Cash", None, "completed, completed", "standard, airport", SECOND_RUN),
    STORED[1],
    NEW[1],
]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(STORED, SUMMARY_SCHEMA)


@pytest.fixture(scope="module")
def new(spark):
    return spark.createDataFrame(NEW, SUMMARY_SCHEMA)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def same(frame, expected):
    assert rows(frame) == sorted(expected, key=repr)


def test_routes_are_split_by_whether_they_got_trips(stored, new):
    same(merge.overlapping_routes(stored, new), [BOTH, UNKNOWN])
    same(merge.with_routes_in(stored, new), [STORED[0], STORED[2]])
    same(merge.without_routes_in(stored, new), [STORED[1]])
    same(merge.without_routes_in(new, stored), [NEW[1]])


def test_pairs_hold_the_old_and_the_new_row_of_a_route(stored, new):
    paired = merge.pair_old_new(stored, new)
    same(paired.select("pickup_borough", "dropoff_borough", "old_avg_fare_amount", "new_avg_fare_amount"), [(*BOTH, 16.67, 25.01), (*UNKNOWN, 12.0, 15.0)])


def test_merged_figures_of_shared_routes(stored, new):
    paired = merge.pair_old_new(stored, new)
    same(merge.merge_counts(paired), [(*BOTH, 3, 2, 5), (*UNKNOWN, 2, 1, 3)])
    same(merge.merge_averages(paired), [(*BOTH, 2.01, 12.4, 20.01), (*UNKNOWN, 4.0, 13.33, 13.0)])
    same(merge.merge_label_lists(paired), [(*row[:2], row[6], row[8], row[9]) for row in FOLDED[:2]])
    same(
        merge.merge_label_lists(paired, distinct=True),
        [(*BOTH, "Cash, Credit Card", "completed", "peak_hours, standard"), (*UNKNOWN, "Cash", "completed", "airport, standard")],
    )


def test_latest_company_follows_new_trips_even_to_none(stored, new):
    same(merge.merge_latest_company(stored, new), [(*BOTH, "Lyft"), (*QUIET, "Via"), (*UNKNOWN, None)])


def test_both_ways_to_fold_give_the_same_summary(stored, new):
    same(merge.upsert_summary(stored, new, SECOND_RUN), FOLDED)
    same(merge.union_merge_parts(stored, new, SECOND_RUN), FOLDED)


def test_stacking_merges_nothing(stored, new):
    same(merge.union_disjoint(stored, new), STORED + NEW)


def test_stacked_parts_read_the_trips_once(spark, small_dir):
    """The increment is summarised before the parts are planned, so none of them scans trips again."""
    assert not [file for file in union_merge_parts(spark, small_dir).inputFiles() if "taxi_rides" in file]
