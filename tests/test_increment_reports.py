import pytest

from cabmeter.plans import increment_reports as ir
from tests.sql_check import assert_matches_sql

CASES = [
    (ir.trips_since_mark, ir.TRIPS_SINCE_SQL),
    (ir.overlapping_routes, ir.OVERLAPPING_ROUTES_SQL),
    (ir.routes_to_update, ir.ROUTES_TO_UPDATE_SQL),
    (ir.unchanged_routes, ir.UNCHANGED_ROUTES_SQL),
    (ir.new_routes, ir.NEW_ROUTES_SQL),
    (ir.pair_old_new, ir.PAIR_OLD_NEW_SQL),
    (ir.merge_counts, ir.MERGE_COUNTS_SQL),
    (ir.merge_averages, ir.MERGE_AVERAGES_SQL),
    (ir.merge_label_lists, ir.MERGE_LABEL_LISTS_SQL),
    (ir.merge_latest_company, ir.MERGE_LATEST_COMPANY_SQL),
    (ir.upsert_summary, ir.UPSERT_SUMMARY_SQL),
    (ir.union_merge_parts, ir.UNION_MERGE_PARTS_SQL),
    (ir.union_disjoint, ir.UNION_DISJOINT_SQL),
    (ir.distinct_routes, ir.DISTINCT_ROUTES_SQL),
    (ir.stamp_processed, ir.STAMP_PROCESSED_SQL),
    (ir.run_metrics, ir.RUN_METRICS_SQL),
    (ir.repair_summary_history, ir.REPAIR_SUMMARY_HISTORY_SQL),
    (ir.scan_summary, ir.SCAN_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", CASES[10:12], ids=[c[0].__name__ for c in CASES[10:12]])
def test_matches_check_sql_at_scale(spark, mid_dir, query, sql):
    assert_matches_sql(query(spark, mid_dir), mid_dir, sql)
