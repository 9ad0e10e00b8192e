"""Physical plans: no Cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

import contextlib
import io

import pytest

from snapmart.plans import  history_reports as H

QUERIES = [
    H.run_current_listings, H.run_events_by_city_week, H.run_top_promoters, H.run_events_per_day,
    H.run_events_by_country, H.run_venue_rank_in_city, H.run_busiest_days_per_city,
    H.run_start_hour_distribution, H.run_promoter_share_by_city, H.run_venue_week_over_week,
    H.run_listing_rollup, H.run_venue_name_conflicts, H.run_event_duplicate_clusters,
    H.run_events_near_point, H.run_upcoming_event_count, H.run_history_as_of,
    H.run_version_counts, H.run_history_integrity_check, H.run_history_load_audit,
    
    
    
    
    
    
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("run", QUERIES, ids=lambda f: f.__name__)
def test_plan_has_no_forbidden_operators(spark, sf001, run):
    plan = run(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        H.run_events_near_point(spark, sf001).explain("formatted")
    plan = out.getvalue()
    assert "EqualTo(is_current,true)" in plan and "GreaterThanOrEqual(latitude" in plan
    assert ("ReadSchema: struct<id:string,name:string,date:date,venue:string,latitude:double,"
            "longitude:double,is_current:boolean>") in plan
