"""Physical plans: shuffles, pushed filters, pruned scans and no Python evaluation."""

from __future__ import annotations

import re

from sessionmart.plans import history, silver


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_shuffle_clicks_once(spark, lake_small):
    plan = _plan(silver.build_sessions_job(spark, lake_small))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(shuffles) == 2, shuffles
    assert any("_slice" in s and "user_id" in s for s in shuffles)
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert "url" not in plan.split("Exchange hashpartitioning")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, lake_small):
    retain = _plan(silver.retain_bronze(spark, lake_small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(landed_at", retain)
    as_of = _plan(history.sessions_as_of(spark, lake_small))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(committed_at", as_of)
    late = _plan(silver.late_event_users(spark, lake_small))
    assert re.search(r"PushedFilters: \[[^\]]*landed_at", late)


def test_scans_read_only_needed_columns(spark, lake_small):
    catalog = _plan(silver.read_product_catalog(spark, lake_small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", catalog).group(1)
    assert schema == "product_id:string,category:string,price:double"
    unmatched = _plan(silver.unmatched_product_events(spark, lake_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", unmatched)
    assert all("referrer" not in s and "url" not in s for s in schemas), schemas


def _click_shuffles(plan: str) -> int:
    """Shuffles keyed by time slice: the ones that move click rows."""
    return sum("_slice" in s for s in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan))


def test_session_jobs_move_clicks_once(spark, lake_small):
    for job in (silver.session_funnel, silver.category_session_windows):
        assert _click_shuffles(_plan(job(spark, lake_small))) == 1, job.__name__


def test_row_level_numbering_reuses_its_click_shuffle(spark, lake_small):
    df = silver.sessionize_clicks(spark, lake_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1
