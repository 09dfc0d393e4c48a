"""Marketing and finance analyses against DuckDB formulations; named tables through plain SQL."""

from __future__ import annotations

import pytest

from sessionmart.plans import analysis, gold, named_tables, silver
from sessionmart.plans.lake import instant, run_folder
from sessionmart.schemas import GOLD_SCHEMA
from sessionmart.sources import tables
from tests.helpers import assert_same_rows, same_rows

CASES = [
    (analysis.compare_session_gaps, "gap_comparison"),
    (analysis.daily_revenue_by_channel, "channel_revenue"),
    (analysis.recommend_next_products, "next_products"),
    (analysis.daily_order_ledger, "order_ledger"),
]


def test_described_tables(spark, lake_small):
    found = {(r.table_name, r.column_name): r for r in named_tables.register_lake_tables(spark, lake_small).collect()}
    assert len(found) == sum(len(schema) for _, _, schema in named_tables.NAMED)
    counts = silver.silver_load_counts(spark, lake_small).first()
    assert found["sessions", "session_id"].row_count == counts.valid_sessions
    assert found["quarantine_sessions", "session_id"].row_count == counts.quarantined_sessions
    assert found["daily_revenue", "revenue"].data_type == "decimal(22,2)"


def test_names_show_later_refreshes(spark, lake_small):
    folder = run_folder(spark, "named")
    prefix = folder.rsplit("/", 1)[-1].replace("-", "_") + "_"
    named_tables.register_tables(spark, folder, prefix)
    query = f"SELECT * FROM {prefix}gold.daily_revenue"
    assert spark.sql(query).count() == 0
    rows = gold.build_daily_revenue(spark, lake_small)
    tables.materialize(rows, f"{folder}/gold/daily_revenue")
    named_tables.register_tables(spark, folder, prefix)
    assert spark.sql(query).schema.names == GOLD_SCHEMA.names and same_rows(spark.sql(query), rows)


def test_a_new_lake_is_named_and_then_refreshed(spark, lake_small):
    folder, other = run_folder(spark, "new-lake"), run_folder(spark, "other-lake")
    prefix = folder.rsplit("/", 1)[-1].replace("-", "_") + "_"
    named_tables.register_tables(spark, folder, prefix)
    assert {r.row_count for r in named_tables.describe_tables(spark, prefix).collect()} == {0}
    raw, products = silver.raw_clicks(spark, lake_small), silver.catalog(spark, lake_small)
    gold.refresh_lake(spark, raw, products, folder, instant(gold.DEFAULT_REFRESH_AT))
    counts = {r.table_name: r.row_count for r in named_tables.describe_tables(spark, prefix).collect()}
    loaded = silver.silver_load_counts(spark, lake_small).first()
    assert counts["sessions"] == loaded.valid_sessions and counts["quarantine_sessions"] == loaded.quarantined_sessions
    assert same_rows(spark.table(f"{prefix}gold.daily_revenue"), gold.build_daily_revenue(spark, lake_small))
    with pytest.raises(ValueError):
        named_tables.register_tables(spark, other, prefix)


def test_stale_silver_publishes_nothing(spark, lake_small):
    assert gold.hourly_lake_refresh(spark, lake_small, "2024-04-17T00:00:00Z").count() == 0


def test_gap_reaches_the_whole_batch_job(spark, lake_small):
    folder = run_folder(spark, "gap")
    raw, products = silver.raw_clicks(spark, lake_small), silver.catalog(spark, lake_small)
    run = silver.run_bronze_to_silver(
        spark, raw, products, f"{folder}/sessions", f"{folder}/failed", instant("2024-04-20T00:00:00Z"), gap_seconds=3600
    )
    compared = analysis.compare_session_gaps(spark, lake_small, (60,)).first()
    assert run.silver.count() == compared.valid_sessions
    sessions = silver.sessionize_clicks(spark, lake_small, gap_seconds=3600).select("session_id").distinct().count()
    assert sessions == compared.valid_sessions + compared.quarantined_sessions


def test_freshness_limits(spark, lake_small):
    def grade(**limits):
        return gold.silver_freshness_check(spark, lake_small, **limits).first().status

    assert grade() == "error"
    assert grade(error_hours=24 * 365) == "warn"
    assert grade(warn_hours=24 * 365, error_hours=24 * 366) == "pass"
