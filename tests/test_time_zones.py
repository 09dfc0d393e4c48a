"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from sessionmart.plans import gold, history, replay, silver, streams
from tests.helpers import same_rows

JOBS = [
    silver.parse_event_times,
    silver.sessionize_clicks,
    silver.category_session_windows,
    silver.session_funnel,
    silver.land_bronze_files,
    gold.gold_rows,
    gold.customer_cohorts,
    history.sessions_as_of,
    replay.retained_sequential_loads,
    streams.stream_session_windows,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_zone(spark, lake_small, job):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = job(spark, lake_small).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        elsewhere = job(spark, lake_small)
        assert same_rows(elsewhere, spark.createDataFrame(in_utc, elsewhere.schema))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
