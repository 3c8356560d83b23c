"""Spark queries against the same results stated in DuckDB SQL, on the sf0.01 and odd tables."""

import pytest

from tests.compare import assert_same, duck


def test_fetch_health_counts(spark, data_root):
    from wattflow.operators import fetch_stats

    for which in ("sf0.01", "odd"):
        d = f"{data_root}/{which}"
        got = fetch_stats.fetch_health_report_job(spark, d).select(
            "zone", "day", "answers", "ok", "http_errors", "no_response")
        assert_same(got, duck(d, fetch_stats.FETCH_HEALTH_COUNTS_SQL))
