"""Physical-plan properties of the hot paths."""

import datetime
import re

from wattflow import schemas as S
from wattflow.operators import series, topic_stats, zone_stats
from wattflow.plans.archive import archive_rows
from wattflow.plans.keyed import keyed_rows
from wattflow.sources.topic import read_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_path_parses_once_without_shuffle_or_python(spark, sf001):
    topic = read_topic(spark, f"{sf001}/power_topic.parquet", min_partitions=1)
    plan = _plan(archive_rows(topic))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_on_decoded_fields_do_not_parse_again(spark, sf001):
    plan = _plan(topic_stats.ingestion_lag(read_topic(spark, f"{sf001}/power_topic.parquet")))
    assert plan.count("from_json") == 1


def test_live_scan_prunes_columns_and_pushes_filters(spark, sf001):
    live = spark.read.parquet(f"{sf001}/live_readings.parquet")
    plan = _plan(zone_stats.zone_trend(live))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "cons_nuclear" not in scan and "consumption_total" in scan
    assert "IsNotNull(zone)" in scan and "IsNotNull(getdatadatetime)" in scan


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    live = spark.read.parquet(f"{sf001}/live_readings.parquet")
    plan = _plan(zone_stats.peak_readings_top_k(live))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_border_jobs_decode_each_message_once(spark, sf001):
    from wattflow.operators import flows

    topic = read_topic(spark, f"{sf001}/power_topic.parquet")
    for job in (flows.border_flows, flows.border_flow_reconciliation):
        assert _plan(job(topic)).count("from_json") == 1, job.__name__


def test_sessions_and_ramps_shuffle_readings_as_they_are(spark, sf001):
    live = spark.read.parquet(f"{sf001}/live_readings.parquet")
    sessions, ramps = _plan(series.polling_sessions(live)), _plan(series.source_ramp_rates(live))
    assert sessions.count("FileScan parquet") == 1 and "Join" not in sessions
    # Only the small table of edges reads the readings again, and only the result is unpivoted.
    assert ramps.count("FileScan parquet") == 2 and ramps.count("Generate inline") == 1
    assert ramps.index("Generate inline") < ramps.index("HashAggregate")


def test_flattening_compiles(spark, capsys):
    """The JVM compiles no method above 8,000 bytes; one that handles every message must stay below."""
    moment = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)
    topic = spark.createDataFrame([(None, b"{}", "readings", 0, 0, moment, 0)], S.TOPIC_SCHEMA)
    for rows in (keyed_rows(topic)[0], archive_rows(topic)):
        rows.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000
