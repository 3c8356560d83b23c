"""Fetching the latest power breakdown of each manifest zone.

Fetches run on executors with ``mapInPandas``: each task takes a slice of the
manifest and calls the transport for each entry, so the request rate is bounded
by the number of partitions.  The HTTP transport sends the zone as a query
parameter and the token as an ``auth-token`` header.  Offline, a transport that
replays recorded answers stands in for the network.
"""

from __future__ import annotations

import errno
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow.session import ship_package, use_utc
from wattflow.sources.manifest import manifest_entries
from wattflow.sources.stores import read_api_responses, read_manifest

FETCH_SCHEMA = ("response_id bigint, manifest_id string, zone string, requested_at timestamp, status int, content_type string, "
                "body string, error string, elapsed_ms int")

#: What may stand in a header: visible ASCII and Latin-1 characters, and spaces between them.
TOKEN_CHARACTERS = re.compile("(?! )[\\x20-\\x7e\\xa1-\\xff]*(?<! )")


def zone_url(url: str, zone: str | None) -> str:
    """The request URL of a zone: ``{zone}`` in the template is replaced, else a query parameter is added.

    Without a zone the parameter is left out.
    """
    if "{zone}" in url:
        return url.replace("{zone}", urllib.parse.quote(zone or "", safe=""))
    if zone is None:
        return url
    return f"{url}{'&' if '?' in url else '?'}{urllib.parse.urlencode({'zone': zone})}"


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    """Redirects are answers: following one would take the token to another address."""

    def redirect_request(self, *args, **kwargs):
        return None


def failure_kind(e: Exception) -> str:
    """What kind of failure an exception is.  Its message is left out, as it may quote the request's headers."""
    reason = getattr(e, "reason", None)
    if isinstance(reason, Exception):
        e = reason
    number = getattr(e, "errno", None)
    return type(e).__name__ + (f" ({errno.errorcode[number]})" if number in errno.errorcode else "")


def _text(response) -> str:
    charset = response.headers.get_content_charset() if response.headers else None
    try:
        return response.read().decode(charset or "utf-8", errors="replace")
    except LookupError:
        raise ValueError("unknown charset") from None


def http_get(url: str, zone: str | None, token: str | None, timeout: float = 10.0) -> dict:
    """GET the zone's URL with the token as ``auth-token`` header.

    Never raises.  Without an answer, ``error`` names the kind of failure; it
    never holds text of the request.
    """
    started = time.monotonic()
    requested = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    out = {"requested_at": requested, "status": None, "content_type": None, "body": None, "error": None,
           "elapsed_ms": None}
    if token is not None and not TOKEN_CHARACTERS.fullmatch(token):
        return out | {"error": "the token holds characters that a header can't carry"}
    try:
        req = urllib.request.Request(zone_url(url, zone), headers={} if token is None else {"auth-token": token})
        try:
            resp = urllib.request.build_opener(_NoRedirect).open(req, timeout=timeout)
        except urllib.error.HTTPError as e:  # an answer all the same
            resp = e
        with resp:
            status = getattr(resp, "status", None)
            out.update(body=_text(resp), status=200 if status is None else status,
                       content_type=resp.headers.get("Content-Type") if resp.headers else None)
    except Exception as e:
        return out | {"error": failure_kind(e)}
    out["elapsed_ms"] = int((time.monotonic() - started) * 1000)
    return out


def answer_id(sweep: int, entry: int) -> int:
    """The id of one answer: sweeps of up to a million manifest entries never share one."""
    return (sweep << 20) + entry


def fetch_zones(manifest: DataFrame, url: str, partitions: int = 4, timeout: float = 10.0,
                sweep: int | None = None, without_zone: bool = False) -> DataFrame:
    """One HTTP fetch per manifest entry, repeats included; returns status, body and error per entry.

    ``sweep`` numbers the poll round (default: the time in seconds).  Entries
    that name no zone are only asked for with ``without_zone``.
    """
    import pandas as pd

    ship_package(manifest.sparkSession)
    entries = manifest_entries(manifest, with_token=True)
    if not without_zone:
        entries = entries.where(F.col("zone").isNotNull())
    # The manifest is a small hand-edited list.
    entries = entries.withColumn("entry", F.row_number().over(Window.orderBy("manifest_id", "zone"))).repartition(partitions)
    sweep = int(time.time()) if sweep is None else sweep

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                res = http_get(url, r.zone, r.token, timeout)
                rows.append({"response_id": answer_id(sweep, r.entry), "manifest_id": r.manifest_id, "zone": r.zone, **res})
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    return entries.select("entry", "manifest_id", "zone", "token").mapInPandas(run, FETCH_SCHEMA)


def replay_latest_answers(manifest: DataFrame, answers: DataFrame) -> DataFrame:
    """Offline transport: each manifest entry's most recent recorded answer (NULLs if none)."""
    latest = answers.groupBy("manifest_id").agg(F.max_by(F.struct(
        "requested_at", "status", "content_type", "body", "error", "elapsed_ms"), "requested_at").alias("a"))
    entries = manifest_entries(manifest).where(F.col("zone").isNotNull()).select("manifest_id", "zone")
    return entries.join(latest, "manifest_id", "left").select(
        "manifest_id", "zone", *[F.col("a").getField(c).alias(c) for c in
                                 ("requested_at", "status", "content_type", "body", "error", "elapsed_ms")])


def zone_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest answer for every manifest zone, replayed from the recorded fetch answers."""
    use_utc(spark)
    return replay_latest_answers(read_manifest(spark, tables_dir), read_api_responses(spark, tables_dir))


def zone_fetch_http_job(spark: SparkSession, tables_dir: str, url: str = "http://localhost/power-breakdown/latest") -> DataFrame:
    """What the endpoint at ``url`` answers to each manifest row, or the kind of failure.

    The default is an endpoint, or a forwarder to one, on every worker itself.
    """
    use_utc(spark)
    answers = fetch_zones(read_manifest(spark, tables_dir), url, without_zone=True)
    return answers.select("manifest_id", "zone", "status", "body", "error")
