"""Value checks used by validation, the keyed sink and time-based jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
FETCH_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ZONED_FETCH_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
UPSTREAM_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"

# Producer fetch stamp and upstream update stamp formats.
FETCH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
UPSTREAM_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c) -> Column:
    """True for 36-character 8-4-4-4-12 hex text in any case; NULL stays NULL."""
    return _col(c).rlike(UUID_PATTERN)


def valid_uuid(c) -> Column:
    """True only for a non-NULL UUID text."""
    return F.coalesce(is_uuid(c), F.lit(False))


def fetch_time(c) -> Column:
    """Timestamp of a 'yyyy-MM-dd HH:mm:ss' text (session zone, UTC), NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(FETCH_TIME_PATTERN), F.try_to_timestamp(c, F.lit(FETCH_TIME_FORMAT)))


def upstream_time(c) -> Column:
    """Timestamp of a 'yyyy-MM-ddTHH:mm:ss.SSSZ' text, NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(UPSTREAM_TIME_PATTERN), F.try_to_timestamp(c, F.lit(UPSTREAM_TIME_FORMAT)))


def zoned_fetch_time(c) -> Column:
    """Timestamp of a 'yyyy-MM-ddTHH:mm:ssZ' text, NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(ZONED_FETCH_TIME_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))


def int_text(c) -> Column:
    """32-bit int of a decimal integer text, NULL for other text or out-of-range numbers."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("int"))
