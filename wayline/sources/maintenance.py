"""Parsing the workshop's text-only maintenance log into typed columns.

The workshop system exports every value as text. Ids are decimal digits,
timestamps are ISO-8601 with ``Z`` or a UTC offset, numbers use a point
separator. Blank text means missing. A non-blank value that does not parse
becomes NULL and its column name is listed in ``parse_failures``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("maintenance_id", "vehicle_id")
TIME_COLUMNS = ("started_at", "completed_at")
DECIMAL_COLUMNS = {
    "odometer_km": "decimal(12,2)",
    "cost_amount": "decimal(14,2)",
    "downtime_hours": "decimal(10,2)",
}
TEXT_COLUMNS = ("maintenance_type", "issue_category", "maintenance_status")
STORED_ORDER = (
    "maintenance_id", "vehicle_id", "maintenance_type", "started_at", "completed_at",
    "odometer_km", "cost_amount", "downtime_hours", "issue_category", "maintenance_status",
)

_ID = r"^([0-9]+)(\.0*)?$"
_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)"
    r"(Z|z|([+-])([0-9]{2}):?([0-9]{2}))$"
)
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name))


def _present(name: str) -> Column:
    """Non-NULL and not blank."""
    return F.col(name).isNotNull() & (_trimmed(name) != "")


def parse_id(name: str) -> Column:
    digits = F.regexp_extract(_trimmed(name), _ID, 1)
    return F.when(F.regexp_like(_trimmed(name), F.lit(_ID)), digits.try_cast("bigint"))


def parse_utc_timestamp(name: str) -> Column:
    """ISO-8601 text with ``Z`` or an offset, as a UTC ``timestamp_ntz``."""
    text = _trimmed(name)
    wall = F.regexp_extract(text, _ISO, 1).try_cast("timestamp_ntz")
    sign = F.regexp_extract(text, _ISO, 5)
    hours = F.regexp_extract(text, _ISO, 6)
    minutes = F.regexp_extract(text, _ISO, 7)
    offset = F.when(sign == "", F.lit(0)).otherwise(
        hours.cast("int") * 60 + minutes.cast("int")
    ) * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    utc = F.timestamp_add("MINUTE", -offset, wall)
    return F.when(F.regexp_like(text, F.lit(_ISO)), utc)


def parse_decimal(name: str, type_name: str) -> Column:
    text = _trimmed(name)
    return F.when(F.regexp_like(text, F.lit(_DECIMAL)), text.try_cast(type_name))


def coerce_maintenance(raw: DataFrame) -> DataFrame:
    """Typed maintenance log, one row per raw row, with ``parse_failures``."""
    typed: dict[str, Column] = {}
    for name in ID_COLUMNS:
        typed[name] = parse_id(name)
    for name in TIME_COLUMNS:
        typed[name] = parse_utc_timestamp(name)
    for name, type_name in DECIMAL_COLUMNS.items():
        typed[name] = parse_decimal(name, type_name)
    failures = [
        F.when(_present(name) & typed[name].isNull(), F.lit(name))
        for name in STORED_ORDER
        if name in typed
    ]
    projected = [
        (typed[name] if name in typed else F.col(name)).alias(name) for name in STORED_ORDER
    ]
    return raw.select(*projected, F.array_compact(F.array(*failures)).alias("parse_failures"))
