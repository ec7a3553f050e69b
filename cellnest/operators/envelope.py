"""Event envelope: header, business keys, payload, and keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON writer settings for published events: instants in UTC with milliseconds
# and a Z suffix, dates as yyyy-MM-dd.  Times without a zone count as UTC.
# Null fields are dropped by to_json.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}

# Format of the header's eventDateTime: seconds and a +0000 style offset.
EVENT_TIME_FORMAT = "%Y-%m-%dT%H:%M:%S+0000"


@dataclass(frozen=True)
class EventSpec:
    """Run-wide constants of an event stream.

    ``header_field`` and ``id_field`` are settable because older consumers
    expect ``eventHandler`` / ``EventIdentifier``.
    """

    event_type: str = "Contract"
    major_version: int = 1
    minor_version: int = 0
    key_field: str = "contractIdentifier"
    header_field: str = "eventHeader"
    id_field: str = "eventIdentifier"


def run_time(now: datetime | None = None) -> str:
    """The run's start instant formatted for the header, always in UTC."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime(EVENT_TIME_FORMAT)


def random_event_id() -> Column:
    """A fresh random version-4 UUID per row."""
    return F.expr("uuid()")


def stable_event_id(*parts: Column | str) -> Column:
    """A name-based UUID (version 5 layout) hashed from ``parts``.

    The same inputs give the same id on every attempt, so a record written
    twice by a retried run is recognisably the same event.  Nulls are encoded
    distinctly from empty text.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(
        "\u0001",
        *[F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n")) for c in cols],
    )
    h = F.sha1(text)
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def attach_constants(df: DataFrame, spec: EventSpec = EventSpec()) -> DataFrame:
    """Attach the run-wide constants (event type and schema versions) to every row.

    Literals, not a join: the values are the same on every row.
    """
    return df.withColumns(
        {
            "eventType": F.lit(spec.event_type),
            "majorSchemaVersion": F.lit(spec.major_version).cast("bigint"),
            "minorSchemaVersion": F.lit(spec.minor_version).cast("bigint"),
        }
    )


def event_header(
    spec: EventSpec = EventSpec(),
    event_id: Column | None = None,
    event_time: str | Column | None = None,
) -> Column:
    """Header struct: unique id, event type, two schema versions and run time."""
    eid = event_id if event_id is not None else random_event_id()
    if event_time is None:
        event_time = run_time()
    etime = F.lit(event_time) if isinstance(event_time, str) else event_time
    return F.struct(
        eid.alias(spec.id_field),
        F.lit(spec.event_type).alias("eventType"),
        F.lit(spec.major_version).cast("bigint").alias("majorSchemaVersion"),
        F.lit(spec.minor_version).cast("bigint").alias("minorSchemaVersion"),
        etime.alias("eventDateTime"),
    )


def event_keys(key: Column | str, key_field: str = "contractIdentifier") -> Column:
    """The business key as a one-entry array ``[{keyField, keyValue}]``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.array(F.struct(F.lit(key_field).alias("keyField"), k.alias("keyValue")))


def to_events(
    df: DataFrame,
    key: str,
    payload: Sequence[str],
    spec: EventSpec = EventSpec(),
    event_id: Column | None = None,
    event_time: str | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Reshape flat rows of key and cells into events of header, keys and payload.

    ``carry`` columns (for example a partition column) are kept beside the
    event but are not part of it.
    """
    return df.select(
        *[F.col(c) for c in carry],
        event_header(spec, event_id, event_time).alias(spec.header_field),
        event_keys(key, spec.key_field).alias("keys"),
        F.struct(*[F.col(c) for c in payload]).alias("payload"),
    )


def event_json(spec: EventSpec = EventSpec()) -> Column:
    """The whole event as compact JSON text, fields in event order."""
    return F.to_json(F.struct(spec.header_field, "keys", "payload"), JSON_OPTIONS)


def to_messages(
    events: DataFrame,
    key_path: str = "payload.contractIdentifier.newValue",
    spec: EventSpec = EventSpec(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Turn events into ``(key, value)`` messages: key from a nested field, value as JSON."""
    return events.select(
        *[F.col(c) for c in carry],
        F.col(key_path).alias("key"),
        event_json(spec).alias("value"),
    )
