"""UTC time helpers that do not depend on the session time zone.

Instants are turned into days and hours through ``unix_micros`` arithmetic, so
a session configured for another zone still gets UTC calendar days.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _as_col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (``timestamp``) column."""
    micros = F.unix_micros(_as_col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that contains the instant."""
    micros = F.unix_micros(_as_col(ts).cast("timestamp"))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_midnight(day: Column | str) -> Column:
    """Instant of 00:00 UTC on ``day``."""
    return F.timestamp_micros(F.unix_date(_as_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), _as_col(ts).cast("timestamp").cast("timestamp_ntz")
    )


def run_id_of(ts: Column | str) -> Column:
    """Run id ``qc_yyyyMMdd_HHmmss`` of a run time, in UTC."""
    return F.concat(F.lit("qc_"), F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss"))


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text with ``+00:00``; the fraction is omitted when it is zero."""
    wall = utc_wall_clock(ts)
    micros = F.unix_micros(_as_col(ts).cast("timestamp")) % F.lit(1_000_000)
    return F.when(_as_col(ts).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
            F.lit("+00:00"),
        )
    )


def parse_instant(text: Column | str) -> Column:
    """Read ISO-8601 text with an offset (such as ``+00:00``) as an instant."""
    return F.try_to_timestamp(_as_col(text))


def as_utc(value: datetime | date | str) -> datetime:
    """Normalise a run time given as ``datetime``, ``date`` or ISO text to aware UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)


def as_date(value: datetime | date | str) -> date:
    if isinstance(value, str):
        return date.fromisoformat(value[:10])
    if isinstance(value, datetime):
        return as_utc(value).date()
    return value


def instant_literal(value: datetime | date | str) -> Column:
    """A ``timestamp`` literal for an aware instant, independent of the session zone."""
    dt = as_utc(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros).cast("long"))
