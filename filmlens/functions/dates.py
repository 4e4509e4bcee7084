"""Date and time column functions.

Release dates arrive as free text; only ISO calendar dates are accepted.
Event times are instants; the calendar helpers below work in UTC whatever the
session time zone is, by computing from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release date must be written exactly as four-digit year, month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str, strict: bool = False) -> Column:
    """Text to date; anything but a real calendar date in YYYY-MM-DD is NULL.

    With ``strict`` a non-empty, non-ISO value raises instead.
    """
    c = _col(c)
    shaped = F.regexp_like(c, F.lit(ISO_DATE_PATTERN))
    if strict:
        return F.when(c.isNull() | (c == ""), F.lit(None).cast("date")).otherwise(
            F.to_date(c, "yyyy-MM-dd")
        )
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def date_text_is_valid(c: Column | str) -> Column:
    """True when the text is missing or a valid ISO calendar date; never NULL."""
    c = _col(c)
    ok = c.isNull() | (c == "") | parse_iso_date(c).isNotNull()
    return F.coalesce(ok, F.lit(False))


def date_epoch_ms(d: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC of a date (negative before 1970)."""
    return F.unix_date(_col(d)).cast("long") * F.lit(86_400_000)


def epoch_ms_to_date(ms: Column | str) -> Column:
    """Inverse of :func:`date_epoch_ms`."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month holding an instant."""
    return F.trunc(utc_date(ts), "month")
