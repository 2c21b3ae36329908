"""Timestamp parsing and formatting for transaction messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a zone ('Z' or an offset such as +07:00) and one to
# six fraction digits.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# A number of epoch seconds, possibly fractional or in exponent form.
_EPOCH_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_instant(text: Column) -> Column:
    """Text to a UTC timestamp, or null when it cannot be read.

    Accepts ISO-8601 with a zone (converted to UTC; digits beyond
    microseconds are dropped) and epoch seconds, whole or fractional. Text
    without a zone is not an instant and gives null.
    """
    trimmed = F.trim(text)
    as_decimal = trimmed.try_cast("decimal(38,9)")
    as_double = trimmed.try_cast("double").try_cast("decimal(38,9)")
    epoch = F.coalesce(as_decimal, as_double)
    from_epoch = F.timestamp_micros((epoch * F.lit(1000000)).try_cast("bigint"))
    iso = F.try_to_timestamp(
        F.regexp_replace(trimmed, r"(\.\d{6})\d+", "$1"), F.lit(ISO_INSTANT_PATTERN))
    return (F.when(trimmed.rlike(_EPOCH_NUMBER), from_epoch)
            .otherwise(iso))


def format_instant(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text ending in 'Z', whatever the session time zone."""
    # a timestamp without zone has no clock changes that could shift it
    micros = F.unix_micros(ts)
    seconds = (micros.cast("decimal(24,0)") / 1000000).cast("decimal(18,6)")
    wall = (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    return F.concat(F.translate(F.substring(wall, 1, 19), " ", "T"), F.lit("."),
                    F.lpad(F.pmod(micros, F.lit(1000000)).cast("string"), 6, "0"), F.lit("Z"))
