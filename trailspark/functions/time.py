"""Time text to epoch seconds.

GPX devices write ISO-8601 instants, but real feeds carry surrounding white
space, fractional seconds and numeric offsets.  The parser accepts exactly
``yyyy-MM-dd'T'HH:mm:ss`` with an optional fraction of any length followed by
``Z`` or ``±hh:mm``; everything else (and impossible dates) becomes NULL.  The
fraction is truncated and the offset applied, so the result is whole seconds
since the epoch and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a point's time text after trimming.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


# What nearly all devices write: such a text needs no trimming and goes to the cast as it is.
PLAIN_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

# Characters removed from both ends of time and sensor text (the ASCII white space).
BLANKS = " \t\n\r\f\u000b"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.trim(text, F.lit(BLANKS))


def epoch_seconds(time_text: Column) -> Column:
    """Whole epoch seconds of an ISO-8601 instant text, NULL when unusable."""
    t = strip_blanks(time_text)
    # The pattern admits only complete instants, which a plain cast parses
    # exactly; impossible dates and times still come out NULL.
    no_fraction = F.when(t.contains("."), F.regexp_replace(t, r"\.\d+", "")).otherwise(t)
    parsed = no_fraction.try_cast("timestamp")
    plain = F.when(time_text.rlike(PLAIN_INSTANT_PATTERN), F.unix_seconds(time_text.try_cast("timestamp")))
    return plain.when(t.rlike(ISO_INSTANT_PATTERN), F.unix_seconds(parsed)).cast("bigint")


def utc_date(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86400)).cast("int"))


def utc_year(epoch_s: Column) -> Column:
    return F.year(utc_date(epoch_s))
