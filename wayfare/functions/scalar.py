"""Scalar column helpers built from Spark's built-in functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review phrases and the scores they carry in flight reviews; any other text
# scores null. Rental reviews use the same first three scores.
FLIGHT_REVIEW_SCORES = {
    "Great experience!": 5,
    "Good service": 4,
    "Average": 3,
    "Poor experience": 1,
}
REVIEW_PHRASES = ["Great experience!", "Good service", "Average", "Poor experience"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def label_to_score(label, mapping: Mapping[str, object], default: Column | None = None) -> Column:
    """Map exact text labels to scores; anything else gets ``default``."""
    label = _col(label)
    expr = None
    for text, score in mapping.items():
        cond = label == F.lit(text)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    fallback = default if default is not None else F.lit(None)
    return expr.otherwise(fallback) if expr is not None else fallback


def full_name(first, last) -> Column:
    """``first || ' ' || last``: null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def month_start(d) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(d)), "month")


def fractional_days_since(d, as_of: dt.datetime) -> Column:
    """Days from midnight at the start of date ``d`` until ``as_of`` (UTC).

    Whole days come from calendar arithmetic and the fraction from the time
    of day of ``as_of``, so the value does not depend on the session zone.
    """
    seconds = as_of.hour * 3600 + as_of.minute * 60 + as_of.second + as_of.microsecond / 1e6
    return F.datediff(F.lit(as_of.date()), _col(d)).cast("double") + F.lit(seconds / 86400.0)


def zero_pad2(i) -> Column:
    """Integer as at least two digits, like ``%02d``."""
    return F.format_string("%02d", _col(i))


def minute_to_clock(minute) -> Column:
    """Minute of the day 0..1439 as ``HH:mm:ss``."""
    m = _col(minute)
    return F.format_string("%02d:%02d:00", (m / 60).cast("int"), m % 60)


def round_half_up(x, places: int = 2) -> Column:
    """Decimal rounding with halves away from zero."""
    return F.round(_col(x), places)


# Strict text forms of the feeds' date and time fields.
REVIEW_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
REVIEW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
POSTING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}\z"
POSTING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
CLOCK_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_review_time(s) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` (UTC) as a timestamp without zone; null if invalid.

    Parsed straight to a zone-less timestamp, so the session time zone (and
    its daylight-saving gaps) cannot shift the wall-clock value. The exact
    form and a real calendar date are checked first, so the parser only sees
    text it accepts.
    """
    s = _col(s)
    real_date = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()
    valid = s.rlike(REVIEW_TIME_PATTERN) & real_date
    return F.when(valid, F.to_timestamp_ntz(s, F.lit(REVIEW_TIME_FORMAT)))


def parse_posting_time(s) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+hhmm`` as an instant; null if invalid."""
    s = _col(s)
    return F.when(s.rlike(POSTING_TIME_PATTERN),
                  F.try_to_timestamp(s, F.lit(POSTING_TIME_FORMAT)))


def is_clock_time(s) -> Column:
    """True when ``s`` is a valid ``HH:mm:ss`` time of day."""
    return _col(s).rlike(CLOCK_PATTERN)


def fits_decimal(x, precision: int, scale: int) -> Column:
    """True when a number, rounded to ``scale`` places, fits decimal(p, s)."""
    limit = 10 ** (precision - scale)
    return F.abs(F.round(_col(x), scale)) < F.lit(limit)
