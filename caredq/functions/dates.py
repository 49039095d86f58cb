"""Parsing of hospital date text.

Extracts carry dates as text, mostly day-first (``DD-MM-YYYY``, billing times as
``DD-MM-YYYY HH:MM``) and sometimes ISO.  A value is parsed once, after trimming
spaces, as ``d-M-yyyy`` or ``yyyy-M-d``, optionally followed by ``H:mm`` or
``H:mm:ss``.  Anything else, including impossible dates such as 31 February,
becomes null.  Columns that are already dates or timestamps pass through.

Each text is matched against the shape of every layout with a regular expression
first, and only the one layout whose shape fits is parsed.  A failed parse costs an
exception inside the JVM, so trying layouts one after another would pay several per
value; gating by shape pays at most one, for impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# Accepted layouts, most specific first (Spark datetime patterns).
DATE_TEXT_PATTERNS = (
    "d-M-yyyy H:mm:ss",
    "d-M-yyyy H:mm",
    "d-M-yyyy",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d H:mm",
    "yyyy-M-d",
)

# The text shape each layout accepts, in the same order.
DATE_TEXT_SHAPES = (
    r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}:\d{2}$",
    r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}$",
    r"^\d{1,2}-\d{1,2}-\d{4}$",
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$",
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}$",
    r"^\d{4}-\d{1,2}-\d{1,2}$",
)

# Columns the loader parses by name; claim_billing_date keeps its time of day.
DATE_COLUMNS = (
    "claim_billing_date", "denial_date", "appeal_resolution_date", "visit_date",
    "admission_date", "discharge_date", "test_date", "prescribed_date",
    "registration_date", "procedure_date", "encounter_date", "dob",
)
TIMESTAMP_COLUMNS = ("claim_billing_date",)


def parse_timestamp_text(c: Column | str) -> Column:
    """Date text to a timestamp (midnight when no time is given); null on failure.

    The result is read in the session time zone; sessions are expected to run in UTC.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    parsed = None
    for shape, pattern in zip(DATE_TEXT_SHAPES, DATE_TEXT_PATTERNS):
        attempt = F.try_to_timestamp(text, F.lit(pattern))
        parsed = (F.when(text.rlike(shape), attempt) if parsed is None
                  else parsed.when(text.rlike(shape), attempt))
    return parsed


def parse_date_text(c: Column | str) -> Column:
    """Date text to a date, dropping any time of day; null on failure."""
    return parse_timestamp_text(c).cast("date")


def as_date(c: str, dtype: DataType) -> Column:
    """A column of any date-like type as a date: text is parsed, dates pass."""
    if isinstance(dtype, DateType):
        return F.col(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.col(c).cast("date")
    if isinstance(dtype, StringType):
        return parse_date_text(c)
    return parse_date_text(F.col(c).cast("string"))


def as_timestamp(c: str, dtype: DataType) -> Column:
    """A column of any date-like type as a timestamp: text is parsed, times pass."""
    if isinstance(dtype, TimestampType):
        return F.col(c)
    if isinstance(dtype, (DateType, TimestampNTZType)):
        return F.col(c).cast("timestamp")
    if isinstance(dtype, StringType):
        return parse_timestamp_text(c)
    return parse_timestamp_text(F.col(c).cast("string"))


def date_column(df, name: str) -> Column:
    """``name`` of ``df`` as a date, whatever its stored type."""
    return as_date(name, df.schema[name].dataType)


def timestamp_column(df, name: str) -> Column:
    """``name`` of ``df`` as a timestamp, whatever its stored type."""
    return as_timestamp(name, df.schema[name].dataType)
