"""JVM-side column expressions for the raw text found in sensor files and requests.

All parsing is done with built-in functions so that it stays inside whole-stage code generation.
Text that cannot be parsed becomes NULL rather than raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interruption kinds that count as unscheduled, and the subsystem the model is about.
UNSCHEDULED_KINDS = ("Delay", "AircraftOnGround", "Safety")
SUBSYSTEM = "3453"
# Look-ahead of the label in days: an event from the day itself to this many days later counts.
HORIZON_DAYS = 7
# Salt of the repeatable train/test split, and the share of buckets (of 100) that train.
SPLIT_SALT = 1504010
TRAIN_BUCKETS = 70

# A full reading time: yyyy-mm-dd hh:mm:ss with a space or T in between, nothing else.
FULL_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# A decimal number with optional sign and exponent, or one of the special float words.
NUMBER_OR_WORD = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))$"
# A requested day: four-digit year, one- or two-digit month and day, nothing before or after.
REQUEST_DAY = r"^\d{4}-\d{1,2}-\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aircraft_from_file_name(file_name: Column | str) -> Column:
    """The aircraft registration of a sensor file: the six characters before the last four."""
    return F.substring(_col(file_name), -10, 6)


def reading_day(text: Column | str) -> Column:
    """The calendar day written at the start of a reading time, or NULL.

    The first ten characters must be ``dddd-dd-dd`` followed by nothing, a space or ``T``; an
    impossible date such as month 13 or 30 February gives NULL. The written day is kept as it is,
    independent of the session time zone. The shape test uses plain string functions, cheaper per
    row than a regular expression.
    """
    c = _col(text)
    head = F.substring(c, 1, 10)
    shaped = (
        (F.translate(head, "0123456789", "") == F.lit("--"))
        & (F.length(head) == 10)
        & (F.substring(c, 5, 1) == F.lit("-"))
        & (F.substring(c, 8, 1) == F.lit("-"))
        & F.substring(c, 11, 1).isin("", " ", "T")
    )
    return F.when(shaped, head.try_cast("date"))


def reading_time(text: Column | str) -> Column:
    """The local reading time (TIMESTAMP_NTZ) of a full yyyy-mm-dd hh:mm:ss text, or NULL."""
    c = _col(text)
    normal = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(FULL_TIME), normal.try_cast("timestamp_ntz"))


def reading_value(text: Column | str) -> Column:
    """A sensor reading as a double.

    Surrounding spaces are ignored and NaN stays NaN; empty or non-numeric text (``ERR``,
    ``#N/A``, ``1,5e1``) gives NULL. Extreme values such as the fault value 9999.0 are kept.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_OR_WORD), t.try_cast("double"))


def is_bad_number(c: Column | str) -> Column:
    """True when a feature cannot be used by the model: NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def request_day(text: Column | str) -> Column:
    """The day of a scoring request, parsed strictly as year-month-day, or NULL."""
    c = _col(text)
    return F.when(c.rlike(REQUEST_DAY), F.try_to_date(c, "yyyy-M-d"))


def unscheduled_condition(
    kind: Column | str = "kind",
    subsystem: Column | str = "subsystem",
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS,
    subsystem_code: str = SUBSYSTEM,
) -> Column:
    """True for an unscheduled interruption of the subsystem: exact text, case and spaces matter.

    A NULL kind or subsystem never qualifies (the result is false, not NULL).
    """
    cond = _col(kind).isin(list(kinds)) & (_col(subsystem) == F.lit(subsystem_code))
    return F.coalesce(cond, F.lit(False))


def key_bucket(aircraft: Column | str, day: Column | str, salt: int = SPLIT_SALT) -> Column:
    """A bucket 0-99 from the MD5 of ``aircraft|yyyy-mm-dd|salt``.

    The first eight hex digits of the digest are read as an unsigned integer. The bucket depends
    only on the key, so a split built on it is the same under any partitioning or cluster size.
    """
    text = F.concat(_col(aircraft), F.lit("|"), F.date_format(_col(day), "yyyy-MM-dd"),
                    F.lit(f"|{salt}"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def local_time(value) -> Column:
    """A TIMESTAMP_NTZ literal with the wall-clock time of a naive ``datetime``.

    Built from text, so comparing it with local-time columns never depends on the session's or
    the Python process's time zone.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def verdict(prediction: Column | str) -> Column:
    """The answer given to a user for a decoded prediction."""
    p = _col(prediction)
    return (F.when(p == 0, F.lit("no_maintenance"))
            .when(p == 1, F.lit("unscheduled_maintenance")))
