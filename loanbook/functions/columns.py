"""Column rules of the account standardisation.

Every function here returns a Spark ``Column`` built from built-in
functions only, so the whole standardisation stays inside whole-stage code
generation.  None of them depends on ``spark.sql.ansi.enabled``: failed
casts give NULL through ``try_cast``/``try_add`` instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Raw status codes whose rows are excluded from reporting (compared as text).
EXCLUDED_STATUS_CODES = ("0", "2", "3", "4", "5", "6", "7", "8")

# Open date that marks an unfunded or legacy account instead of a real date.
SENTINEL_OPEN_DATE = "9999-01-01"

# Raw status codes that carry a closed date: closed (10, 97, 98) and written off (99).
V2_CLOSED_STATUS_CODES = (10, 97, 98, 99)

# The older standardisation only treats settled accounts (status 2) as closed.
V1_CLOSED_STATUS_CODE = 2

# Constant product code stamped on every standardised v2 row.
LOAN_PRODUCT_CODE = "LOAN"

# System code written into SOURCE_CODE of every reporting row.
DEFAULT_SOURCE_TAG = "INSF"

# Widths of the fixed-width account number in each version.
V2_ACCOUNT_NUMBER_WIDTH = 25
V1_ACCOUNT_NUMBER_WIDTH = 16

# Widths of the two parts of the customer key.
CUSTOMER_NAME_WIDTH = 7
CUSTOMER_NUMBER_WIDTH = 3


def as_text(c: Column) -> Column:
    """Any value as its canonical text; NULL stays NULL."""
    return c.try_cast(StringType())


def lenient_int(c: Column, dtype: DataType | None = None) -> Column:
    """Read a code as a 32-bit integer the way a lenient cast does.

    Text is trimmed and read as a decimal first, so ``' 2'`` and ``'02'`` are 2
    and ``'1.9'`` is 1 (truncated).  Unreadable text and overflow give NULL.
    """
    if dtype is None or isinstance(dtype, StringType):
        return F.trim(c.try_cast(StringType())).try_cast(DecimalType(38, 10)).try_cast("int")
    return c.try_cast("int")


def fixed_width_number(c: Column, width: int) -> Column:
    """Account number as decimal text, zero-padded on the left to ``width``.

    A longer value is cut to its first ``width`` characters, which is why
    long numbers can collide (see the collision reports).
    """
    return F.lpad(as_text(c), width, "0")


def customer_key(name_part: Column, number_part: Column) -> Column:
    """Fixed-width customer key from the alphabetic and numeric code parts.

    Leading spaces are stripped from both parts; the name is space-padded on
    the right (or cut) to 7 characters and the number zero-padded on the left
    (or cut) to 3.  A NULL part gives a NULL key.  Lengths count characters.
    """
    return F.concat(
        F.rpad(F.ltrim(name_part), CUSTOMER_NAME_WIDTH, " "),
        F.lpad(F.ltrim(number_part), CUSTOMER_NUMBER_WIDTH, "0"),
    )


# Text that begins with a full date; casts alone would also read times and bare years.
ISO_DATE = r"^\s*\d{4}-\d{2}-\d{2}(\s*$|[ T])"


def calendar_date(c: Column, dtype: DataType) -> Column:
    """Calendar date of a date, timestamp or ISO date/date-time text.

    Text goes through a timestamp in the session time zone, so an offset such
    as ``-05:00`` can move the day; anything unreadable gives NULL.
    """
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    if isinstance(dtype, StringType):
        return F.when(c.rlike(ISO_DATE), F.to_date(c.try_cast(TimestampType())))
    raise TypeError(f"cannot read a calendar date from a {dtype.simpleString()} column")


def money(c: Column, precision: int, scale: int) -> Column:
    """Amount held as a fixed decimal, rounding half up; overflow gives NULL."""
    return c.try_cast(DecimalType(precision, scale))


def exact_sum(*cols: Column) -> Column:
    """Exact sum of amounts; any NULL part (or overflow) makes the sum NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = F.try_add(total, c)
    return total


def closed_date(status: Column, status_type: DataType, codes: tuple, change_date: Column) -> Column:
    """The status-change date when the raw status is one of ``codes``, else NULL.

    Text statuses are compared as text, numeric ones as numbers.
    """
    if isinstance(status_type, StringType):
        test = status.isin(*[str(c) for c in codes])
    else:
        test = status.isin(*codes)
    return F.when(test, change_date)


def numeric_equals(status: Column, status_type: DataType, code: int) -> Column:
    """Status equal to a number; text is read as a number first."""
    if isinstance(status_type, NumericType):
        return status == F.lit(code)
    return F.trim(status.try_cast(StringType())).try_cast(DecimalType(38, 10)) == F.lit(code)


def is_excluded_status(status_text: Column) -> Column:
    """Status text is one of the excluded codes (NULL is not)."""
    return F.coalesce(status_text.isin(*EXCLUDED_STATUS_CODES), F.lit(False))


def is_sentinel_open_date(open_date: Column) -> Column:
    """Open date is the sentinel 9999-01-01 (NULL is not)."""
    return F.coalesce(open_date == F.to_date(F.lit(SENTINEL_OPEN_DATE)), F.lit(False))


def is_real_open_date(open_date: Column) -> Column:
    """Open date is present and not the sentinel."""
    return open_date.isNotNull() & ~is_sentinel_open_date(open_date)
