"""Scalar column functions used by the extracts and loads.

Each takes and returns Columns and stays inside Spark's generated code (no UDFs).
Several differ from a naive Spark translation of the SQL they stand for; the
docstrings say where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegerType

UNKNOWN = "UNKNOWN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_string(c, label: str = UNKNOWN) -> Column:
    """NULL becomes ``label``; empty strings and white space stay as they are."""
    return F.coalesce(_col(c), F.lit(label))


def default_int(c, sentinel: int = 0) -> Column:
    """NULL becomes the sentinel id (0 means "none")."""
    return F.coalesce(_col(c), F.lit(sentinel))


def nan_to_null(c, dtype: DataType | None = None) -> Column:
    """NaN becomes NULL. Integer and decimal inputs cannot hold NaN and pass through."""
    c = _col(c)
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def checked_int(c) -> Column:
    """Cast to a 32-bit integer, failing on a value outside its range whatever the
    session's ANSI setting (a plain non-ANSI cast would wrap or give NULL)."""
    c = _col(c)
    out_of_range = (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
    return F.when(out_of_range, F.raise_error(F.concat(
        F.lit("value outside the 32-bit integer range: "), c.cast("string")))).otherwise(
        c).cast("int")


def round_to_int(c, dtype: DataType | None = None) -> Column:
    """Round half away from zero to a 32-bit integer; a value out of range fails.

    A bare cast would truncate 2.5 to 2; a warehouse's numeric-to-integer conversion gives 3.
    """
    c = _col(c)
    if dtype is not None and isinstance(dtype, IntegerType):
        return c
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return checked_int(c)
    return checked_int(F.round(c.cast("double") if dtype is None else c, 0))


def clean_id(c, dtype: DataType | None = None) -> Column:
    """NaN or NULL become 0, fractions round half away from zero, result is int."""
    return default_int(round_to_int(nan_to_null(c, dtype), dtype), 0)


def concat_skip_null(*cols) -> Column:
    """Concatenate, reading NULL as the empty string, so the result is never NULL."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def concat_strict(*cols) -> Column:
    """Concatenate; any NULL part gives NULL."""
    return F.concat(*[_col(c) for c in cols])


def full_name(first, last, strict: bool = False) -> Column:
    """First name, one space, last name."""
    if strict:
        return concat_strict(first, F.lit(" "), last)
    return concat_skip_null(first, F.lit(" "), last)


def cast_to_date(ts) -> Column:
    """Calendar date of a timestamp; the time of day is dropped (23:59:59 stays on its day)."""
    return _col(ts).cast("date")


def date_day(d) -> Column:
    return F.dayofmonth(_col(d)).cast("int")


def date_month(d) -> Column:
    return F.month(_col(d)).cast("int")


def date_year(d) -> Column:
    return F.year(_col(d)).cast("int")


def date_month_name(d) -> Column:
    """Full English month name, e.g. 'December' (not the three-letter form)."""
    return F.date_format(_col(d), "MMMM")


def date_key(d) -> Column:
    """The date as a yyyymmdd integer, e.g. 20241230. Pure arithmetic, no string round trip."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def cast_decimal(c, precision: int, scale: int) -> Column:
    """Cast to an explicit decimal, keeping the fraction."""
    return _col(c).cast(DecimalType(precision, scale))
