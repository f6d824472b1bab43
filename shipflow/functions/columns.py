"""Column expressions shared by the jobs.

Every function returns a native Spark ``Column`` so that the work stays in
whole-stage generated code; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipflow.schema import PAYMENT_TYPES


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column) -> Column:
    """True for NULL and for NaN (both mean "no value" in the extracts)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def whole_number_text(c: str | Column) -> Column:
    """Decimal text of the whole-number part of a double ID.

    The fraction is cut, not rounded: 12403.75 -> '12403', 12345678.0 ->
    '12345678' (never an exponent form). NULL, NaN and infinities -> NULL.
    """
    c = col_(c)
    dec = c.try_cast("decimal(38,8)")
    whole = F.when(dec >= 0, F.floor(dec)).otherwise(F.ceil(dec))
    # Almost all IDs are whole numbers already, and those need no slow decimals.
    plain = (c == F.floor(c)) & (F.abs(c) < 1e15)
    return F.when(plain, c.cast("bigint").cast("string")).when(~F.isnan(c), whole.cast("string"))


def written_date(c: str | Column) -> Column:
    """Calendar date written at the start of a text timestamp.

    The text is cut at the first '+' and trimmed, and its leading date is
    taken; any zone offset ('+01:00' or '-05:00') is dropped, not applied.
    Junk, empty text, a year or month alone, and impossible days such as
    2017-02-30 give NULL.
    """
    c = col_(c)
    start = F.trim(F.substring_index(c, "+", 1))
    found = F.regexp_extract(start, r"^\d{4}-\d{1,2}-\d{1,2}", 0).try_cast("date")
    # With both hyphens in their usual places, the first ten characters are the date; only other texts are searched.
    usual = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.coalesce(F.when(usual, F.substring(c, 1, 10).try_cast("date")), found)


def round_half_even_6(c: str | Column) -> Column:
    """Round a coordinate to 6 decimals the way the lookup key is built.

    The value is scaled by 1e6, rounded half to even and scaled back, which
    is numpy's rounding of doubles.
    """
    return F.rint(col_(c) * F.lit(1e6)) / F.lit(1e6)


def allowed_payment_type(c: str | Column) -> Column:
    """Upper-cased payment type when it is an accepted value, else NULL.

    The text is not trimmed: ' DEBIT' stays outside the accepted set.
    """
    up = F.upper(col_(c))
    return F.when(up.isin(*PAYMENT_TYPES), up)


def label_as_int(c: str | Column) -> Column:
    """The double label as a nullable int; a fractional label fails the job."""
    c = col_(c)
    return F.when(
        c.isNull() | F.isnan(c), F.lit(None).cast("int")
    ).when(c == F.floor(c), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("fractional label: "), c.cast("string"))).cast("int")
    )


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col_(a), col_(b))


def date_key(d: str | Column) -> Column:
    """Integer yyyyMMdd of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def round2(c: str | Column) -> Column:
    """Round half to even at 2 places of the decimal value."""
    return F.bround(col_(c), 2)


def exact_sum(c: str | Column) -> Column:
    """Sum of money columns, exact to the cent, returned as a double.

    Summing as decimal avoids order-dependent floating-point error, so the
    result does not depend on partitioning.
    """
    return F.sum(col_(c).cast("decimal(20,4)")).cast("double")
