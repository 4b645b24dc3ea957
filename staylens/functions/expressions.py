"""Column expressions shared across the review analytics.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# The five fields that together identify one hotel listing. A hotel shown with
# two listed scores, or without coordinates, is a different listing.
LISTING = ["hotel_name", "hotel_address", "average_score", "lat", "lng"]

# Countries the review table covers, matched as the last word(s) of an address.
COUNTRIES = ["United Kingdom", "France", "Italy", "Spain", "Austria", "Netherlands"]

# Plain decimal and integer text; anything else (NA, n/a, NaN, 1e5) is not a number.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: str | Column) -> Column:
    """Decimal text as double; any other text, or null, gives null."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def int_or_null(c: str | Column) -> Column:
    """Integer text as int; other text or an out-of-range value gives null."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def date_or_null(c: str | Column) -> Column:
    """``M/d/yyyy`` text as a date; other formats and impossible dates give null."""
    c = col_(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "M/d/yyyy"))


def exact_mean(c: str | Column) -> Column:
    """Arithmetic mean that does not depend on summation order.

    Double sums change with the order rows meet in, so a mean could differ in
    its last bit between runs and partitionings. Summing fixed-point decimals is
    exact, and so is the division, which keeps 14 decimals, so that equal means are
    equal doubles. Nulls are left out. A value too large for 16 digits before the
    point, infinite or not a number makes the mean null.
    """
    value = col_(c).try_cast("decimal(22,6)")
    whole = F.count(value) == F.count(col_(c))
    return F.when(whole, F.try_divide(F.sum(value).cast("decimal(32,6)"), F.count(value).cast("decimal(19,0)")).cast("double"))


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum, kept as a decimal so partial sums can be re-added. As with
    :func:`exact_mean`, a value that does not fit makes the sum null."""
    value = col_(c).try_cast("decimal(22,6)")
    return F.when(F.count(value) == F.count(col_(c)), F.sum(value))


def mean_of_sums(total: str, count: str, over: WindowSpec | None = None) -> Column:
    """The exact mean behind partial results of :func:`exact_sum` and their counts, as an
    aggregate or over a window. Null if any of the sums is."""
    parts = [F.count(total), F.count(F.lit(1)), F.sum(total), F.sum(count)]
    known, all_, value, n = [part.over(over) for part in parts] if over is not None else parts
    return F.when(known == all_, F.try_divide(value.cast("decimal(32,6)"), n.cast("decimal(19,0)")).cast("double"))


def same_text_any_case(c: str | Column, value: str) -> Column:
    """Equality ignoring case, without trimming either side."""
    return F.lower(col_(c)) == F.lower(F.lit(value))


def has_geo() -> Column:
    return F.col("lat").isNotNull() & F.col("lng").isNotNull()


def rtrim_space(c: str | Column) -> Column:
    """Drop trailing white space."""
    return F.regexp_replace(col_(c), r"\s+$", "")


def address_ends_with(c: str | Column, country: str) -> Column:
    """True when the address, trailing white space removed, is the country or
    ends with a space followed by it, in exact case. So 'Kingdom' and
    'United Kingdom' both match '... London United Kingdom' while 'France' does
    not match '4 France Road Milan Italy'."""
    a = rtrim_space(c)
    return (a == F.lit(country)) | a.endswith(F.lit(" " + country))


def country_of(c: str | Column = "hotel_address") -> Column:
    """The known country an address ends with, or null."""
    expr = None
    for country in COUNTRIES:
        expr = (F.when(address_ends_with(c, country), F.lit(country)) if expr is None
                else expr.when(address_ends_with(c, country), F.lit(country)))
    return expr


def real_text(c: str | Column, placeholder: str) -> Column:
    """True when a review text carries real content: not empty and not the
    placeholder as the whole field in any case. Spaces-only text counts."""
    t = F.coalesce(col_(c), F.lit(""))
    return (F.length(t) > 0) & (F.lower(t) != F.lit(placeholder.lower()))


def trimmed_nationality(c: str | Column = "reviewer_nationality") -> Column:
    """Nationality with surrounding spaces removed; all-space becomes ''."""
    return F.trim(col_(c))
