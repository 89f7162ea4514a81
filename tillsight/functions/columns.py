"""Scalar column expressions used across the reports and customer tables.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first: the row order of the weekday reports.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Harmonized coupon statuses: stripped, lower-cased text -> report label.
# Any other text is title-cased instead.
COUPON_SYNONYMS = {
    "notused": "Not used",
    "not used": "Not used",
    "unused": "Not used",
    "": "Not used",
    "nan": "Not used",
    "clicked": "Clicked",
    "click": "Clicked",
    "used": "Used",
    "applied": "Used",
}


#: A decimal number as text, with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_case(c: str | Column) -> Column:
    """Title-case text the way Python's ``str.title`` does.

    Every run of letters starts upper case and continues lower case, so
    ``semi-used`` becomes ``Semi-Used`` (``initcap`` would give ``Semi-used``).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def coupon_strict(c: str | Column = "coupon_status") -> Column:
    """Exact ``Used`` and ``Clicked`` stay; anything else, null included, is ``Not Used``."""
    s = _col(c)
    return F.when(s == "Used", "Used").when(s == "Clicked", "Clicked").otherwise("Not Used")


def coupon_harmonized(c: str | Column = "coupon_status") -> Column:
    """Unify coupon status spelling: synonyms, case and surrounding blanks.

    Null reads as ``nan``; known synonyms map to ``Not used``, ``Clicked`` or
    ``Used``; any other text is title-cased.
    """
    key = F.coalesce(F.lower(strip_ws(c)), F.lit("nan"))
    mapping = F.create_map(*[F.lit(x) for kv in COUPON_SYNONYMS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), title_case(key))


def finite_double(c: str | Column) -> Column:
    """Parse text as a finite decimal number; anything else is null.

    A cast alone also reads ``NaN``, ``Infinity`` and numbers with a type letter such as ``41d``.
    """
    text = strip_ws(c)
    d = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def month_year(c: str | Column = "transaction_date") -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def weekday_name(c: str | Column = "transaction_date") -> Column:
    """English day name (``Monday`` ...); null for a null date."""
    return F.date_format(_col(c), "EEEE")


def weektype(c: str | Column = "transaction_date") -> Column:
    """``Weekend`` on Saturday and Sunday, else ``Weekday`` (null dates included)."""
    return F.when(F.weekday(_col(c)) >= 5, "Weekend").otherwise("Weekday")


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even (as NumPy does)."""
    scale = 10.0**digits
    return F.rint(c * F.lit(scale)) / F.lit(scale)
