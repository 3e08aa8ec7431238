"""Date text parsing for publications (day first) and sales (month first).

Each form is recognised by one anchored regular expression, and only texts
of that shape reach Spark's ``try_to_date`` with the form's pattern, which
returns null (never raises, whatever the ANSI setting) for impossible days.
Two-digit years ``yy`` read as 2000-2099.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication date forms, in the order they are tried: an anchored shape
# (day and month of one or two digits, a four-digit year other than 0000)
# and the datetime pattern that reads it.
# English month names, January first; matched in any letter case.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

DMY = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$"                 # d/m/yyyy
YMD = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$"                 # yyyy-m-d
DMONTHY = rf"^\d{{1,2}} +(?i:{'|'.join(MONTH_NAMES)}) +(?!0000)\d{{4}}$"  # d Month yyyy
PUBLICATION_FORMS = ("dmy", "ymd", "dmonthy")

# Sales date text: M/d/yy, read as year 20yy.
MDY2 = r"^\d{1,2}/\d{1,2}/\d{2}$"


def _read(text: Column, shape: str, pattern: str) -> Column:
    """``try_to_date`` on texts of the given shape only.

    The shape check keeps out what the datetime parser would over-accept
    (signed or five-digit years, year 0000, abbreviated month names, which
    also makes the result independent of the session's parser policy);
    ``try_to_date`` then checks the calendar (31/02 is null).
    """
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def _dmy(text: Column) -> Column:
    return _read(text, DMY, "d/M/yyyy")


def _ymd(text: Column) -> Column:
    return _read(text, YMD, "yyyy-M-d")


def _dmonthy(text: Column) -> Column:
    return F.when(text.rlike(DMONTHY), F.try_to_date(F.regexp_replace(text, " +", " "), "d MMMM yyyy"))


def publication_date_parts(col: Column | str) -> tuple[Column, Column]:
    """(date, form) of a publication date text; both null when no form fits."""
    text = F.col(col) if isinstance(col, str) else col
    dmy, ymd, dmonthy = _dmy(text), _ymd(text), _dmonthy(text)
    date = F.coalesce(dmy, ymd, dmonthy)
    form = (
        F.when(dmy.isNotNull(), F.lit("dmy"))
        .when(ymd.isNotNull(), F.lit("ymd"))
        .when(dmonthy.isNotNull(), F.lit("dmonthy"))
    )
    return date, form


def publication_date(col: Column | str) -> Column:
    """Calendar date of a day-first publication date text, null when unreadable."""
    return publication_date_parts(col)[0]


def iso_date(col: Column | str) -> Column:
    """Format a date as yyyy-MM-dd text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def day_label(col: Column | str) -> Column:
    """Format a date as dd-MM-yyyy text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "dd-MM-yyyy")


def sale_date(col: Column | str) -> Column:
    """Calendar date of a month-first M/d/yy sales date text (year 20yy), else null."""
    text = F.col(col) if isinstance(col, str) else col
    return _read(text, MDY2, "M/d/yy")


def sale_year_text(col: Column | str, year: int) -> Column:
    """Cheap necessary condition on sales date text for a sale day in ``year``.

    A day of year 20yy is written with a final ``/yy``, so this string test
    drops most other lines before any date is parsed; combine it with a
    ``year_range`` test on the parsed day for the exact filter.
    """
    text = F.col(col) if isinstance(col, str) else col
    if not 2000 <= year <= 2099:
        return F.lit(False)
    return text.endswith(f"/{year % 100:02d}")


def year_range(col: Column | str, year: int) -> Column:
    """``col`` within calendar year ``year``, written as a range so it can push down."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(datetime.date(year, 1, 1))) & (c < F.lit(datetime.date(year + 1, 1, 1)))


def month_label(col: Column | str) -> Column:
    """Format a date as yyyy-MM text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
