"""Date columns: feed date parsing, Sunday-based weeks, report periods and their labels.

All functions return ``Column`` expressions built from Spark's built-in functions, so they stay
inside whole-stage code generation and never raise on bad input (ANSI mode stays untouched).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from series_lens.functions.columns import as_column

# German month names used by report labels, January to December.
GERMAN_MONTHS = [
    "Januar", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
]

GRAINS = ("day", "week", "month")

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_day_first(c) -> Column:
    """Date from ``d/M/yyyy`` text (day and month of one or two digits); anything else is NULL.

    The pattern guard rejects ISO text, empty strings and placeholders before parsing, and
    ``try_to_date`` turns impossible calendar dates such as 31/02/2020 into NULL.
    """
    c = as_column(c)
    return F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, "d/M/yyyy"))


def parse_iso_date(c) -> Column:
    """Date from ``yyyy-M-d`` text (one- or two-digit month and day); anything else is NULL."""
    c = as_column(c)
    return F.when(c.rlike(_ISO_LOOSE), F.try_to_date(c, "yyyy-M-d"))


def previous_date(c, days: int = 1) -> Column:
    """The calendar date ``days`` before ``c``."""
    return F.date_sub(as_column(c), days)


def year_month(c) -> Column:
    """``struct(year, month)`` of a date, month 1-based."""
    d = as_column(c)
    return F.struct(F.year(d).alias("year"), F.month(d).alias("month"))


def sunday_week(c) -> Column:
    """Week of the year 0-53 where weeks start on Sunday.

    Days before the year's first Sunday form week 0, so New Year splits a week. This is the
    calendar's ``%U`` week, not the ISO week (``weekofyear``), which differs at both year ends.
    """
    d = as_column(c)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def day_label(c) -> Column:
    """``dd.MM.yyyy`` text of a date, e.g. 05.03.2020."""
    return F.date_format(as_column(c), "dd.MM.yyyy")


def week_label(week, year) -> Column:
    """``KW <week> <year>`` with an unpadded week number, e.g. KW 9 2020."""
    return F.concat(F.lit("KW "), as_column(week).cast("string"), F.lit(" "),
                    as_column(year).cast("string"))


def month_label(month, year) -> Column:
    """German month name of a 1-based month and the year, e.g. März 2020."""
    names = F.array(*[F.lit(n) for n in GERMAN_MONTHS])
    return F.concat(F.try_element_at(names, as_column(month).cast("int")), F.lit(" "),
                    as_column(year).cast("string"))


def choose_grain(start, end, true_months: bool = False) -> Column:
    """Report grain of a date range: 'month', 'week' or 'day'.

    'month' when the month gap exceeds 4, else 'week' when the range spans 28 days or more, else
    'day'. By default the month gap is ``Δyear + Δmonth`` without a factor of 12 (so June 2020
    to March 2021 is reported by week); ``true_months=True`` uses ``12 * Δyear + Δmonth``.
    """
    s, e = as_column(start), as_column(end)
    years = F.year(e) - F.year(s)
    months = F.month(e) - F.month(s)
    gap = (years * F.lit(12) + months) if true_months else (years + months)
    return (F.when(gap > 4, F.lit("month"))
            .when(F.datediff(e, s) >= 28, F.lit("week"))
            .otherwise(F.lit("day")))


def period_of(grain, date) -> Column:
    """Period number of ``date`` at ``grain``: day of year, Sunday week or month."""
    g, d = as_column(grain), as_column(date)
    return (F.when(g == "day", F.dayofyear(d))
            .when(g == "week", sunday_week(d))
            .otherwise(F.month(d))).cast("int")


def period_label(grain, year, period, shift_month: bool = False) -> Column:
    """Label of a report period from its group keys only.

    Days read ``dd.MM.yyyy``, weeks ``KW <n> <year>`` and months ``<German name> <year>``.
    ``shift_month=True`` reproduces the display that indexes the month names one too far
    (March shows as April, December has no name).
    """
    g, y, p = as_column(grain), as_column(year), as_column(period)
    day = F.date_add(F.make_date(y, F.lit(1), F.lit(1)), p - 1)
    month = (p + 1) if shift_month else p
    return (F.when(g == "day", day_label(day))
            .when(g == "week", week_label(p, y))
            .otherwise(month_label(month, y)))
