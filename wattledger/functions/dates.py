"""Normalisation of printed invoice dates and billing periods.

Each accepted layout is a whole-text regular expression; the first layout that matches
and gives a real calendar date wins. A space in a layout matches any run of Unicode
white space, and English month names match in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.text import UNICODE_SPACE, utrim

# English month names, full and three-letter, in calendar order.
MONTHS_FULL = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTHS_ABBR = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_SP = UNICODE_SPACE + "+"

# Layout families, each matched by one pattern:
#   numeric dates  <digits><sep><digits><sep><digits>  (yyyy-M-d, d/M/yyyy, M/d/yyyy, d-M-yyyy,
#                  d.M.yyyy, yyyy/M/d, d/M/yy, M/d/yy)
#   month first    <name> d, yyyy                      (MMMM d, yyyy and MMM d, yyyy)
#   day first      d <name> yyyy                       (d MMMM yyyy and d MMM yyyy)
_NUMERIC_DATE = r"^(\d{1,4})([-/.])(\d{1,2})([-/.])(\d{1,4})$"
_NAME_FIRST = rf"(?i)^(\p{{L}}+){_SP}(\d{{1,2}}),{_SP}(\d{{4}})$"
_DAY_FIRST = rf"(?i)^(\d{{1,2}}){_SP}(\p{{L}}+){_SP}(\d{{4}})$"

# Period families: yyyy-M; <name> yyyy (MMMM yyyy, MMM yyyy); M/yyyy and M-yyyy.
_PERIOD_NUMERIC = r"^(\d{4})-(\d{1,2})$"
_PERIOD_NAME = rf"(?i)^(\p{{L}}+){_SP}(\d{{4}})$"
_PERIOD_MONTH_FIRST = r"^(\d{1,2})([/-])(\d{4})$"


def _month_number(name: Column) -> Column:
    """Month number of an English month name, full or three-letter, in any case."""
    pairs = []
    for i, full in enumerate(MONTHS_FULL, 1):
        pairs += [F.lit(full), F.lit(i)]
    for i, abbr in enumerate(MONTHS_ABBR, 1):
        if abbr != "may":
            pairs += [F.lit(abbr), F.lit(i)]
    return F.element_at(F.create_map(*pairs), F.lower(name))


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null when it does not exist (30 February, month 13)."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12) & day.between(1, 31),
        F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"),
    )


def _groups(text: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i) for i in range(1, n + 1)]


def parse_invoice_date(text: Column) -> Column:
    """The date of the first matching layout, or null (text assumed trimmed)."""
    g1, s1, g2, s2, g3 = _groups(text, _NUMERIC_DATE, 5)
    a, b, c = g1.try_cast("int"), g2.try_cast("int"), g3.try_cast("int")
    la, lc = F.length(g1), F.length(g3)
    short = la <= 2
    two_digit_year = F.when(c >= 69, c + 1900).otherwise(c + 2000)

    def sep(x: str) -> Column:
        return (s1 == x) & (s2 == x)

    numeric = [
        F.when((la == 4) & sep("-") & (lc <= 2), _calendar_date(a, b, c)),  # yyyy-M-d
        F.when(short & sep("/") & (lc == 4), _calendar_date(c, b, a)),  # d/M/yyyy
        F.when(short & sep("/") & (lc == 4), _calendar_date(c, a, b)),  # M/d/yyyy
        F.when(short & sep("-") & (lc == 4), _calendar_date(c, b, a)),  # d-M-yyyy
        F.when(short & sep(".") & (lc == 4), _calendar_date(c, b, a)),  # d.M.yyyy
        F.when((la == 4) & sep("/") & (lc <= 2), _calendar_date(a, b, c)),  # yyyy/M/d
        F.when(short & sep("/") & (lc == 2), _calendar_date(two_digit_year, b, a)),  # d/M/yy
        F.when(short & sep("/") & (lc == 2), _calendar_date(two_digit_year, a, b)),  # M/d/yy
    ]
    n1, n2, n3 = _groups(text, _NAME_FIRST, 3)
    d1, d2, d3 = _groups(text, _DAY_FIRST, 3)
    named = [
        F.when(n1 != "", _calendar_date(n3.try_cast("int"), _month_number(n1), n2.try_cast("int"))),
        F.when(d1 != "", _calendar_date(d3.try_cast("int"), _month_number(d2), d1.try_cast("int"))),
    ]
    return F.when(text.isNotNull(), F.coalesce(*numeric, *named))


def parse_period(text: Column) -> Column:
    """yyyy-MM of the first matching period layout, or null (text assumed trimmed)."""
    y1, m1 = _groups(text, _PERIOD_NUMERIC, 2)
    n1, y2 = _groups(text, _PERIOD_NAME, 2)
    m3, _sep, y3 = _groups(text, _PERIOD_MONTH_FIRST, 3)

    def ym(year: Column, month: Column) -> Column:
        return F.when(month.between(1, 12), F.format_string("%04d-%02d", year, month))

    return F.coalesce(
        F.when(y1 != "", ym(y1.try_cast("int"), m1.try_cast("int"))),
        F.when(n1 != "", ym(y2.try_cast("int"), _month_number(n1))),
        F.when(m3 != "", ym(y3.try_cast("int"), m3.try_cast("int"))),
    )


def normalise_date_parsed(t: Column, parsed: Column) -> Column:
    """``struct<value string, code string>`` of a trimmed date text and its :func:`parse_invoice_date`.

    Blank: null. ISO-shaped text (dddd-dd-dd) is kept unchecked. Otherwise the first layout
    that fits gives yyyy-MM-dd; no fit keeps the trimmed text with DATE_UNPARSED. Pass the
    parsed date as a column of its own so the parser runs once per row.
    """
    iso_text = F.date_format(parsed, "yyyy-MM-dd")
    blank = t.isNull() | (t == "")
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    value = F.when(blank, F.lit(None).cast("string")).when(iso, t).otherwise(F.coalesce(iso_text, t))
    code = F.when(~blank & ~iso & parsed.isNull(), F.lit("DATE_UNPARSED"))
    return F.struct(value.alias("value"), code.alias("code"))


def normalise_date(col: Column) -> Column:
    """:func:`normalise_date_parsed` of a printed date in one expression (for small inputs)."""
    t = utrim(col)
    return normalise_date_parsed(t, parse_invoice_date(t))


def normalise_period_parsed(t: Column, parsed: Column) -> Column:
    """``struct<value string, code string>`` of a trimmed period text and its :func:`parse_period`.

    Blank: null. dddd-dd is kept unchecked; dddd-dd-dd is cut to its month. Otherwise the
    first layout that fits gives yyyy-MM; no fit keeps the trimmed text with PERIOD_UNPARSED.
    """
    blank = t.isNull() | (t == "")
    month_shape = t.rlike(r"^\d{4}-\d{2}$")
    iso_date = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    value = (
        F.when(blank, F.lit(None).cast("string"))
        .when(month_shape, t)
        .when(iso_date, F.substring(t, 1, 7))
        .otherwise(F.coalesce(parsed, t))
    )
    code = F.when(~blank & ~month_shape & ~iso_date & parsed.isNull(), F.lit("PERIOD_UNPARSED"))
    return F.struct(value.alias("value"), code.alias("code"))


def normalise_period(col: Column) -> Column:
    """:func:`normalise_period_parsed` of a printed period in one expression (for small inputs)."""
    t = utrim(col)
    return normalise_period_parsed(t, parse_period(t))
