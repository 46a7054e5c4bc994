"""Parsing free-text birth dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d if it exists in the calendar, else NULL."""
    # Build the date from its month start; a day beyond the month's end rolls
    # into the next month and is rejected by comparing the parts again.
    ok_month = (m >= 1) & (m <= 12) & (d >= 1) & (d <= 31) & (y >= 1)
    month_start = F.when(ok_month, F.make_date(y, m, F.lit(1)))
    built = F.date_add(month_start, d - 1)
    same = (F.month(built) == m) & (F.year(built) == y)
    return F.when(ok_month & same, built)


def parse_dob(c: Column | str) -> Column:
    """DATE written exactly as yyyy-mm-dd or dd/mm/yyyy, else NULL."""
    s = F.col(c) if isinstance(c, str) else c
    # Read the parts once from whichever layout matches.
    iso = s.rlike(_ISO)
    dmy = s.rlike(_DMY)
    y = F.when(iso, F.regexp_extract(s, _ISO, 1)).when(dmy, F.regexp_extract(s, _DMY, 3)).cast("int")
    m = F.when(iso, F.regexp_extract(s, _ISO, 2)).when(dmy, F.regexp_extract(s, _DMY, 2)).cast("int")
    d = F.when(iso, F.regexp_extract(s, _ISO, 3)).when(dmy, F.regexp_extract(s, _DMY, 1)).cast("int")
    return F.when(iso | dmy, _valid_date(y, m, d))


def whole_years(born: Column, as_of: dt.date) -> Column:
    """Completed years from ``born`` to ``as_of``; a birthday on ``as_of`` counts."""
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(born)) | (
        (F.month(ref) == F.month(born)) & (F.dayofmonth(ref) < F.dayofmonth(born))
    )
    return (F.year(ref) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
