"""The two text checks a submitted SQL request must pass before it runs.

They are checks on the text, not a sandbox: a query that passes them can
still read any table or file the session can reach.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
_DATA_WORD = r"(^|[^a-z0-9_])data([^a-z0-9_]|$)"


def starts_select(sql: Column | str) -> Column:
    """True when the text, stripped of characters up to U+0020 at both ends
    and lower-cased, starts with 'select'."""
    s = F.col(sql) if isinstance(sql, str) else sql
    return F.lower(F.regexp_replace(s, _EDGE_CONTROL, "")).startswith("select")


def names_data(sql: Column | str) -> Column:
    """True when the lower-cased text has 'data' as a whole word."""
    s = F.col(sql) if isinstance(sql, str) else sql
    return F.lower(s).rlike(_DATA_WORD)


def accepts(sql: str) -> bool:
    """The same two checks on a Python string."""
    stripped = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", sql)
    return stripped.lower().startswith("select") and re.search(_DATA_WORD, sql.lower()) is not None
