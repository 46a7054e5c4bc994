"""Dataset naming: how a typed table name becomes a dataset (topic) name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_name(owner_id: Column | str, table_name: Column | str) -> Column:
    """``<owner_id>_<table_name with spaces as '_', lower-cased>``; nothing trimmed."""
    owner = F.col(owner_id) if isinstance(owner_id, str) else owner_id
    name = F.col(table_name) if isinstance(table_name, str) else table_name
    return F.concat(owner.cast("string"), F.lit("_"), F.lower(F.replace(name, F.lit(" "), F.lit("_"))))


def display_name(topic: Column | str) -> Column:
    """The home page's name of a dataset: the part after the owner, trailing
    '_' dropped, upper-cased, '_' shown as spaces. NULL when nothing is left."""
    t = F.col(topic) if isinstance(topic, str) else topic
    rest = F.regexp_replace(F.regexp_extract(t, r"^[^_]*_(.*)$", 1), r"_+$", "")
    shown = F.replace(F.upper(rest), F.lit("_"), F.lit(" "))
    return F.when(F.length(rest) > 0, shown)
