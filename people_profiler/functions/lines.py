"""Column functions over raw dataset lines: classify, parse and type them.

A stored line is free text that is usually one JSON object with the person
fields. Everything here is a built-in column expression, so parsing runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from people_profiler.schema import FIXED_SCHEMA, PERSON_FIELDS

# Reasons a line is kept out of the parsed dataset.
BLANK = "blank"
ARRAY = "array"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"
OBJECT = "object"

_WS_ONLY = r"^\s*$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_json_value(value: Column | str) -> Column:
    """Whether a text is exactly one valid JSON value.

    JSON readers stop after the first value, so the text is read as the first
    element of a list that ends with a hash of the text: whatever follows the
    value breaks the list or changes its length.
    """
    v = as_column(value)
    mark = F.hex(F.xxhash64(v))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit("["), v, F.lit(',"'), mark, F.lit('"]')), "array<string>", options)
    return F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == mark), F.lit(False))


def line_kind(value: Column | str) -> Column:
    """'object' for a line holding one JSON object, else the quarantine reason.

    'blank' for an empty or white-space line, 'array' for a JSON array,
    'not_object' for any other valid JSON value, 'malformed' for text that is
    not valid JSON (truncated objects, numbers with a leading zero, ...).
    """
    v = as_column(value)
    return (
        F.when(v.isNull() | v.rlike(_WS_ONLY), F.lit(BLANK))
        .when(~one_json_value(v), F.lit(MALFORMED))
        .when(v.rlike(r"^\s*\{"), F.lit(OBJECT))
        .when(v.rlike(r"^\s*\["), F.lit(ARRAY))
        .otherwise(F.lit(NOT_OBJECT))
    )


def parse_fixed(value: Column | str, kind: Column | None = None) -> Column:
    """Struct of the sixteen person fields as text.

    Strings give their text, numbers and booleans their JSON text, objects
    and arrays their JSON form; absent and null keys give NULL. A line that is
    not one JSON object gives a struct whose fields are all NULL.
    """
    v = as_column(value)
    k = kind if kind is not None else line_kind(v)
    # One parse per object line; other lines give a NULL struct, whose fields
    # read as NULL.
    return F.when(k == OBJECT, F.from_json(v, FIXED_SCHEMA))


def as_written(line: Column, field: str, text: Column) -> Column:
    """``text``, the value read for ``field``, with a number as ``line`` has it:
    the JSON reader writes fractions anew (30.50 as 30.5, 1e5 as 100000.0)."""
    number = F.regexp_extract(line, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    fraction = text.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    return F.when(fraction & (number.try_cast("double") == text.try_cast("double")), number).otherwise(text)


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def typed_age(c: Column | str) -> Column:
    """BIGINT from text holding an optionally signed integer, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def typed_income(c: Column | str) -> Column:
    """DOUBLE from text holding a decimal number, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def typed_fields(fixed_cols: dict[str, Column] | None = None) -> list[Column]:
    """The sixteen person columns with age and monthly_income made numeric."""
    out = []
    for f in PERSON_FIELDS:
        c = F.col(f) if fixed_cols is None else fixed_cols[f]
        if f == "age":
            out.append(typed_age(c).alias(f))
        elif f == "monthly_income":
            out.append(typed_income(c).alias(f))
        else:
            out.append(c.alias(f))
    return out
