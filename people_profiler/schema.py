"""The person record and the schemas it is read with."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen person fields, in the order the add-entry form and the fixed
# schema declare them.
PERSON_FIELDS = [
    "aadhaar_id",
    "first_name",
    "second_name",
    "gender",
    "age",
    "dob",
    "occupation",
    "monthly_income",
    "category",
    "father_name",
    "mother_name",
    "street",
    "city",
    "state",
    "postalCode",
    "phone",
]

NUMERIC_FIELDS = ["age", "monthly_income"]
TEXT_FIELDS = [f for f in PERSON_FIELDS if f not in NUMERIC_FIELDS]

# Every field as text: how the preview and the CSV export read a line.
FIXED_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PERSON_FIELDS])

# age and monthly_income numeric: how the report reads a line.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField(
            f,
            T.LongType() if f == "age" else T.DoubleType() if f == "monthly_income" else T.StringType(),
            True,
        )
        for f in PERSON_FIELDS
    ]
)

# The report's grouping dimensions.
DIMENSIONS = ["gender", "occupation", "category", "state"]
