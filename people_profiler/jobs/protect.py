"""Identifier protection jobs over ``person_records``."""

from __future__ import annotations

import binascii

from pyspark.sql import DataFrame, SparkSession

from people_profiler.functions.protect import encrypt_columns
from people_profiler.sources.tables import read_table

# Session setting holding the AES key as hex (16, 24 or 32 bytes).
KEY_SETTING = "people_profiler.aes.key"


def session_key(spark: SparkSession) -> bytes:
    """The AES key configured on the session; an error if there is none."""
    configured = spark.conf.get(KEY_SETTING, None)
    if not configured:
        raise ValueError(f"set {KEY_SETTING} to the AES key as hex")
    return binascii.unhexlify(configured)


def encrypt_identifier_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = read_table(spark, tables_dir, "person_records")
    return encrypt_columns(people, session_key(spark))
