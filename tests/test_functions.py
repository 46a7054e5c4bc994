"""Column functions: SQL text checks, AES protection, names and dates."""

from __future__ import annotations

import base64
import datetime as dt

import pytest

from people_profiler.functions.dates import parse_dob, whole_years
from people_profiler.functions.names import display_name, topic_name
from people_profiler.functions.protect import decrypt_text, encrypt_columns, encrypt_text
from people_profiler.functions.sql_text import accepts, names_data, starts_select
from people_profiler.jobs import protect

# Made-up key and IV for the tests; not real secrets.
KEY = bytes(range(16))
IV = bytes(range(100, 116))


@pytest.mark.parametrize(
    "sql, ok",
    [
        ("  SeLeCt * FROM DATA", True),
        ("SELECT 1 AS data", True),
        ("SELECT * FROM data_2", False),
        ("WITH t AS (SELECT * FROM data) SELECT * FROM t", False),
        ("DROP TABLE data", False),
        ("selected data", True),
        ("select * from metadata", False),
        ("select * from data.x", True),
        (" select * from data", False),
        ("/* c */ select * from data", False),
        ("", False),
    ],
)
def test_sql_text_checks(spark, sql, ok):
    df = spark.createDataFrame([(sql,)], "q string")
    row = df.select((starts_select("q") & names_data("q")).alias("ok")).first()
    assert row["ok"] is ok
    assert accepts(sql) is ok


def test_aes_layout_round_trip_and_failures(spark):
    values = ["", "a", "x" * 15, "y" * 16, "ünï", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select("v", encrypt_text("v", KEY, IV).alias("e"), encrypt_text("v", KEY).alias("r"))
    rows = enc.collect()
    for r in rows:
        if r["v"] is None:
            assert r["e"] is None
            continue
        raw = base64.b64decode(r["e"])
        b = len(r["v"].encode("utf-8"))
        assert len(raw) == 32 + 16 * (b // 16) and raw[:16] == IV and "\n" not in r["e"]
    back = enc.select("v", decrypt_text("e", KEY).alias("d"), decrypt_text("r", KEY).alias("d2")).collect()
    assert all(r["d"] == r["v"] and r["d2"] == r["v"] for r in back)
    damaged = spark.createDataFrame([("abc",), ("@@@@",), (rows[1]["e"][:-4],), (None,)], "e string")
    assert [r[0] for r in damaged.select(decrypt_text("e", KEY)).collect()] == [None, None, None, None]
    wrong = enc.select(decrypt_text("e", bytes(16)).alias("d")).collect()
    assert sum(r["d"] is not None for r in wrong) <= 1


def test_topic_and_display_names(spark):
    df = spark.createDataFrame([(7, "My Data "), (8, "a_b"), (9, "")], "o long, t string")
    got = [(r["topic"], r["shown"]) for r in df.select(topic_name("o", "t").alias("topic"),
                                                        display_name(topic_name("o", "t")).alias("shown")).collect()]
    assert got == [("7_my_data_", "MY DATA"), ("8_a_b", "A B"), ("9_", None)]


def test_dob_parsing(spark):
    texts = ["2000-02-29", "1999-02-29", "31/12/1990", "1/1/1990", " 1990-01-01", "2001-13-01", None, "2000-07-01"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [(r[0], r[1]) for r in df.select(parse_dob("d").alias("p"), whole_years(parse_dob("d"), dt.date(2025, 7, 1))).collect()]
    assert got[0] == (dt.date(2000, 2, 29), 25)
    assert got[1] == (None, None) and got[3] == (None, None) and got[4] == (None, None) and got[5] == (None, None)
    assert got[2] == (dt.date(1990, 12, 31), 34)
    assert got[7] == (dt.date(2000, 7, 1), 25)


def test_keys_stay_out_of_printed_plans(spark, capsys):
    people = spark.createDataFrame([("1", "2")], "aadhaar_id string, phone string")
    encrypt_columns(people, KEY).explain(True)
    assert KEY.hex() not in capsys.readouterr().out.lower()


def test_encryption_needs_a_key(spark):
    spark.conf.unset(protect.KEY_SETTING)
    with pytest.raises(ValueError, match="AES key"):
        protect.session_key(spark)
