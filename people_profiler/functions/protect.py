"""AES protection of identifier columns, as built-in column expressions.

Encrypted text is Base64 (no line breaks) of a 16-byte IV followed by the
AES-CBC ciphertext with PKCS#5 padding of the value's UTF-8 bytes. That is
the layout Spark's ``aes_encrypt`` produces, so any Spark job holding the key
can read it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTIFIER_COLUMNS = ["aadhaar_id", "phone"]

REDACTION = "spark.sql.redaction.string.regex"
# Binary literals of 16 bytes and more, as query plans print them.
LONG_BINARY = r"(0x|X')[0-9A-Fa-f]{32,}"


def hide_keys(spark: SparkSession) -> None:
    """Keep keys out of printed query plans, and so out of logs. A redaction
    pattern that the session already has stays, extended by ours."""
    current = spark.conf.get(REDACTION, None)
    if not current:
        spark.conf.set(REDACTION, LONG_BINARY)
    elif LONG_BINARY not in current:
        spark.conf.set(REDACTION, f"{current}|{LONG_BINARY}")


def _check_key(key: bytes, iv: bytes | None) -> None:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES key must be 16, 24 or 32 bytes")
    if iv is not None and len(iv) != 16:
        raise ValueError("IV must be 16 bytes")


def encrypt_text(c: Column | str, key: bytes, iv: bytes | None = None) -> Column:
    """Encrypt one text column; NULL stays NULL. A fresh random IV per value
    unless ``iv`` is given.

    With random IVs every evaluation gives new ciphertext, and Spark may
    evaluate the expression more than once in one plan (for example in a
    filter and in the projection above it). Write or checkpoint encrypted
    output before deriving anything else from the ciphertext.
    """
    _check_key(key, iv)
    col = F.col(c) if isinstance(c, str) else c
    args = [F.encode(col, "UTF-8"), F.lit(key), F.lit("CBC"), F.lit("PKCS")]
    if iv is not None:
        args.append(F.lit(iv))
    return F.regexp_replace(F.base64(F.aes_encrypt(*args)), r"[\r\n]", "")


def decrypt_text(c: Column | str, key: bytes) -> Column:
    """Inverse of :func:`encrypt_text`; NULL when the value is not Base64, not
    a whole number of blocks, badly padded or not valid UTF-8 once decrypted."""
    _check_key(key, None)
    col = F.col(c) if isinstance(c, str) else c
    raw = F.try_to_binary(col, F.lit("base64"))
    plain = F.try_aes_decrypt(raw, F.lit(key), F.lit("CBC"), F.lit("PKCS"))
    return F.when(F.length(raw) >= 32, F.try_validate_utf8(plain.cast("string")))


def encrypt_columns(
    df: DataFrame, key: bytes, iv: bytes | None = None, columns: list[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Replace ``columns`` by their encrypted text, other columns unchanged."""
    hide_keys(df.sparkSession)
    return df.withColumns({c: encrypt_text(c, key, iv) for c in columns})


def decrypt_columns(
    df: DataFrame, key: bytes, columns: list[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    hide_keys(df.sparkSession)
    return df.withColumns({c: decrypt_text(c, key) for c in columns})
