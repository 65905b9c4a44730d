"""Key and value codecs as column expressions.

Records carry keys and values as bytes.  The string codec is UTF-8; the
integer codecs are fixed-width big-endian two's complement (8 bytes for a
long, 4 for an int).  The integer codecs are written with ``hex``/``unhex``
and ``conv`` so they stay JVM-side; a plain cast to binary is rejected under
ANSI mode and would not give the fixed width anyway.  Doubles need their IEEE
bit pattern, which SQL cannot reach, so they use one vectorized Arrow UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_decode(c: str | Column) -> Column:
    """Bytes to text; null stays null, empty bytes give ''.

    Bytes that are not UTF-8 give U+FFFD followed by their hexadecimal digits,
    so different keys stay different.
    """
    c = _col(c)
    return F.when(F.is_valid_utf8(c), c.cast("string")).otherwise(F.concat(F.lit("\ufffd"), F.hex(c)))


def utf8_encode(c: str | Column) -> Column:
    """Text to UTF-8 bytes; null stays null."""
    return F.encode(_col(c), "UTF-8")


def long_to_bytes(c: str | Column) -> Column:
    """64-bit integer to 8 bytes, most significant first (two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))


def bytes_to_long(c: str | Column) -> Column:
    """8 big-endian bytes back to a signed 64-bit integer."""
    c = _col(c)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def int_to_bytes(c: str | Column) -> Column:
    """32-bit integer to 4 bytes, most significant first."""
    h = F.lpad(F.hex(_col(c).cast("int").cast("long")), 16, "0")
    return F.unhex(F.substring(h, 9, 8))


def bytes_to_int(c: str | Column) -> Column:
    """4 big-endian bytes back to a signed 32-bit integer."""
    c = _col(c)
    u = F.conv(F.hex(c), 16, 10).cast("long")
    return F.when(F.octet_length(c) == 4,
                  F.when(u >= F.lit(2 ** 31), u - F.lit(2 ** 32)).otherwise(u).cast("int"))


def avro_long(c: str | Column) -> Column:
    """64-bit integer in Avro's binary encoding: zigzag, 7 bits a byte, lowest first."""
    n = _col(c).cast("long")
    zigzag = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    digits = []
    for low in range(0, 64, 7):
        rest = F.shiftrightunsigned(zigzag, low)
        more = F.when(F.shiftrightunsigned(rest, 7) != 0, 128).otherwise(0) if low < 63 else F.lit(0)
        byte = F.lpad(F.hex(rest.bitwiseAND(F.lit(127)) + more), 2, "0")
        digits.append(byte if low == 0 else F.when(rest != 0, byte).otherwise(""))
    return F.unhex(F.concat(*digits))


def avro_text(c: str | Column) -> Column:
    """Text in Avro's binary encoding: its length in bytes, then its bytes."""
    return F.concat(avro_long(F.octet_length(_col(c))), utf8_encode(c))


def avro_optional(c: str | Column, encoded: Column) -> Column:
    """``encoded`` as the second branch of an Avro union whose first one is null."""
    return F.when(_col(c).isNull(), avro_long(F.lit(0))).otherwise(F.concat(avro_long(F.lit(1)), encoded))


@pandas_udf(T.BinaryType())
def double_to_bytes(s: pd.Series) -> pd.Series:
    """IEEE-754 double to 8 big-endian bytes (vectorized)."""
    arr = s.to_numpy(dtype="float64", na_value=np.nan).astype(">f8")
    raw = arr.tobytes()
    out = [raw[i * 8:(i + 1) * 8] for i in range(len(arr))]
    return pd.Series([None if m else b for b, m in zip(out, s.isna())], dtype=object)


@pandas_udf(T.DoubleType())
def bytes_to_double(s: pd.Series) -> pd.Series:
    """8 big-endian bytes back to an IEEE-754 double (vectorized)."""
    ok = s.map(lambda b: b is not None and len(b) == 8)
    buf = b"".join(b if good else b"\0" * 8 for b, good in zip(s, ok))
    vals = pd.Series(np.frombuffer(buf, dtype=">f8").astype("float64"))
    return vals.where(ok.to_numpy(), None)
