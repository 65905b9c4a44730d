"""Record-level operators: decode, encode, de-duplicate, stamp, partition, route.

All are single-pass column expressions except the de-duplications, which
shuffle once on the identifying columns (many distinct ids, so the shuffle is
balanced even when one key dominates the payloads).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.functions import codecs, text

_DECODERS = {
    "string": codecs.utf8_decode,
    "uuid": codecs.utf8_decode,
    "long": codecs.bytes_to_long,
    "int": codecs.bytes_to_int,
    "double": codecs.bytes_to_double,
    "bytes": lambda c: F.col(c) if isinstance(c, str) else c,
}

_ENCODERS = {
    "string": codecs.utf8_encode,
    "uuid": codecs.utf8_encode,
    "long": codecs.long_to_bytes,
    "int": codecs.int_to_bytes,
    "double": codecs.double_to_bytes,
    "bytes": lambda c: F.col(c) if isinstance(c, str) else c,
}


def decode_records(df: DataFrame, key_type: str = "string", value_type: str = "string",
                   key: str = "key", value: str = "value") -> DataFrame:
    """Turn binary ``key``/``value`` into typed columns with the named codecs
    (``string``, ``uuid``, ``long``, ``int``, ``double``, ``bytes``)."""
    return (df.withColumn(key, _DECODERS[key_type](key))
            .withColumn(value, _DECODERS[value_type](value)))


def encode_records(df: DataFrame, key: Column | str | None, value: Column | str,
                   key_type: str = "string", value_format: str = "string",
                   json_options: dict[str, str] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Build ``key, value`` byte columns for writing to a topic.

    ``value_format="json"`` serializes ``value`` (a struct column) with
    ``to_json``; timestamps keep microseconds and null fields are left out.
    A ``None`` key gives null keys.  ``keep`` columns are carried along.
    """
    if value_format == "json":
        opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                "ignoreNullFields": "true"}
        opts.update(json_options or {})
        v = F.col(value) if isinstance(value, str) else value
        value_col = codecs.utf8_encode(F.to_json(v, opts))
    else:
        value_col = _ENCODERS[value_format](value)
    key_col = F.lit(None).cast("binary") if key is None else _ENCODERS[key_type](key)
    return df.select(*keep, key_col.alias("key"), value_col.alias("value"))


def decode_json(df: DataFrame, schema: T.StructType | str, value: str = "value",
                on_error: str = "quarantine", corrupt_col: str = "_corrupt") -> DataFrame:
    """Parse a JSON payload column into the fields of ``schema``.

    Null payloads stay null.  With ``on_error="fail"`` a malformed payload
    fails the job (``FAILFAST``); with ``"quarantine"`` it yields null fields
    and its raw text in ``corrupt_col`` so callers can route it aside.
    Unknown fields are ignored.
    """
    text = F.col(value).cast("string") if dict(df.dtypes)[value] == "binary" else F.col(value)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if on_error == "fail":
        parsed = F.from_json(text, schema, {"mode": "FAILFAST"})
        return df.withColumn("_parsed", parsed).select("*", "_parsed.*").drop("_parsed")
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
    parsed = F.from_json(text, with_corrupt,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_col})
    return df.withColumn("_parsed", parsed).select("*", "_parsed.*").drop("_parsed")


def parse_keyed_lines(df: DataFrame, col: str = "value", sep: str = ",", key: str = "key") -> DataFrame:
    """Split text records into key and value at the first ``sep``, as a
    console producer with key parsing does; a value without ``sep`` keeps a
    null key and stays whole."""
    k, v = text.split_first(F.col(col), sep)
    return df.withColumn(key, k).withColumn(col, v)


def first_per_id(df: DataFrame, id_cols: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per id: the row with the least ``order_by``; all columns kept.

    A ``min_by`` over a struct merges map-side, so retries of the same id are
    reduced before the shuffle.
    """
    others = [c for c in df.columns]
    best = (df.groupBy(*id_cols)
            .agg(F.min_by(F.struct(*[F.col(c) for c in others]),
                          F.struct(*[F.col(c) for c in order_by])).alias("_r")))
    return best.select("_r.*")


def drop_redeliveries(df: DataFrame, id_cols: Sequence[str], watermark: str | None = None,
                      event_time: str = "timestamp", order_by: Sequence[str] | None = None) -> DataFrame:
    """Remove retries and re-read copies: one record per id.

    Batch: the record with the least ``order_by`` (or any, when not given)
    per id.  Streaming: the first arriving record per id; with a watermark
    the state for an id is dropped once the watermark passes it.
    """
    if df.isStreaming:
        if watermark:
            return (df.withWatermark(event_time, watermark)
                    .dropDuplicatesWithinWatermark(list(id_cols)))
        return df.dropDuplicates(list(id_cols))
    if order_by:
        return first_per_id(df, id_cols, order_by)
    return df.dropDuplicates(list(id_cols))


def distinct_positions(df: DataFrame, cols: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Drop exact copies of a log position (a segment read twice)."""
    return df.dropDuplicates(list(cols))


def assign_timestamp(df: DataFrame, mode: str = "create", col: Column | str | None = None,
                     ts: str = "timestamp", ts_type: str = "timestamp_type") -> DataFrame:
    """Stamp records with create time (from ``col``) or log-append time.

    ``mode="append"`` uses the job's clock (one value per query run) and
    type 1; ``mode="create"`` takes ``col`` where it is not null, keeping the
    old timestamp otherwise, and type 0.
    """
    if mode == "append":
        return df.withColumn(ts, F.current_timestamp()).withColumn(ts_type, F.lit(1))
    c = F.col(col) if isinstance(col, str) else col
    return df.withColumn(ts, F.coalesce(c, F.col(ts))).withColumn(ts_type, F.lit(0))


def partition_by_field(df: DataFrame, expr: Column | str, n: int,
                       name: str = "target_partition", shuffle: bool = True) -> DataFrame:
    """Assign every record to one of ``n`` partitions by a payload field.

    Integers map by ``pmod(value, n)``; anything else by ``pmod(xxhash64, n)``
    of its value, which depends only on the value (not the run, batch or row
    order).  With ``shuffle`` the rows are also moved so that each target
    partition is one Spark partition.
    """
    c = F.col(expr) if isinstance(expr, str) else expr
    dtype = df.select(c.alias("_c")).schema["_c"].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        target = F.pmod(c, F.lit(n))
    else:
        target = F.pmod(F.xxhash64(c), F.lit(n))
    out = df.withColumn(name, target.cast("int"))
    if shuffle:
        out = out.repartition(n, F.col(name))
    return out


def route(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str,
          name: str = "route") -> DataFrame:
    """Send each record to exactly one destination.

    ``rules`` are ``(condition, destination)`` pairs tried in order; a null
    condition counts as false and falls through to ``default``.
    """
    expr = None
    for cond, dest in rules:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(dest)) if expr is None \
            else expr.when(F.coalesce(cond, F.lit(False)), F.lit(dest))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def tap(df: DataFrame, name: str, *metrics: Column):
    """Observe a stream without changing it: named metrics computed as a side
    output of whatever action runs the result (``observe``)."""
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
