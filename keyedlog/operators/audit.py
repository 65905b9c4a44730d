"""Log audits: end offsets, partition skew, key co-location and schema drift.

Each audit is one or two partial-then-final aggregations over log
positions; the largest intermediate is one row per (topic, partition, key).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.functions import payloads


def end_offsets(positions: DataFrame) -> DataFrame:
    """Per topic and partition: first offset, end offset (greatest + 1) and
    the number of distinct offsets.  ``positions`` has topic, partition,
    offset; copies of a position count once."""
    d = positions.select("topic", "partition", "offset").dropDuplicates(["topic", "partition", "offset"])
    return d.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"))


def partition_skew(records: DataFrame) -> DataFrame:
    """How records and keys spread over partitions, and the hottest key.

    ``records`` has topic, partition, key (text, may be null), one row per
    distinct position.  Per topic and partition: records, distinct non-null
    keys, the key with most records (ties: smallest key), its records and
    its share.
    """
    per_key = records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("key"))))
    g = per_key.groupBy("topic", "partition").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count("key").alias("keys"),
        top.alias("_top"))
    return g.select(
        "topic", "partition", "records", "keys",
        F.col("_top.key").alias("top_key"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("top_key_records"),
        (F.coalesce(-F.col("_top.neg"), F.lit(0)) / F.col("records")).cast("double").alias("top_key_share"))


def schema_drift(df: DataFrame, expected: Mapping[str, tuple[str, ...]], value: str = "value",
                 position: str = "offset") -> DataFrame:
    """Count payloads that miss, add or retype fields against ``expected``.

    ``expected`` maps a field name to the accepted variant type names (for
    example ``("BIGINT",)`` for a JSON integer).  A payload that is not a
    JSON object counts once as field ``*``, issue ``malformed``.  For the
    others each expected field absent is ``missing``, present with another
    type (JSON null included) is ``retyped``, and each other field is
    ``extra``.  Output: field, issue, records, example_offset (least
    ``position`` among them).
    """
    d = (df.filter(F.col(value).isNotNull())
         .select(F.col(position).alias("_pos"), F.col(value).alias("_v"), payloads.parse_marked(value).alias("_marked"))
         .select("_pos", payloads.marked_object("_v", "_marked").alias("_j")))
    issues = []
    for name, types in expected.items():
        t = payloads.variant_type(F.col("_j"), f"$.{name}")
        issue = F.when(t.isNull(), F.lit("missing")).when(~t.isin(*types), F.lit("retyped"))
        issues.append(F.when(issue.isNotNull(), F.struct(F.lit(name).alias("field"), issue.alias("issue"))))
    keys = F.map_keys(F.try_variant_get(F.col("_j"), "$", "map<string,variant>"))
    known = F.array(*[F.lit(k) for k in expected])
    extras = F.transform(F.array_except(keys, known),
                         lambda k: F.struct(k.alias("field"), F.lit("extra").alias("issue")))
    malformed = F.array(F.struct(F.lit("*").alias("field"), F.lit("malformed").alias("issue")))
    found = F.when(F.col("_j").isNull(), malformed).otherwise(
        F.concat(F.filter(F.array(*issues), lambda x: x.isNotNull()), extras))
    exploded = d.select("_pos", F.explode(found).alias("_i")).select("_pos", "_i.*")
    return exploded.groupBy("field", "issue").agg(
        F.count(F.lit(1)).alias("records"), F.min("_pos").alias("example_offset"))
