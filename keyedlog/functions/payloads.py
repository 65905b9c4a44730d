"""Checks and decoders for JSON payloads of the transaction topic.

A transaction value is UTF-8 JSON text of an object
``{"name": STRING, "amount": INTEGER, "time": ISO-8601 instant}``.
Decoding is strict about what the balance job needs and lenient about the
rest:

- the value must be valid UTF-8 and parse as a JSON *object*
  (otherwise ``malformed``; the empty value is malformed too);
- ``amount`` must be present and a JSON integer: not null, not a string,
  not ``12.0`` (otherwise ``bad_amount``);
- ``time`` may be absent or null; if present it must be a string holding an
  ISO-8601 instant (otherwise ``bad_time``);
- unknown fields are ignored and ``name`` is optional.

The value is parsed once into a ``VARIANT`` (``try_parse_json``), whose
per-field type is visible through ``schema_of_variant``; that is what tells a
JSON integer from a decimal or a quoted number.  Everything stays inside
Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 instant as text: date, 'T', time with seconds, optional fraction
#: of 1 to 9 digits, and 'Z' or a numeric UTC offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

MALFORMED = "malformed"
BAD_AMOUNT = "bad_amount"
BAD_TIME = "bad_time"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_marked(value: str | Column) -> Column:
    """The first of two steps from a binary or text payload to a VARIANT.

    The text is parsed as the first element of an array whose second one is
    a hash of the text.  Anything after an object, which the parser would
    ignore, makes the array invalid or moves the hash.  :func:`marked_object`
    takes the object out; it reads the parsed array twice, so keep that in a
    column of its own, or Spark parses each payload twice.
    """
    v = _col(value)
    return F.try_parse_json(F.concat(F.lit("["), v.cast("string"), F.lit(","), F.xxhash64(v).cast("string"), F.lit("]")))


def marked_object(value: str | Column, marked: str | Column) -> Column:
    """The VARIANT in the result of :func:`parse_marked`, or null when the
    payload is not valid UTF-8 JSON text of an object."""
    v, marked = _col(value), _col(marked)
    is_obj = F.is_valid_utf8(v) & v.cast("string").rlike(r"^[ \t\r\n]*\{")
    whole = F.try_variant_get(marked, "$[1]", "long") == F.xxhash64(v)
    return F.when(is_obj & whole, F.variant_get(marked, "$[0]", "variant"))


def variant_type(j: Column, path: str) -> Column:
    """Type name of a field: 'BIGINT', 'STRING', 'VOID' (JSON null),
    'DECIMAL(p,s)', ... or null when the field is absent."""
    return F.schema_of_variant(F.variant_get(j, path, "variant"))


def instant_text_to_timestamp(s: Column) -> Column:
    """ISO-8601 instant text to a timestamp, null when it is not one."""
    return F.when(s.rlike(ISO_INSTANT_PATTERN), s.try_cast("timestamp"))


def transaction_fields(j: Column) -> dict[str, Column]:
    """Typed fields and the quarantine reason from a parsed payload.

    ``j`` is the result of :func:`marked_object` (null = malformed).
    Returns columns ``reason`` (null when valid), ``name``, ``amount``
    (BIGINT), ``time`` (TIMESTAMP) and ``time_ok`` (whether the time is valid).
    """
    amount_type = variant_type(j, "$.amount")
    time_type = variant_type(j, "$.time")
    name_type = variant_type(j, "$.name")
    time_text = F.variant_get(j, "$.time", "string")
    time_ts = instant_text_to_timestamp(time_text)
    amount_ok = F.coalesce(amount_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))
    time_present = time_type.isNotNull() & (time_type != F.lit("VOID"))
    time_ok = ~time_present | ((time_type == F.lit("STRING")) & time_ts.isNotNull())
    reason = (F.when(j.isNull(), F.lit(MALFORMED))
              .when(~amount_ok, F.lit(BAD_AMOUNT))
              .when(~time_ok, F.lit(BAD_TIME)))
    return {
        "reason": reason,
        "time_ok": F.coalesce(time_ok, F.lit(False)),
        "name": F.when(name_type == F.lit("STRING"), F.variant_get(j, "$.name", "string")),
        "amount": F.when(amount_ok, F.try_variant_get(j, "$.amount", "long")),
        "time": F.when(time_present & (time_type == F.lit("STRING")), time_ts),
    }
