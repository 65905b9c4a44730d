"""Personal data: patterns, and terms that give protected entities away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Each of them is a protected entity, and so is at risk wherever a
term points to it: corpus co-occurrence measures how much of an entity's
information a term discloses.  With probabilities over documents, the
disclosure of entity e by term t is

    PMI(e, t) / -log p(e)  =  log(p(e, t) / (p(e) p(t))) / -log p(e)

which is 0 for independent terms and 1 for a term that identifies the entity.
Terms above one threshold are generalised and above a higher one removed.
Copies of one text would make every word of it look telling, so a term must
stand near the entity in several texts that are not copies of each other.
Copies are told by the wider text around the entity, without the words right
beside it: a name always written in one phrase with an address is still found.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedlog.llm.common import saved, small, table

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Words on either side of an entity that may disclose it.
CONTEXT_WORDS = 10
#: Words on either side of an entity that tell copies, but for the nearest ones,
#: which may form a phrase with it.
WIDER_WORDS, PHRASE_WORDS = 60, 3
#: Least number of different texts in which a term stands near an entity.
MIN_SUPPORT = 3
GENERALISE_AT, REMOVE_AT = 0.75, 0.9
#: Terms that one pass over the documents looks for; more take more passes.
TERMS_PER_PASS = 200_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so long runs of letters cost one look."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        for m in _IP.finditer(text, run.start(), run.end()):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                yield m.span()


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield m.span()


_FINDERS = tuple(zip(BASE_KINDS, (_emails, _ips, _cards, _phones)))


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind and position, in code points, end exclusive."""
    return [(kind, *span) for kind, find in _FINDERS for span in find(text)] if text else []


def _entity(kind: str, value: str) -> int:
    """A protected value, however it is spaced or capitalised, as a number."""
    value = value.lower() if kind == "email" else value if kind == "ip" else _NOT_DIGIT.sub("", value)
    return int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "big", signed=True)


#: Odd factors that put the hashes of word pairs in different orders.
_ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def text_marks(left: list[str], right: list[str]) -> list[int]:
    """MinHash values of the word pairs on both sides of an entity.

    Near-copies share most of them, other texts hardly any.
    """
    pairs = [f"{a} {b}" for side in (left, right) for a, b in zip(["", *side], [*side, ""])]
    hashes = np.array([zlib.crc32(p.encode("utf-8", "replace")) + 1 for p in pairs], np.uint64)
    mixed = hashes[:, None] * _ORDERS
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ORDERS[::-1]
    return (mixed.min(0) >> np.uint64(1)).astype(np.int64).tolist()


def _closest_terms(text: str, start: int, end: int, n: int) -> tuple[list[str], list[str]]:
    """The ``n`` terms before ``start`` and after ``end``, however long they are."""
    sides = []
    for before in (True, False):
        width = 10 * n
        while True:
            found = _TERM.findall((text[max(0, start - width):start] if before else text[end:end + width]).lower())
            # one more than needed, as the outermost may be cut
            if len(found) > n or width >= (start if before else len(text) - end):
                break
            width *= 2
        sides.append(found[-n:] if before else found[:n])
    return sides[0], sides[1]


def nearby_terms(text: str | None) -> Iterator[tuple[int, str | None, list[int] | None]]:
    """``(entity, term, marks)`` once per text for each term near an entity.

    The marks are those of the wider text.  One row per entity has no term.
    """
    seen = set()
    for kind, start, end in base_spans(text):
        entity = _entity(kind, text[start:end])
        if (entity, None) not in seen:
            seen.add((entity, None))
            yield entity, None, None
        left, right = _closest_terms(text, start, end, WIDER_WORDS)
        new = dict.fromkeys(w for w in left[-CONTEXT_WORDS:] + right[:CONTEXT_WORDS] if (entity, w) not in seen)
        marks = text_marks(left[:-PHRASE_WORDS], right[PHRASE_WORDS:]) if new else None
        for word in new:
            seen.add((entity, word))
            yield entity, word, marks


def different_texts(seen: DataFrame) -> DataFrame:
    """``entity, term, texts``: in how many texts they meet, copies counted once.

    ``seen`` has ``entity, term, marks``.  A text counts if it comes first, by
    hash, among those that share a mark with it, and does so for every mark.
    """
    marked = seen.select("entity", "term", F.xxhash64("marks").alias("text"), F.posexplode("marks").alias("place", "mark"))
    first = marked.groupBy("entity", "term", "place", "mark").agg(F.min("text").alias("text"))
    return (first.groupBy("entity", "term", "text").count().where(F.col("count") == len(_ORDERS))
            .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("texts")))


def _blocks_of_terms(terms: DataFrame) -> Iterator[dict[str, str]]:
    """A stored table of ``term, action`` as dictionaries of bounded size."""
    blocks = math.ceil(terms.count() / TERMS_PER_PASS)
    for k in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k)
        yield dict(map(tuple, part.select("term", "action").collect()))


def disclosing_terms(spark: SparkSession, docs: DataFrame, generalise_at: float = GENERALISE_AT,
                     remove_at: float = REMOVE_AT, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``term, action, disclosure``: what gives some entity of ``docs`` away.

    Co-occurrences and document frequencies are counted over all documents.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [row for text in rows.column(0).to_pylist() for row in nearby_terms(text)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                   pa.array(columns[2], pa.list_(pa.int64()))], ["entity", "term", "marks"])

    seen = saved(spark, docs.select("text").mapInArrow(near, "entity long, term string, marks array<long>")
                 .groupBy("entity", "term", "marks").agg(F.count(F.lit(1)).alias("times")), "near-entities")
    entities = seen.where("term is null").select("entity", F.col("times").alias("entity_docs"))
    often = saved(spark, seen.where("term is not null").groupBy("entity", "term")
                  .agg(F.sum("times").alias("both"), F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") >= min_support).drop("rows"), "frequent-pairs")
    pairs = different_texts(seen.join(small(often), ["entity", "term"], "left_semi")).where(F.col("texts") >= min_support)
    pairs = saved(spark, often.join(pairs, ["entity", "term"]).join(entities, "entity"), "entity-terms")
    wanted = saved(spark, pairs.select("term", F.lit("").alias("action")).distinct(), "candidate-terms")

    counted = None
    for terms in _blocks_of_terms(wanted):
        def held(batches: Iterator[pa.RecordBatch], terms=frozenset(terms)) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                found = [t for text in rows.column(0).to_pylist() if text
                         for t in terms.intersection(_TERM.findall(text.lower()))]
                yield pa.record_batch([pa.array(found, pa.string())], ["term"])

        part = docs.select("text").mapInArrow(held, "term string").groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
        counted = part if counted is None else counted.unionAll(part)
    if counted is None:
        return wanted.withColumn("disclosure", F.lit(0.0))
    n = F.log(F.lit(float(max(2, docs.count()))))
    both = F.log(F.least("both", "term_docs"))
    known = n - F.log("entity_docs")
    ratio = F.when(known > 0, (n + both - F.log("entity_docs") - F.log("term_docs")) / known).otherwise(0.0)
    found = (pairs.join(counted, "term").groupBy("term").agg(F.max(ratio).alias("disclosure"))
             .where(F.col("disclosure") >= generalise_at))
    action = F.when(F.col("disclosure") >= remove_at, "removed").otherwise("generalised")
    return saved(spark, found.select("term", action.alias("action"), "disclosure"), "disclosing-terms")


def private_spans(text: Column, terms: DataFrame) -> Column:
    """All spans of ``text``: the base kinds, then disclosing terms by position."""

    def finder(actions: dict[str, str], base: bool) -> Column:
        @F.arrow_udf(SPANS)
        def find(texts: pa.Array) -> pa.Array:
            out = []
            for t in texts.to_pylist():
                spans = base_spans(t) if base else []
                if actions and t:
                    words = ((m, actions.get(m[0].lower())) for m in _TERM.finditer(t))
                    spans += sorted((action, *m.span()) for m, action in words if action)
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
        return find(text)

    actions = list(_blocks_of_terms(terms))
    if len(actions) < 2:
        return finder(actions[0] if actions else {}, True)
    return F.concat(finder({}, True), F.array_sort(F.concat(*[finder(a, False) for a in actions])))


def sanitise(text: str, spans: list[dict]) -> str:
    """``text`` with entities and generalised terms named by kind and removed terms gone.

    Where spans overlap, the text they cover is replaced once.
    """
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out.append(text[done:span["start"]])
            if span["kind"] != "removed":
                out.append("[TERM]" if span["kind"] == "generalised" else f"[{span['kind'].upper()}]")
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def sanitise_documents(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all rows and columns stay.

    Null and empty texts stay as they are.
    """
    terms = disclosing_terms(spark, docs.select(F.col(text).alias("text")))

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([sanitise(t, s) if t and s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())],
                        pa.string())

    return docs.withColumn(text, clean(F.col(text), private_spans(F.col(text), terms)))


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus.

    One row per row of ``documents``: ``doc_id``, a count per base kind, the
    SHA-256 of the base spans written as ``kind:start:end`` and joined by
    commas, and ``spans``, all spans written alike.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", private_spans(F.col("text"), disclosing_terms(spark, docs)).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in BASE_KINDS]
    counts = [(F.size("found") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(BASE_KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
