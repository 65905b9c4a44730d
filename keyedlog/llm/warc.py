"""Web archives: writing, normalising and reading WARC files.

A crawl often leaves archives that were compressed as one gzip stream, so no
record can be read without inflating everything before it.  The normaliser
inflates such a file once, from front to back, writes every record as a gzip
member of its own, and puts an index of offsets beside it; from then on any
record is one seek away.

Files are written through Arrow's file systems, straight from the tasks to
shared storage.  Each task attempt writes files of its own, and only those
of the attempt that succeeded are named in the resulting table, so a lost
executor leaves at worst an unused file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedlog.llm.common import saved, table
from keyedlog.session import scratch_path

_PIECE = 1 << 20
INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared root, as a URI that names its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().toString()


def _open(uri: str, mode: str):
    system, path = fs.FileSystem.from_uri(uri)
    if mode == "w":
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)


def _header_value(text: str) -> str:
    """``text`` on one line: line ends inside a value would end the header."""
    return " ".join(text.split())


def record(page_id: int | None, url: str | None, payload: bytes) -> bytes:
    """One response record; the page id travels in a header field of its own."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", "WARC-Type: response", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
            "Content-Type: text/html", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_header_value(url)}")
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    return fields, rest[:int(fields["content-length"])]


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it has one member or many."""
    member = zlib.decompressobj(31)
    while piece := source.read(_PIECE):
        while piece:
            yield member.decompress(piece, _PIECE)
            while member.unconsumed_tail:
                yield member.decompress(member.unconsumed_tail, _PIECE)
            piece = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
    yield member.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of bytes; holds one record at a time."""
    data = bytearray()
    need = None
    for piece in pieces:
        data += piece
        while True:
            if need is None:
                end = data.find(b"\r\n\r\n")
                if end < 0:
                    break
                head = bytes(data[:end]).lower()
                need = end + 8 + int(head.rpartition(b"\r\ncontent-length:")[2].split(b"\r\n")[0])
            if len(data) < need:
                break
            yield bytes(data[:need])
            del data[:need]
            need = None
    if data:
        raise ValueError("the archive ends inside a record")


def write_archives(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write one archive per task, each a single gzip stream; returns ``archive``.

    ``pages`` needs ``page_id, url, html``; a null page is an empty payload.
    """
    folder = shared_folder(spark, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for rows in batches:
            for page_id, url, html in zip(rows["page_id"], rows["url"], rows["html"]):
                if out is None:
                    archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out, packer = _open(archive, "w"), zlib.compressobj(3, zlib.DEFLATED, 31)
                page = None if pd.isna(page_id) else int(page_id)
                out.write(packer.compress(record(page, url, (html or "").encode())))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pd.DataFrame({"archive": [archive]})

    # ids as text: pandas would turn a column with nulls into floating point
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
    return saved(spark, rows.mapInPandas(write, "archive string"), "archive-list")


def _one_per_task(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()))


def normalise_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Rewrite every record as its own gzip member; returns the files written.

    ``archives`` has an ``archive`` column of file URIs, compressed in any
    way; the originals stay.  Each new file ``x.warc.gz`` has an index
    ``x.warc.gz.idx`` beside it, with one JSON line per record.
    """
    folder = shared_folder(spark, "normalised")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for source in rows["archive"]:
                archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with _open(source, "r") as data, _open(archive, "w") as out, _open(archive + ".idx", "w") as index:
                    offset = 0
                    for whole in split_records(inflated(data)):
                        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                        member = packer.compress(whole) + packer.flush()
                        out.write(member)
                        fields, _ = parse_record(whole)
                        index.write(json.dumps({
                            "offset": offset, "length": len(member), "url": fields.get("warc-target-uri"),
                            "page_id": int(fields["x-page-id"]) if "x-page-id" in fields else None}).encode() + b"\n")
                        offset += len(member)
                yield pd.DataFrame({"archive": [archive]})

    return saved(spark, _one_per_task(archives).mapInPandas(rewrite, "archive string"), "normalised-list")


def read_index(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The sidecar indexes of normalised archives: ``archive, offset, length, page_id, url``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for archive in rows["archive"]:
                with _open(archive + ".idx", "r") as data:
                    lines = [json.loads(line) for line in data.read().splitlines()]
                found = pd.DataFrame(lines, columns=["offset", "length", "page_id", "url"], dtype=object)
                found.insert(0, "archive", archive)
                yield found

    return _one_per_task(archives).mapInPandas(read, INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records an index names, each by one seek.

    Adds ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32), computed
    from the payload that was read, to the columns of the index.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sizes, digests = [], []
            archive, data = None, None
            for name, offset, length in zip(rows["archive"], rows["offset"], rows["length"]):
                if name != archive:
                    if data is not None:
                        data.close()
                    archive, data = name, _open(name, "r")
                data.seek(offset)
                _, payload = parse_record(zlib.decompress(data.read(length), 31))
                sizes.append(len(payload))
                digests.append(base64.b32encode(hashlib.sha1(payload).digest()).decode())
            if data is not None:
                data.close()
            yield rows.assign(payload_bytes=sizes, payload_digest=digests)

    # ids as text: pandas would turn a column with nulls into floating point
    schema = INDEX_SCHEMA.replace("page_id long", "page_id string") + ", payload_bytes long, payload_digest string"
    return (index.withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(read, schema)
            .withColumn("page_id", F.col("page_id").cast("long")))


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``refers_to``.

    Of the records with equal payloads of at least ``min_bytes`` bytes, the
    one with the smallest page id (null ids last, then the first in the
    archives) is the response and the others revisit it.  The rows of one
    very common page are counted per task before they meet.
    """
    here = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "archive", "offset")
    firsts = (records.where(F.col("payload_bytes") >= min_bytes)
              .groupBy(F.col("payload_digest").alias("__digest"))
              .agg(F.min(here).alias("__first"), F.count(F.lit(1)).alias("__times")).where("__times > 1"))
    revisit = F.coalesce((F.col("payload_bytes") >= min_bytes) & (F.col("__first") != here), F.lit(False))
    return (records.join(firsts, F.col("payload_digest") == F.col("__digest"), "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("__first.page_id")))
            .drop("__digest", "__first", "__times"))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives and read them back.

    One row per row of ``pages``: ``page_id, payload_bytes, payload_digest,
    record_type`` (response or revisit), ``refers_to`` (the page id of the
    response that a revisit repeats) and where the record lies.
    """
    pages = table(spark, folder, "pages")
    archives = normalise_archives(spark, write_archives(spark, pages))
    records = saved(spark, read_records(read_index(spark, archives)), "archive-records")
    return mark_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                         "refers_to", "archive", "offset", "length")
