"""Write pages as WARC archives compressed with a dictionary of their own, and read them back.

Each file starts with a skippable frame that holds a Zstandard dictionary built
from the file's first records; every record is then a frame of its own, so a
reader can start at any record once it has the dictionary.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.session import shared_dir, table_path

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame; it stands between records, where the text writer wants a separator.
SEPARATOR = "P*M\x18\0\0\0\0"
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
CAPTURED = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add payload (the html, null as empty), payload_digest and refers_to to pages.

    Of equal payloads of at least `least_bytes` bytes the one with the smallest
    page_id stays a response; the others refer to it.  Rows that share that
    page_id are all responses.
    """
    pages = (pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
             .withColumn("payload_digest", F.sha2("payload", 256)))
    repeated = (pages.filter(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
                .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
                .filter("refers_to != _last").drop("_last"))
    return (pages.join(repeated, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") > F.col("refers_to"), F.col("refers_to"))))


def record(page: dict, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit with its headers only."""
    revisit = page["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(page['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + page["payload"]
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if page["url"]:
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in page["url"])
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame, then one compressed frame per record.

    Too few or too short records give no dictionary; the file then has none.
    """
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:
        words = None
    if words:
        yield struct.pack("<II", DICTIONARY_MAGIC, len(words.as_bytes())) + words.as_bytes()
    compressor = zstandard.ZstdCompressor(level=6, dict_data=words)
    for part in (first, records):
        for r in part:
            yield compressor.compress(r)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages of (page_id, url, payload, payload_digest, refers_to), a file per partition.

    `date` is the capture time of all records.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(page, date) for batch in batches for at in range(0, len(batch), 100)
                for page in batch.slice(at, 100).to_pylist())
        for frame in archive_frames(rows):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    (pages.select("page_id", "url", "payload", "payload_digest", "refers_to").mapInArrow(frames, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of one archive file."""
    words = None
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_MAGIC:
            words, content = zstandard.ZstdCompressionDict(content[8:8 + size]), memoryview(content)[8 + size:]
    decompressor = zstandard.ZstdDecompressor(dict_data=words)
    stream = io.BufferedReader(decompressor.stream_reader(content, read_across_frames=True), 1 << 18)
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def captured(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of CAPTURED; a response's size and digest come from its payload."""
    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        return page("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None
    size = int(http.rpartition(b"Content-Length: ")[2])
    return (page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit",
            page("WARC-Refers-To"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder: page_id, payload_bytes, payload_digest,
    record_type and refers_to."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [captured(*r) for r in parse_archive(content.as_py())]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     [c.split()[0] for c in CAPTURED.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, CAPTURED)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all `pages` and list the records read back from the archives.

    Null html is an empty payload, a null url leaves out the target field, and
    other columns are not archived; no pages give no records.
    """
    path = shared_dir(spark, "warc")
    write_archives(with_revisits(spark.read.parquet(table_path(data_dir, "pages"))), path)
    return read_archives(spark, path)
