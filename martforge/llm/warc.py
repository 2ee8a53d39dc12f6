"""Web pages as seekable WARC archives.

Records are gathered into frames, and each frame is compressed on its own with
Zstandard. A bundle is a file of frames that ends with a seek table, so any
frame can be read without the ones before it, and standard tools can still
decompress the whole file. An index maps each record to its bundle, its frame
and its offset in the frame. Pages with equal content are stored once; the
others are short revisit records that point to it.
"""

from __future__ import annotations

import functools
import struct
import uuid

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import durable

#: Uncompressed bytes after which a frame is closed, and compressed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Payloads below this size are always stored.
SMALLEST_REVISIT = 100

#: Zstandard's seekable format: a skippable frame that holds the table, and the footer's own number.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER_BYTES = 9

RECORD_ID = "<urn:x-page:%s>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_FIELDS = "bundle string, frame int, record_offset bigint, record_bytes bigint"


def _header_text(value: str) -> str:
    """A value that fits one header line."""
    return "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in value)


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A response holds an HTTP message with the payload; a revisit holds its headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {RECORD_ID % _header_text(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_header_text(url) if url else 'about:blank'}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {RECORD_ID % _header_text(refers_to)}"]
    block = http if refers_to is not None else http + payload
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[str, str | None, str, bytes | None]:
    """Record type, id of the page it refers to, stated digest, and the payload, null for a revisit."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    refers_to = fields.get("WARC-Refers-To")
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if refers_to is None else None
    start = len(RECORD_ID.partition("%s")[0])
    return fields["WARC-Type"], refers_to and refers_to[start:-1], fields["WARC-Payload-Digest"].partition(":")[2], payload


class BundleWriter:
    """A bundle being written: one open frame in memory, and the sizes of the closed ones."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.stream = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.records: list[bytes] = []
        self.open_bytes = self.written = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Take a record and say where it will be."""
        place = (self.name, len(self.frames), self.open_bytes, len(record))
        self.records.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self.close_frame()
        return place

    def close_frame(self) -> None:
        if self.records:
            frame = zstandard.compress(b"".join(self.records))
            self.stream.write(frame)
            self.written += len(frame)
            self.frames.append((len(frame), self.open_bytes))
            self.records, self.open_bytes = [], 0

    def close(self) -> None:
        self.close_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + FOOTER_BYTES) + entries
                          + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC))
        self.stream.close()


def read_frames(folder: str, bundle: str):
    """Function that returns a frame of a bundle by its number, found through the bundle's seek table."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    file = files.open_input_file(f"{path}/{bundle}")
    file.seek(file.size() - FOOTER_BYTES)
    count, _, magic = struct.unpack("<IBI", file.read(FOOTER_BYTES))
    if magic != SEEKABLE_MAGIC:
        raise ValueError(f"{bundle} has no seek table")
    file.seek(file.size() - FOOTER_BYTES - 8 * count)
    sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
    starts = [0]
    for compressed, _ in sizes:
        starts.append(starts[-1] + compressed)

    def frame(number: int) -> bytes:
        file.seek(starts[number])
        return zstandard.decompress(file.read(sizes[number][0]), max_output_size=sizes[number][1])

    return frame


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles in ``folder`` and return the index.

    The index is kept as Parquet in ``folder``/index and has ``page_id``,
    ``bundle``, ``frame``, ``record_offset`` and ``record_bytes``. Only bundles
    it names count: a task that fails and runs again leaves a file behind that
    nothing refers to. A null page is stored as an empty one, a null url as
    ``about:blank``. Of pages with equal content of at least 100 bytes the one
    with the smallest id is stored; rows that repeat it, and rows without an
    id, are stored too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    known = durable(page.where(F.length("payload") >= SMALLEST_REVISIT).select("page_id", "digest"))
    first = known.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(first, "digest").where("page_id <> first_id").select(
        F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "first_id").distinct()
    records = page.join(revisits, (F.col("page_id") == F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")

    def write(batches):
        bundle = None
        for batch in batches:
            places = []
            for page_id, url, content, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                if bundle is None:
                    bundle = BundleWriter(folder)
                places.append(bundle.add(record_bytes(
                    "" if page_id is None else str(page_id), url, content, digest,
                    None if refers_to is None else str(refers_to), date)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            names, *numbers = zip(*places) if places else ((), (), (), ())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(numbers[0], pa.int32()),
                                   pa.array(numbers[1], pa.int64()), pa.array(numbers[2], pa.int64())],
                                  ["page_id", "bundle", "frame", "record_offset", "record_bytes"])
        if bundle is not None:
            bundle.close()

    id_type = pages.schema["page_id"].dataType.simpleString()
    records.select("page_id", "url", "payload", "digest", "first_id").mapInArrow(
        write, f"page_id {id_type}, {INDEX_FIELDS}").write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Records that ``index`` names, read from the bundles in ``folder``, each frame once.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_digest`` as
    stated in the record, and ``payload``, null for revisits. Filter the index
    to read single records.
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    # The index is small whatever the archives hold, so the number of tasks is set by the records it names.
    size = index.agg(F.sum("record_bytes")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, size // FRAME_BYTES), size // BUNDLE_BYTES)
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.collect_list(F.struct("page_id", "record_offset", "record_bytes")).alias("records"))

    def read(batches):
        opened = functools.lru_cache(maxsize=8)(functools.partial(read_frames, folder))
        for batch in batches:
            page_id = batch.schema.field("records").type.value_type.field("page_id").type
            for row in batch.to_pylist():
                frame = opened(row["bundle"])(row["frame"])
                found = [(r["page_id"], *parse_record(frame[r["record_offset"]:r["record_offset"] + r["record_bytes"]]))
                         for r in row["records"]]
                ids, kinds, targets, digests, payloads = zip(*found)
                yield pa.record_batch([pa.array(ids, page_id), pa.array(kinds, pa.string()),
                                       pa.array(targets, pa.string()).cast(page_id), pa.array(digests, pa.string()),
                                       pa.array(payloads, pa.binary())],
                                      ["page_id", "record_type", "refers_to", "payload_digest", "payload"])

    return frames.mapInArrow(read, f"page_id {id_type}, record_type string, refers_to {id_type}, payload_digest string, payload binary")


def archived_payloads(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload, a revisit's taken from the record it refers to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    stored = durable(records.select("page_id", "record_type", "refers_to", F.length("payload").cast("bigint").alias("payload_bytes"),
                                    F.sha2("payload", 256).alias("payload_digest")))
    targets = stored.where("record_type = 'response'").groupBy(F.col("page_id").alias("target")).agg(
        F.max(F.struct("payload_bytes", "payload_digest")).alias("content"))
    revisits = stored.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        targets, F.col("refers_to") == F.col("target"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.where("record_type = 'response'").select(*columns).unionByName(
        revisits.select("page_id", "content.*", "record_type", "refers_to").select(*columns))
