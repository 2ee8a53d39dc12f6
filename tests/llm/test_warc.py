import hashlib
import random
import struct
import uuid

import pyarrow.fs
import zstandard
from pyspark.sql import functions as F

from martforge.llm import warc
from martforge.llm.shared import shared_folder

SCHEMA = "page_id bigint, url string, html string, digest string, first_id bigint"


def made_pages(spark):
    draw = random.Random(6)
    unique = ["".join(draw.choice("abcdé \r\n<>") for _ in range(n)) for n in (99, 100, 3000, 2_500_000)]
    html = [None, "", "short", "short", *unique, unique[2], unique[1], "é" * 50, "é" * 50, "WARC/1.1\r\n\r\n" * 20]
    urls = ["http://a.example/", None, "http://b.example/\r\nX: 1"] + ["u"] * (len(html) - 3)
    return html, spark.createDataFrame([(i, u, h, "x", 1) for i, (u, h) in enumerate(zip(urls, html))], SCHEMA).repartition(3)


def test_pages_come_back(spark):
    html, pages = made_pages(spark)
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    found = {r.page_id: r for r in warc.archived_payloads(records).collect()}
    data = [(h or "").encode() for h in html]
    assert len(found) == len(html)
    for i, payload in enumerate(data):
        first = data.index(payload) if len(payload) >= 100 else i
        assert found[i][1:] == (len(payload), hashlib.sha256(payload).hexdigest(),
                                "response" if first == i else "revisit", None if first == i else first)
    stored = {r.page_id: bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
    assert all(data[i] == payload for i, payload in stored.items())


def test_bundles_are_seekable_and_plain_zstandard(spark):
    html, pages = made_pages(spark)
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    place = warc.write_archives(pages, folder).where("page_id = 6").first()
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    data = files.open_input_file(f"{path}/{place.bundle}").read()
    frames, _, magic = struct.unpack("<IBI", data[-9:])
    assert magic == 0x8F92EAB1 and frames > place.frame
    plain = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert html[6].encode() in plain
    record = warc.read_frames(folder, place.bundle)(place.frame)[place.record_offset:place.record_offset + place.record_bytes]
    assert warc.parse_record(record)[3] == html[6].encode()


def test_no_pages_and_pages_without_id(spark):
    _, pages = made_pages(spark)
    for rows, count in ((pages.limit(0), 0), (pages.selectExpr("cast(null AS bigint) AS page_id", "url", "html"), pages.count())):
        folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
        assert warc.read_archives(warc.write_archives(rows, folder), folder).count() == count


def test_large_archives_are_read_by_several_tasks(spark):
    pages = spark.range(12).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 1000000) AS html")
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    assert records.select(F.spark_partition_id()).distinct().count() > 1 and records.count() == 12
