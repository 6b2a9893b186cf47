"""WARC archives: an exact round trip, revisits, and reads of selected records only."""

import gzip
import hashlib
import os

import pytest

from martlet.llm import warc

PAGES = [
    (1, "http://a.example/1", "é" * 600), (2, "http://a.example/2", "é" * 600), (5, "http://b.example/\r\nX: 1", "é" * 600),
    (3, "http://a.example/3", "short"), (4, None, "short"), (6, "http://c.example/", None), (7, "http://c.example/7", ""),
    (8, "http://c.example/8", "WARC/1.1\r\n\r\n\r\n" + "x" * 70_000), (None, "http://c.example/9", "é" * 600),
    (9, "http://d.example/", "y" * 2000), (9, "http://d.example/", "y" * 2000),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    pages = spark.createDataFrame([(*p, "unused") for p in PAGES], "page_id long, url string, html string, offset string")
    return folder, warc.write_archives(pages.repartition(2), folder)


def test_round_trip(archived):
    rows = warc.read_records(archived[1]).collect()
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        refers = 5 if html == "é" * 600 and page != 5 else None
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers,
                     None if refers else payload))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
            None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.page_id: r.url for r in rows}[5] == "http://b.example/%0D%0AX:%201"


def test_archives_are_plain_gzip_and_reads_touch_selected_records_only(archived):
    folder, index = archived
    whole = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".gz"))
    assert whole.count(b"WARC-Record-ID") == len(PAGES)
    chosen = index.where("page_id = 8").first()
    for other in index.where("page_id <> 8").collect():  # damage everything else
        with open(other.archive.removeprefix("file://"), "r+b") as f:
            f.seek(other.offset)
            f.write(bytes(other.length))
    assert bytes(warc.read_records(index.where("page_id = 8")).first().payload).endswith(b"x" * 100)
    assert chosen.url == "http://c.example/8"


def test_near_ranges_are_read_at_once(monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    reads = list(warc.coalesce([("a", 0, 30), ("a", 35, 30), ("a", 90, 5), ("a", 95, 200), ("b", 296, 4)]))
    assert [(r[0], r[1], r[2], len(r[3])) for r in reads] == [("a", 0, 65, 2), ("a", 90, 95, 1), ("a", 95, 295, 1),
                                                              ("b", 296, 300, 1)]


def test_empty_table(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_records(index).collect() == []
