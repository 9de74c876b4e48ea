"""Web archives give back what was written, whatever the pages hold and however the files are split."""

from __future__ import annotations

import base64
import hashlib

import pytest

from playlens.llm.archives import read_archives, write_archives
from playlens.llm.queries import archived_pages

# Made-up record text, as a page about web archives might hold it.
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
PAGES = [None, "", "WARC/1.", RECORD, RECORD * 3 + "x", "a" + RECORD, "WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 50,
         "é\r\n\r\nWARC/1.0\r\n\r\n" * 500, "x" * 100_000, "WARC/1." * 1000, "\r\n\r\n", *["same"] * 30,
         "WARC/1.0\r\nContent-Length: -7\r\n\r\n", "WARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\n"]


def written(spark, workdir, pages, **options):
    rows = [(i, "http://a.example/\r\nContent-Length: 7" if i % 3 else None, page, "x") for i, page in enumerate(pages)]
    write_archives(spark.createDataFrame(rows, "page_id int, url string, html string, content string").coalesce(2),
                   f"{workdir}/archives", **options)
    return f"{workdir}/archives"


@pytest.fixture(params=["128m", "3000"])
def split_size(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_records_hold_the_payload_of_one_copy(spark, workdir, split_size):
    got = {row["record_id"]: row for row in read_archives(spark, written(spark, workdir, PAGES)).collect()}
    assert len(got) == len(PAGES)
    last = {page or "": i for i, page in enumerate(PAGES)}
    for i, page in enumerate(PAGES):
        row, original = got[f"<urn:page:{i}>"], last[page or ""]
        assert row["payload"].decode() == ((page or "") if i == original else "")
        assert row["refers_to"] == (None if i == original else f"<urn:page:{original}>")
        assert row["stated_bytes"] == len((page or "").encode())
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1((page or "").encode()).digest()).decode()
        assert row["target_uri"] == ("http://a.example/%0D%0AContent-Length: 7" if i % 3 else None)


def test_short_copies_keep_their_payload(spark, workdir):
    got = read_archives(spark, written(spark, workdir, ["ab", "ab", "abc", "abc"], least_bytes=3))
    assert sorted(row["record_type"] for row in got.collect()) == ["response"] * 3 + ["revisit"]


def test_foreign_cut_off_and_empty_archives(spark, workdir):
    plain = "WARC/1.1\r\ncontent-length:3\r\nWARC-Type: metadata\r\n\r\n\xff\xfea\r\n\r\n".encode("latin-1")
    files = {"whole": plain * 2, "cut": plain + plain[:-6], "other": b"no archive WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n", "empty": b""}
    for name, data in files.items():
        with open(f"{workdir}/{name}.warc", "wb") as file:
            file.write(data)
    got = [(row["archive"].rsplit("/", 1)[1], row["record_type"], bytes(row["payload"]))
           for row in read_archives(spark, workdir).collect()]
    assert sorted(got) == [("cut.warc", "metadata", b"\xff\xfea")] + [("whole.warc", "metadata", b"\xff\xfea")] * 2


def test_no_pages(spark, workdir):
    assert read_archives(spark, written(spark, workdir, [])).count() == 0


def test_archived_pages(spark, data_root):
    tables = f"{data_root}/odd"
    pages = {row["page_id"]: (row["html"] or "").encode() for row in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    last = {pages[i]: i for i in sorted(pages)}
    want = {(i, len(page), base64.b32encode(hashlib.sha1(page).digest()).decode(),
             *(("response", None) if last[page] == i else ("revisit", last[page]))) for i, page in pages.items()}
    assert {tuple(row) for row in archived_pages(spark, tables).collect()} == want
