"""Archives against the pages that went into them."""

import gzip
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.llm import warc
from tessera.llm.warc import archived_pages, capture_key, find_captures, parse_record, read_captures, write_archives
from tessera.sources.tables import read_table

LONG = "é" * 60


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")


def odd_pages():
    rows = [(i, f"http://h{i % 7}.example.com/{i % 50}", f"page {i} " * 30) for i in range(300)]
    rows += [(1000 + i, "https://hot.example.com/", LONG) for i in range(40)]
    rows += [(2000, None, None), (2001, "", ""), (2002, "no url\t\n", "x" * 99), (2003, "http://É.example/a b\n", "x" * 99),
             (2004, "http://a.b/", "line\r\n\r\nline\r\n\r\n" * 9), (2005, "http://a.b/", "line\r\n\r\nline\r\n\r\n" * 9),
             (None, "http://a.b/", LONG), (2006, "http://[odd", "long " * 600_000)]
    return rows


def test_every_page_comes_back_from_the_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 7)
    rows = odd_pages()
    pages = table(spark, rows)
    index = write_archives(pages.repartition(5))
    got = read_captures(find_captures(pages, index), index).collect()
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page), page)
    expected = Counter()
    for page, _, html in rows:
        body = (html or "").encode()
        refers = first.get(html) if first.get(html) != page else None
        expected[None if page is None else str(page), len(body), sha256(body).hexdigest(),
                 "revisit" if refers else "response", refers and str(refers), None if refers else body] += 1
    assert Counter((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
                   for r in got) == expected


def test_archives_are_gzip_files_of_records(spark):
    index = write_archives(table(spark, odd_pages()[:20]).coalesce(1))
    file, = Path(index.folder).glob("*.warc.gz")
    text = gzip.decompress(file.read_bytes())
    assert text.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 20 and text.endswith(b"\r\n\r\n")


def test_lookup_finds_one_url_in_all_its_spellings(spark):
    pages = table(spark, odd_pages())
    index = write_archives(pages)
    asked = spark.createDataFrame([("HTTP://H3.example.com:80/3#part",), ("http://h3.example.com/3",), ("http://none.example.com/",)], "url string")
    got = read_captures(find_captures(asked, index), index, payload=False)
    assert sorted(int(r.id) for r in got.collect()) == [r[0] for r in odd_pages() if r[1] == "http://h3.example.com/3"] != []
    key = spark.createDataFrame([("https://u:p@en.Example.com:443/a?b#c",), ("plain",), (None,)], "u string").select(capture_key(F.col("u")))
    assert [r[0] for r in key.collect()] == ["com,example,en)/a?b", ")plain", ")"]


def test_a_damaged_record_is_noticed():
    record = warc._record("1", "http://a.b/", b"payload", sha256(b"payload").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"payload\r\n", b"pAyload\r\n"))


def test_empty_table(spark):
    index = write_archives(table(spark, odd_pages()[:1]).limit(0))
    assert read_captures(find_captures(table(spark, odd_pages()[:2]), index), index).collect() == []


def test_all_pages_of_a_folder(spark, odd):
    assert archived_pages(spark, odd).count() == read_table(spark, odd, "pages").count()
