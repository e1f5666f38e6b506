"""Web archives (WARC) written and read in parallel, with an index that finds captures by URL.

Every page is one record, compressed on its own, so that it can be read from its offset in the file.
Of pages with the same payload only the first is stored in full; the others revisit it.

The index has two levels.  Captures are sorted by a key that begins with the reversed host, which
keeps the pages of a site together.  They are packed into compressed blocks of ``BLOCK`` lines, and a
sparse directory holds the first key of each block.  A lookup searches the directory, reads the
blocks that may hold its key, and from them the places of the records.  The index is split by key
into parts, each with a directory of its own, so even one very frequent URL is looked up in parallel.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import slices
from tessera.llm.token_files import mounted
from tessera.runtime import workspace_path
from tessera.sources.tables import read_table

#: Captures in one block of the index.
BLOCK = 3000
#: Payloads of fewer bytes are always stored.
REVISIT_BYTES = 100

_SALTS = 32
_READ_BYTES = 64_000_000
_RECORD = "urn:x-record:"
_GZIP = 31


@dataclass(frozen=True)
class ArchiveIndex:
    """Where archives and their index lie; ``parts`` has the first key and the file of each part, in order."""

    folder: str
    parts: tuple[tuple[bytes, str], ...]


def capture_key(url: Column) -> Column:
    """What a URL is sorted and found by: its reversed host, a bracket, its path and query.

    ``https://en.example.com:443/a?b#c`` gives ``com,example,en)/a?b``.  White space and control
    characters are left out.  A text without a host keeps its own form after the bracket, and NULL
    is an empty text.
    """
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7f]", "")
    site = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?"
    host = F.lower(F.regexp_extract(clean, site, 1))
    rest = F.regexp_extract(F.regexp_replace(clean, site, ""), "^[^#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _name(record: str | None) -> str:
    """A record's URI from its id."""
    return f"<{_RECORD[:-1]}>" if record is None else f"<{_RECORD}{quote(record, safe='')}>"


def _id(name: str | None) -> str | None:
    return None if name is None or not name.startswith(f"<{_RECORD}") else unquote(name[1 + len(_RECORD):-1])


def _record(record: str | None, url: str | None, payload: bytes, digest: str, first: str | None, written: str) -> bytes:
    """One record: headers, the server's answer, and its payload unless it revisits another record."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", _name(record)),
              ("WARC-Target-URI", quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")), ("WARC-Date", written),
              ("WARC-Payload-Digest", f"sha256:{digest}")]
    if first is None:
        answer += payload
    else:
        fields += [("WARC-Refers-To", _name(first)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(answer)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + answer + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The fields of an uncompressed record; the payload of a revisit is None.

    Raises ValueError if the payload does not match the digest it was stored with.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    answer, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    return {"id": _id(fields["warc-record-id"]), "record_type": fields["warc-type"], "url": fields["warc-target-uri"],
            "payload_digest": digest, "refers_to": _id(fields.get("warc-refers-to")),
            "payload_bytes": int(_headers(answer)["content-length"]) if revisit else len(payload),
            "payload": None if revisit else payload}


def _write_records(batches: Iterable[pa.RecordBatch], folder: str, written: str) -> Iterator[pa.RecordBatch]:
    """Write this task's records to a file of its own and say where each lies.

    The file is named at random: if a task runs twice, each run has its own file, and the index
    knows only one of them.
    """
    name, place, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
    try:
        for rows, data, offsets in slices(batches, "body"):
            out = out or open(f"{folder}/{name}", "wb")
            body, sizes = data.tobytes(), []
            columns = (rows.column(c).to_pylist() for c in ("id", "url", "digest", "first"))
            for a, b, (record, url, digest, first) in zip(offsets, offsets[1:], zip(*columns)):
                packer = zlib.compressobj(5, zlib.DEFLATED, _GZIP)
                sizes.append(out.write(packer.compress(_record(record, url, body[a:b], digest, first, written)) + packer.flush()))
            ends = place + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array([name] * len(sizes)), pa.array(ends - sizes), pa.array(sizes, pa.int64())],
                ["key", "file", "offset", "length"])
            place = int(ends[-1])
    finally:
        if out:
            out.close()


def _write_index(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Pack this task's sorted captures into blocks and write their directory."""
    name, place, lines, directory = uuid.uuid4().hex, 0, [], []
    with open(f"{folder}/{name}.blocks", "wb") as out:
        def close_block() -> None:
            nonlocal place
            size = out.write(zlib.compress(b"\n".join(lines)))
            directory.append(b"%s\t%d\t%d" % (lines[0].split(b"\t")[0], place, size))
            place += size
            lines.clear()

        for batch in batches:
            for key, *where in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "offset", "length"))):
                lines.append("\t".join(map(str, (key, *where))).encode())
                if len(lines) == BLOCK:
                    close_block()
        if lines:
            close_block()
    with open(f"{folder}/{name}.directory", "wb") as out:
        out.write(b"\n".join(directory))
    if directory:
        yield pa.RecordBatch.from_arrays([pa.array([directory[0].split(b"\t")[0]]), pa.array([name])], ["first", "name"])


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   written: dt.datetime | None = None) -> ArchiveIndex:
    """Write every page as a record of new archives in the shared folder, and index them by URL.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the smallest id is
    stored and the others revisit it.  ``written`` is the records' date, by default now.

    A NULL payload is an empty one.  Rows without an id revisit a page that has one, and are stored
    where none has; rows that repeat both id and payload are all stored.  A NULL URL is an empty
    one; characters that a URI cannot hold are percent-encoded.  An empty table gives no archives.
    """
    spark = pages.sparkSession
    folder = workspace_path(spark, "archives")
    files = mounted(folder)
    os.makedirs(files)
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), capture_key(F.col(url_col)).alias("key"),
                        body.alias("body"), F.sha2(body, 256).alias("digest"))
    (rows.where(F.octet_length("body") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
     .where("n > 1").select("digest", "first").write.parquet(f"{folder}/copied"))
    # Salting spreads the pages of one very frequent payload, should this join be shuffled.
    copied = spark.read.parquet(f"{folder}/copied").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("page", "url"), F.lit(_SALTS)).cast("int"))
    first = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    written = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (dealt.join(copied, ["digest", "salt"], "left")
     .select(F.col("page").cast("string").alias("id"), "url", "key", "body", "digest", first.alias("first"))
     .mapInArrow(partial(_write_records, folder=files, written=written), "key string, file string, offset bigint, length bigint")
     .write.parquet(f"{folder}/captures"))
    parts = (spark.read.parquet(f"{folder}/captures").repartitionByRange("key", "file", "offset")
             .sortWithinPartitions("key", "file", "offset")
             .mapInArrow(partial(_write_index, folder=files), "first binary, name string").collect())
    return ArchiveIndex(files, tuple(sorted((bytes(p.first), p.name) for p in parts)))


def _parts_of_keys(batches: Iterable[pa.RecordBatch], firsts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Every part of the index that may hold a key."""
    for batch in batches:
        keys, parts = [], []
        for key in batch.column("key").cast(pa.binary()).to_pylist():
            part = max(bisect_left(firsts, key) - 1, 0)
            while part < len(firsts) and firsts[part] <= key:
                keys.append(key)
                parts.append(part)
                part += 1
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(parts, pa.int32())], ["key", "part"])


class IndexPart:
    """One part of the index: its directory in memory, its blocks read as they are needed."""

    def __init__(self, folder: str, name: str):
        with open(f"{folder}/{name}.directory", "rb") as lines:
            self._directory = [line.split(b"\t") for line in lines.read().split(b"\n")]
        self._firsts = [first for first, _, _ in self._directory]
        self._blocks = open(f"{folder}/{name}.blocks", "rb")
        self._number, self._lines, self._keys = -1, [], []

    def _read(self, number: int) -> None:
        if number != self._number:
            _, offset, size = self._directory[number]
            self._blocks.seek(int(offset))
            self._lines = [line.split(b"\t") for line in zlib.decompress(self._blocks.read(int(size))).split(b"\n")]
            self._number, self._keys = number, [line[0] for line in self._lines]

    def find(self, key: bytes) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every capture with this key."""
        number = max(bisect_left(self._firsts, key) - 1, 0)
        while number < len(self._firsts) and self._firsts[number] <= key:
            self._read(number)
            at = bisect_left(self._keys, key)
            while at < len(self._keys) and self._keys[at] == key:
                _, file, offset, length = self._lines[at]
                yield file.decode(), int(offset), int(length)
                at += 1
            number += 1

    def close(self) -> None:
        self._blocks.close()


def _find(batches: Iterable[pa.RecordBatch], index: ArchiveIndex) -> Iterator[pa.RecordBatch]:
    names, current, part = ["key", "file", "offset", "length"], None, None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    for batch in batches:
        found = []
        for key, number in zip(batch.column("key").to_pylist(), batch.column("part").to_pylist()):
            if number != current:
                if part:
                    part.close()
                current, part = number, IndexPart(index.folder, index.parts[number][1])
            for place in part.find(key):
                found.append((key.decode(), *place))
                if len(found) == 10_000:
                    yield rows(found)
                    found = []
        if found:
            yield rows(found)
    if part:
        part.close()


def find_captures(urls: DataFrame, index: ArchiveIndex, url_col: str = "url") -> DataFrame:
    """The captures of URLs: ``key``, ``file``, ``offset`` and ``length`` of each record.

    URLs that differ only in scheme, port, fragment or the case of the host have the same captures,
    which are returned once.  Unknown URLs have none.
    """
    keys = urls.select(capture_key(F.col(url_col)).alias("key")).distinct()
    return (keys.mapInArrow(partial(_parts_of_keys, firsts=[first for first, _ in index.parts]), "key binary, part int")
            .repartition("part").sortWithinPartitions("part", "key")
            .mapInArrow(partial(_find, index=index), "key string, file string, offset bigint, length bigint"))


def _read_records(batches: Iterable[pa.RecordBatch], folder: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string() for c in columns]
    name, archive = None, None
    for batch in batches:
        found, size = [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], k) for c, k in zip(columns, kinds)], columns)

        for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if file != name:
                if archive:
                    archive.close()
                name, archive = file, open(f"{folder}/{file}", "rb")
            archive.seek(offset)
            record = parse_record(zlib.decompress(archive.read(length), _GZIP))
            size += record["payload_bytes"]
            found.append({c: record[c] for c in columns})
            if "payload" in columns and size > 16_000_000:
                yield rows()
                found, size = [], 0
        if found:
            yield rows()
    if archive:
        archive.close()


def read_captures(captures: DataFrame, index: ArchiveIndex, payload: bool = True) -> DataFrame:
    """Read records from their places: ``id``, ``record_type``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` (the id of the record that a revisit repeats) and, if wanted, ``payload``.

    A revisit has the size and digest of the payload it stands for, but no payload.
    """
    kinds = {"id": "string", "record_type": "string", "url": "string", "payload_bytes": "bigint", "payload_digest": "string",
             "refers_to": "string"} | ({"payload": "binary"} if payload else {})
    near = F.floor(F.col("offset") / _READ_BYTES)
    return (captures.select("file", "offset", "length").repartition("file", near).sortWithinPartitions("file", "offset")
            .mapInArrow(partial(_read_records, folder=index.folder, columns=list(kinds)), ", ".join(f"{c} {k}" for c, k in kinds.items())))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look each URL up in the index, and describe the records found."""
    pages = read_table(spark, folder, "pages")
    index = write_archives(pages)
    kind = pages.schema["page_id"].dataType.simpleString()
    return read_captures(find_captures(pages, index), index, payload=False).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
