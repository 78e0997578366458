"""Writes pages to WARC archives, indexes the captures, and reads them back through the index.

Each record is a Zstandard frame of its own, so it can be read by offset and length. Spark writes the
frames to the shared file system one after another, with an empty skippable frame after each.

The index has two levels. Captures are sorted by URL key, host reversed, and packed into compressed
blocks; a sparse directory holds the first key of each block. A look-up searches the directory by
bisection, then one block, and then reads only the records' byte ranges. Tasks open archives through
Arrow, so these must lie in a folder mounted everywhere or in HDFS, S3, Google or Azure storage.

Defined results: a null page is an empty payload, a null URL has an empty key; equal payloads of at
least ``MIN_SHARED`` bytes are stored once, with the largest page id, and the others refer to it.
"""

from __future__ import annotations

import base64
import datetime
import json
import urllib.parse
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import saved, small_side
from fleetcast.sources.storage import arrow_store, new_workspace

#: Bytes from which on an equal payload is stored only once.
MIN_SHARED = 1000
#: Captures in a block of the index.
BLOCK_CAPTURES = 1000
#: Blocks in a page of the directory.
PAGE_BLOCKS = 1024
#: Records in one archive file at most, so that many tasks can scan them.
FILE_RECORDS = 100_000
SKIPPABLE_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
CHUNK = 1 << 16
#: Bytes fetched at once when neighbouring records are read; a longer record is fetched alone.
READ = 1 << 20
#: Bytes of records that one task reads.
TASK_BYTES = 32 << 20
PAGE = "urn:page:"

CAPTURE = "path string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def escaped(url: str | None) -> str:
    """The URL with white space, control and non-ASCII characters escaped; escapes stay as they are."""
    return urllib.parse.quote(url or "", safe=":/?#[]@!$&()*+,;=%'")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that captures of a site are neighbours."""
    try:
        parts = urllib.parse.urlsplit(escaped(url))
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return escaped(url)
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda page: f"<{PAGE}{'' if page is None else page}>"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Target-URI: {escaped(url)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write one record for each page (page_id, url, html) to archive files in the folder ``path``."""
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = saved(hashed.where(F.col("size") >= MIN_SHARED).groupBy(F.col("digest").alias("shared_digest"))
                   .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    stored = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))
    rows = hashed.join(small_side(shared), (F.col("digest") == F.col("shared_digest")) & (F.col("size") >= MIN_SHARED), "left") \
        .select("page_id", "url", "html", "digest", stored.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor()
        for batch in batches:
            for a in range(0, len(batch), 200):
                rows = zip(*(batch.slice(a, 200).column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")))
                yield pa.RecordBatch.from_arrays([pa.array([pack.compress(_record(*r, date)) for r in rows], pa.binary())], names=["frame"])

    # A cast doesn't change the bytes, and the text writer writes them as they are.
    rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value")) \
        .write.option("lineSep", SKIPPABLE_FRAME).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def opened(path: str) -> pa.NativeFile:
    """An archive opened for reads at any place, in a mounted folder or a store that Arrow reaches."""
    store, name = arrow_store(path)
    return store.open_input_file(name)


def frames(file: pa.NativeFile) -> Iterator[tuple[bytes, int, int]]:
    """Each record of an archive with its offset and length, reading the file chunk by chunk."""
    at, data = 0, file.read(CHUNK)
    while data:
        unpack, out, length = zstandard.ZstdDecompressor().decompressobj(), [], 0
        while not unpack.eof:
            data = data or file.read(CHUNK)
            if not data:
                raise ValueError(f"archive ends within the record at byte {at}")
            out.append(unpack.decompress(data))
            length, data = length + len(data), b""
        data = unpack.unused_data
        length -= len(data)
        yield b"".join(out), at, length
        at += length + len(SKIPPABLE_FRAME)
        if len(data) <= len(SKIPPABLE_FRAME):
            data += file.read(CHUNK)
        data = data[len(SKIPPABLE_FRAME):]


def parse_record(record: bytes) -> dict:
    """Headers by lower-case name, with ``block`` and ``payload``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    found = {k.lower(): v for k, v in fields.items()}
    found["block"] = rest[: int(found["content-length"])]
    http, _, found["payload"] = found["block"].partition(b"\r\n\r\n")
    found["payload_bytes"] = int(http.rpartition(b"Content-Length: ")[2])
    return found


def _columns(rows: list[tuple], fields: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a DDL list."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    names, types = zip(*(field.split() for field in fields.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[t]) for k, t in enumerate(types)], names=list(names))


def build_index(spark: SparkSession, archives: str) -> DataFrame:
    """The index's blocks (block, first_key, captures); ``captures`` is a packed list sorted by key."""
    located = f"key string, {CAPTURE}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with opened(path) as file:
                    rows = ((url_key(parse_record(record)["warc-target-uri"]), path, at, size) for record, at, size in frames(file))
                    while part := list(islice(rows, BLOCK_CAPTURES)):
                        yield _columns(part, located)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK_CAPTURES):
                rows = [[r["key"], r["path"], r["offset"], r["length"]] for r in batch.slice(a, BLOCK_CAPTURES).to_pylist()]
                yield _columns([(rows[0][0], zstandard.compress(json.dumps(rows).encode()))], "first_key string, captures binary")

    # Only the names are listed here; the tasks read the files themselves.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path")
    captures = files.mapInArrow(scan, located)
    blocks = saved(captures, "captures").orderBy("key", "path", "offset").mapInArrow(pack, "first_key string, captures binary")
    return saved(blocks.withColumn("block", F.monotonically_increasing_id()), "capture-index")


def parts_with(firsts: list[str], key: str) -> range:
    """Which parts of a sorted list can hold ``key``, given the first key of each part."""
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def look_up(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Where the captures of the given URLs are: (path, offset, length). ``urls`` has a column ``url``.

    The directory is cut into pages of ``PAGE_BLOCKS`` blocks. Only the first key of each page, one for
    about a million captures, is sent to the tasks; pages and blocks are joined with the keys they may hold.
    Keys travel sorted and in lists, so that a page or block is sent once for many of them.
    """
    page = F.floor(F.col("block") / PAGE_BLOCKS).alias("page")
    pages = index.groupBy(page).agg(F.array_sort(F.collect_list(F.struct("block", "first_key"))).alias("entries"))
    tops = index.groupBy(page).agg(F.min("first_key").alias("first_key")).orderBy("page").collect()
    numbers, firsts = [r.page for r in tops], [r.first_key for r in tops]

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _columns([(url_key(u),) for u in batch.column("url").to_pylist()], "key string")

    def by_part(keys: list[str], starts: list[str], parts: list[int]) -> list[tuple[int, list[str]]]:
        found = defaultdict(list)
        for key in keys:
            for k in parts_with(starts, key):
                found[parts[k]].append(key)
        return list(found.items())

    def to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _columns(by_part(batch.column("key").to_pylist(), firsts, numbers), "page long, keys array<string>")

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, entries in zip(batch.column("keys").to_pylist(), batch.column("entries").to_pylist()):
                starts, parts = [e["first_key"] for e in entries], [e["block"] for e in entries]
                yield _columns(by_part(keys, starts, parts), "block long, keys array<string>")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, packed in zip(batch.column("keys").to_pylist(), batch.column("captures")):
                captures = json.loads(zstandard.decompress(packed.as_py()))
                order = [c[0] for c in captures]
                yield _columns([c[1:] for key in keys for c in captures[bisect_left(order, key): bisect_right(order, key)]], CAPTURE)

    keys = urls.select("url").mapInArrow(to_keys, "key string").distinct().orderBy("key")
    wanted = keys.mapInArrow(to_pages, "page long, keys array<string>").join(pages, "page").select("keys", "entries") \
        .mapInArrow(to_blocks, "block long, keys array<string>")
    return wanted.join(index.select("block", "captures"), "block").select("keys", "captures").mapInArrow(find, CAPTURE)


def adjacent(places: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Places (path, offset, length) in runs that follow one another in a file, each about ``READ`` bytes at most."""
    run: list[tuple[str, int, int]] = []
    for path, offset, length in places:
        if run and ((path, offset) != (run[-1][0], sum(run[-1][1:]) + len(SKIPPABLE_FRAME)) or offset + length > run[0][1] + READ):
            yield run
            run = []
        run.append((path, offset, length))
    if run:
        yield run


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records at the given places (path, offset, length), and nothing else of their files.

    A revisit has its payload's size and digest, not its bytes.
    """
    fields = f"{RECORD}, payload binary"

    def number(name: str | None) -> int | None:
        digits = (name or "").strip("<>").removeprefix(PAGE)
        return int(digits) if digits else None

    def row(data: bytes) -> tuple:
        record = parse_record(zstandard.ZstdDecompressor().decompressobj().decompress(data))
        digest = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
        return (number(record["warc-record-id"]), record["payload_bytes"], digest, record["warc-type"],
                number(record.get("warc-refers-to")), record["payload"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (place for batch in batches for place in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))))
        for path, runs in groupby(adjacent(places), key=lambda run: run[0][0]):
            with opened(path) as file:
                for run in runs:
                    start = run[0][1]
                    file.seek(start)
                    data = file.read(sum(run[-1][1:]) - start)
                    yield _columns([row(data[at - start: at - start + size]) for _, at, size in run], fields)

    # The places are few bytes, so Spark would give far too many of them to one task.
    captures = saved(captures.select("path", "offset", "length"), "places")
    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    stretch = F.floor(F.col("offset") / READ)
    return captures.repartition(tasks, "path", stretch).sortWithinPartitions("path", "offset").mapInArrow(read, fields)


def archive_folder(spark: SparkSession) -> str:
    return new_workspace(spark, "archives")
