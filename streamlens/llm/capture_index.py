"""Web archives (WARC files) with a two-level index over the captured addresses.

Captures are written as one compressed member per record. The index sorts their addresses
by reversed host, packs them into compressed blocks, and keeps a sparse directory with each
block's first key. A look-up binary-searches the directory, reads the few blocks that can
hold the key, and reads only the byte ranges of the records it wants.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from ..streaming.paths import fresh_dir
from .storage import saved

BLOCK_LINES = 1000
ARCHIVE_BYTES = 64 << 20
#: Neighbouring records are fetched in one read of at most this size.
READ_BYTES = 1 << 20

_URL = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/:?#]*)(?::(\d*))?([^#]*)", re.IGNORECASE | re.DOTALL)


def url_key(url: str | None) -> str:
    """Sort key of an address: host labels reversed, then port and path, so that a site and
    its subdomains stand together. Scheme, user and fragment do not count; ``www.`` does.
    An address without a host keeps its text; null gives the empty key."""
    m = _URL.match(url or "")
    if not m:
        return (url or "").replace("\n", "%0A")
    host, port, rest = m.groups()
    labels = host if host.startswith("[") else ",".join(reversed(host.lower().split(".")))
    return (labels + (f":{port}" if port and port not in ("80", "443") else "") + ")" + (rest or "/")).replace("\n", "%0A")


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path within it; folders without a scheme are local."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC 1.1 record, as a gzip member.

    A response carries its payload after the HTTP header. A revisit has that header only,
    and names the record that holds the same payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Record-ID", f"<urn:capture:{record_id}>")]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)))
    head += [("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        head += [
            ("WARC-Refers-To", f"<urn:capture:{refers_to}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Truncated", "length"),
        ]
        payload = b""
    body = http + (payload or b"")
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 4, mtime=0)


@dataclass
class Record:
    """A record read back: its header fields, the HTTP header fields, and the payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(block: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode().split("\r\n")[1:])}


def parse_record(member: bytes) -> Record:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return Record(fields, _fields(http), payload)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` into archives under ``folder``.

    The payload is the page in UTF-8 (null: empty). Of the records with equal payloads, that
    with the smallest id is the response and the others refer to it; a null id comes last.
    Returns a saved table of captures: ``key``, ``record_id``, ``archive``, ``start``,
    ``size``. Each attempt of a task writes files of its own names, so files of lost
    attempts are never referred to.
    """
    ship_to_executors(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"sha": F.sha1("payload"), "n": F.octet_length("payload")})
    first = rows.groupBy("sha", "n").agg(F.min("id").alias("first"))
    rows = rows.join(first.hint("shuffle_hash"), ["sha", "n"])
    refers = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    rows = rows.select(F.col("id").cast("string").alias("id"), "url", F.col("n").alias("n"), "sha", refers.alias("refers"), F.when(refers.isNull(), F.col("payload")).alias("payload"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for rows in batches:
            made = []
            for id_, url_, n, sha, refers_to, payload in rows.itertuples(index=False, name=None):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(sha)).decode()
                member = warc_record(id_ or "", url_, payload, n, digest, refers_to)
                out.write(member)
                made.append((url_key(url_), id_, name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(made, columns=["key", "record_id", "archive", "start", "size"])
        if out:
            out.close()

    return saved(rows.mapInPandas(write, "key string, record_id string, archive string, start long, size long"), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into index shards of compressed blocks under ``folder``.

    Returns the shards: ``shard`` (its file's name), ``low`` and ``high`` key. Beside each
    shard lies its directory, with the first key and the byte range of every block. Many
    captures of one address may fill several blocks, and several shards.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        name, directory, lines, at, high = uuid.uuid4().hex, [], [], 0, None
        out = None

        def flush() -> int:
            block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 4, mtime=0)
            out.write(block)
            directory.append((lines[0][0], at, len(block)))
            lines.clear()
            return at + len(block)

        for rows in batches:
            for row in rows.itertuples(index=False, name=None):
                out = out or store.open_output_stream(f"{root}/{name}.idx", compression=None)
                high = row[0]
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    at = flush()
        if out:
            if lines:
                at = flush()
            out.close()
            with store.open_output_stream(f"{root}/{name}.dir", compression=None) as f:
                f.write(json.dumps(directory).encode())
            yield pd.DataFrame({"shard": [name], "low": [directory[0][0]], "high": [high]})

    # Keys are compared as bytes by Spark and as code points by Python; both orders agree.
    ordered = captures.repartitionByRange("key", "record_id").sortWithinPartitions("key", "record_id")
    return saved(ordered.mapInPandas(write, "shard string, low string, high string"), "shards")


def find_captures(urls: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """All captures of each address in ``urls`` (one column), by way of the index.

    Returns ``key, record_id, archive, start, size`` once per capture, however often an
    address is asked for. The list of shards, one row per index file, is what tasks share.
    """
    spark = urls.sparkSession
    ship_to_executors(spark)
    bounds = sorted((r.low, r.high, r.shard) for r in shards.collect())
    lows = [b[0] for b in bounds]

    @F.pandas_udf("array<string>")
    def holders(keys: pd.Series) -> pd.Series:
        out = []
        for key in keys:
            at, names = bisect.bisect_right(lows, key) - 1, []
            while at >= 0 and bounds[at][1] >= key:
                names.append(bounds[at][2])
                at -= 1
            out.append(names)
        return pd.Series(out, dtype=object)

    @F.pandas_udf("string")
    def key_of(values: pd.Series) -> pd.Series:
        return values.map(url_key)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _filesystem(folder)
        shard, directory, source, held, lines = None, [], None, None, {}
        for rows in batches:
            for name, keys in rows.groupby("shard", sort=False).key:
                if name != shard:
                    with store.open_input_file(f"{root}/{name}.dir") as f:
                        directory = json.loads(f.read())
                    shard, source, held = name, store.open_input_file(f"{root}/{name}.idx"), None
                firsts, found = [d[0] for d in directory], []
                for key in keys:
                    block = max(bisect.bisect_left(firsts, key) - 1, 0)
                    while block < len(firsts) and firsts[block] <= key:
                        if block != held:
                            data = gzip.decompress(source.read_at(directory[block][2], directory[block][1]))
                            held, lines = block, {}
                            for line in data.decode().split("\n"):
                                line = json.loads(line)
                                lines.setdefault(line[0], []).append(line)
                        found += lines.get(key, ())
                        if len(found) >= 10_000:
                            yield pd.DataFrame(found, columns=["key", "record_id", "archive", "start", "size"])
                            found = []
                        block += 1
                if found:
                    yield pd.DataFrame(found, columns=["key", "record_id", "archive", "start", "size"])

    asked = urls.select(key_of(F.col(urls.columns[0])).alias("key")).distinct()
    asked = asked.select("key", F.explode(holders("key")).alias("shard"))
    # Each shard's keys are dealt over several tasks by a hash, in order within each.
    dealt = asked.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(4))).repartition("shard", "part").sortWithinPartitions("shard", "key")
    return dealt.select("shard", "key").mapInPandas(look_up, "key string, record_id string, archive string, start long, size long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``captures`` by byte range, neighbours in one read.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to`` (a record id),
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits; size and digest
    are those of the full payload even so). A response whose payload does not have the
    recorded digest raises an error.
    """
    ship_to_executors(captures.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _filesystem(folder)
        name, source, chunk, begin = None, None, b"", 0
        for rows in batches:
            made, held = [], 0
            for archive, start, size in zip(rows.archive, rows.start, rows["size"]):
                if archive != name:
                    name, source, chunk, begin = archive, store.open_input_file(f"{root}/{archive}"), b"", 0
                if not begin <= start <= start + size <= begin + len(chunk):
                    begin, chunk = start, source.read_at(max(size, READ_BYTES), start)
                r = parse_record(chunk[start - begin : start - begin + size])
                revisit, digest = r.fields["warc-type"] == "revisit", r.fields["warc-payload-digest"].removeprefix("sha1:")
                if not revisit and payload_digest(r.payload) != digest:
                    raise ValueError(f"damaged record at byte {start} of {archive}")
                plain = lambda urn: urn[len("<urn:capture:") : -1] if urn else None
                made.append((
                    plain(r.fields["warc-record-id"]) or None, r.fields.get("warc-target-uri"), r.fields["warc-type"], plain(r.fields.get("warc-refers-to")),
                    int(r.http["content-length"]), digest, None if revisit else r.payload,
                ))
                held += len(r.payload)
                if held >= 8 << 20:
                    yield pd.DataFrame(made, columns=columns)
                    made, held = [], 0
            yield pd.DataFrame(made, columns=columns)

    columns = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    part = F.floor(F.col("start") / (8 << 20))  # an archive is read by several tasks
    ordered = captures.repartition("archive", part).sortWithinPartitions("archive", "start").select("archive", "start", "size")
    return ordered.mapInPandas(read, "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then look every address up in the index and read its records back.

    One row per page: size and digest of its payload, and whether its record holds the
    payload or refers to an earlier page with the same one.
    """
    pages = read_table(spark, tables_dir, "pages")
    folder = fresh_dir(spark, "archive")
    shards = build_index(write_archives(pages, folder), folder)
    records = read_records(find_captures(pages.select("url"), shards, folder), folder)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
