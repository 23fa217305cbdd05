"""Writing web pages to WARC archives, and reading them back.

The same pages always give the same files, on any cluster. Records are sorted
by id and digest and cut into shards at fixed amounts of payload. One task writes each
shard, rolling to a new file when the compressed size reaches a limit. HTTP and
WARC headers, dates and digests are made anew from the payload. A payload that
occurs more than once is stored with its smallest id; the others revisit it.

Tasks write under temporary names of their own. Only files named in the
manifest, itself a table, are renamed to their final names, so a task that is
repeated after an executor is lost leaves nothing half-written in the archive.

Files are opened through Arrow, so the folder may be on any file system that
Arrow reaches and all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codebridge.llm.staging import spread, stage

MANIFEST = "shard int, part int, written string, file string, records long, bytes long"
FIELDS = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
DATE = "1970-01-01T00:00:00Z"
# Least and most payload bytes of a shard; in between, there are about a thousand shards.
SHARD_BYTES = (1 << 23, 1 << 32)
READ_BYTES = 1 << 20
NO_ID = -(1 << 63)  # sorts null ids first


def record_name(record_id: int | None, digest: str, copy: int = 0) -> str:
    """A name of its own for each record; ``copy`` counts those equal in id and payload."""
    return f"<urn:page:{'' if record_id is None else record_id}:{copy}:sha1:{digest}>"


def record(record_id: int | None, copy: int, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """One compressed record; without ``payload`` it revisits the first record of the id ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    kind = "response" if payload is not None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_name(record_id, digest, copy)}", f"WARC-Date: {DATE}"]
    if url is not None:  # white space and control characters would break the header
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if payload is None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {record_name(refers_to, digest)}")
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    head.append(f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return _gzip("\r\n".join(head).encode() + block + b"\r\n\r\n")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def place(record_id: str, digest: str) -> Column:
    """Text of fixed length that sorts by id, then digest."""
    return F.concat(F.lpad(F.hex(F.col(record_id).bitwiseXOR(F.lit(NO_ID))), 16, "0"), digest)


def _shard_starts(sizes: DataFrame, shard_bytes: int | None) -> list[str]:
    """First place of each shard after the first: where the payload bytes in order of place pass another shard's worth."""
    ordered = stage(spread_by_range(sizes, "place").withColumn("part", F.spark_partition_id()), "record-sizes")
    parts = ordered.groupBy("part").agg(F.sum("bytes").alias("bytes"))
    # One row for each partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage(parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")), "part-sizes")
    if shard_bytes is None:
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        shard_bytes = min(max(total // 1000, SHARD_BYTES[0]), SHARD_BYTES[1])
    within = Window.partitionBy("part").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    upto = F.col("before") + F.sum("bytes").over(within)
    shards = ordered.join(parts, "part").select("place", F.floor(upto / shard_bytes).alias("shard"))
    return sorted(row["place"] for row in shards.where("shard > 0").groupBy("shard").agg(F.min("place").alias("place")).collect())


def spread_by_range(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def write_archive(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, shard_bytes: int | None = None, least_revisit: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``id`` long, ``url``, ``html``) and return the manifest.

    Of records with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is a response and the others revisit it; smaller ones
    are all responses. A null html is an empty payload. Repeated rows get a
    record each, under names of their own; one task writes those equal in id and
    payload. Records without an id come first and are referred to only by others
    without one. Other columns are ignored. An empty table gives an empty
    archive. Files are at most one record longer than ``file_bytes``.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    records = pages.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha1("payload"))
    slim = stage(records.select("id", "digest", F.length("payload").alias("bytes")), "record-digests")
    starts = np.array(_shard_starts(slim.select(place("id", "digest").alias("place"), "bytes"), shard_bytes), object)

    # The marks travel with the records and are sorted before them, so payloads are shuffled once.
    repeated = slim.where(F.col("bytes") >= least_revisit).groupBy("digest")
    least = F.coalesce(F.min(F.when(F.col("id") != NO_ID, F.col("id"))), F.lit(NO_ID))
    repeated = repeated.agg(least.alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = stage(repeated, "repeated-payloads")
    marks = slim.join(repeated, "digest").select("id", "digest", "first_id").distinct()
    marks = marks.select("id", F.lit(None).alias("url"), F.lit(None).alias("payload"), "digest", "first_id")

    @F.pandas_udf("int")
    def shard_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, places.to_numpy(object), "right"))

    # Records have a first_id too, unused: pandas would turn a column with nulls into floats and round large ids.
    together = records.withColumn("first_id", F.lit(NO_ID)).unionByName(marks).withColumn("shard", shard_of(place("id", "digest")))
    dealt = together.repartitionByRange(len(starts) + 1, "shard")
    in_order = dealt.sortWithinPartitions("shard", "id", "digest", F.col("payload").isNotNull(), "url")
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(temporary)
        attempt = uuid.uuid4().hex
        store.create_dir(f"{root}/{attempt}")
        out, at, rows, mark, stored, last, copy = None, (-1, 0), [], None, None, None, 0
        for frame in frames:
            for record_id, url, payload, hexed, first_id, shard in frame.itertuples(index=False):
                if payload is None:
                    mark = (record_id, hexed, first_id)
                    continue
                if out is None or shard != at[0] or rows[-1][-1] >= file_bytes:
                    if out is not None:
                        out.close()
                    at = (shard, at[1] + 1 if shard == at[0] else 0)
                    name = f"{shard:07d}-{at[1]:05d}.warc.gz"
                    out = store.open_output_stream(f"{root}/{attempt}/{name}", compression=None)
                    rows.append([*at, f"{attempt}/{name}", name, 0, 0])
                revisits = mark is not None and mark[:2] == (record_id, hexed) and (mark[2] != record_id or stored == mark)
                stored = mark
                copy = copy + 1 if last == (record_id, hexed) else 0
                last = (record_id, hexed)
                digest = base64.b32encode(bytes.fromhex(hexed)).decode()
                own, first = (None if i == NO_ID else i for i in (record_id, mark[2] if revisits else NO_ID))
                data = record(own, copy, url, digest, len(payload), None if revisits else bytes(payload), first)
                out.write(data)
                rows[-1][-2:] = [rows[-1][-2] + 1, rows[-1][-1] + len(data)]
        if out is not None:
            out.close()
        yield pd.DataFrame(rows, columns=["shard", "part", "written", "file", "records", "bytes"])

    columns = ["id", "url", "payload", "digest", "first_id", "shard"]
    manifest = stage(in_order.select(columns).mapInPandas(write, MANIFEST), "archive-manifest")

    def commit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (store, root), (_, end) = fs.FileSystem.from_uri(temporary), fs.FileSystem.from_uri(folder)
        for frame in frames:
            for written, name in zip(frame["written"], frame["file"]):
                if store.get_file_info(f"{root}/{written}").type == fs.FileType.File:  # else an earlier attempt moved it
                    store.move(f"{root}/{written}", f"{end}/{name}")
            yield frame

    committed = spread(manifest, "file").mapInPandas(commit, MANIFEST).drop("written")
    committed.write.parquet(f"{folder}/manifest")
    store, root = fs.FileSystem.from_uri(temporary)
    if store.get_file_info(root).type == fs.FileType.Directory:
        store.delete_dir(root)  # made above; holds only what repeated tasks left
    return pages.sparkSession.read.schema(committed.schema).parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a compressed file, one record in memory at a time."""
    unpacker, parts, data = zlib.decompressobj(wbits=31), [], b""
    while data or (data := stream.read(READ_BYTES)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts).split(b"\r\n\r\n", 1)
            unpacker, parts = zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """``id, payload_bytes, payload_digest, record_type, refers_to`` of every record in the manifest's files.

    Payloads are checked against their digests; for a revisit, size and digest
    are those of the payload it stands for.
    """

    def field(head: bytes, name: bytes) -> str:
        return re.search(rb"(?:^|\r\n)" + name + rb": ([^\r]*)", head)[1].decode()

    def number(name: str) -> int | None:
        return int(name.split(":")[2]) if name.split(":")[2] else None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for frame in frames for name in frame["file"]):
            rows = []
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for head, block in _records(stream):
                    kind, digest = field(head, b"WARC-Type"), field(head, b"WARC-Payload-Digest").removeprefix("sha1:")
                    http, payload = block.split(b"\r\n\r\n", 1)
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload[:-4]).digest()).decode() != digest:
                        raise ValueError(f"{name}: a payload differs from its digest")
                    refers_to = number(field(head, b"WARC-Refers-To")) if kind == "revisit" else None
                    own = number(field(head, b"WARC-Record-ID"))
                    rows.append((own, int(field(http, b"Content-Length")), digest, kind, refers_to))
                    if len(rows) == 10_000:
                        yield _typed(rows)
                        rows = []
            yield _typed(rows)

    return spread(manifest.select("file"), "file").mapInPandas(read, FIELDS)


def _typed(rows: list[tuple]) -> pd.DataFrame:
    names = [f.split()[0] for f in FIELDS.split(", ")]
    # Read as objects first, since ids beside a null would pass through floats.
    return pd.DataFrame(rows, columns=names, dtype=object).astype({"id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})
