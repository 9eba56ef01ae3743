"""Write web pages as seekable Zstandard bundles of WARC records, and read them back.

A bundle is a run of independent frames, each with a group of records, and a
seek table in a skippable frame at the end: the compressed and plain size of
every frame. Any Zstandard tool can unpack it. An index maps each record to its
bundle, frame and offset within the frame, so that one record costs one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.session import scratch_path

FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 8
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset int, length int"


def record_types(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, digest, payload_bytes, refers_to): which page each payload is stored with.

    Of equal payloads of `least_bytes` or more, the one with the largest
    page_id is stored; the others refer to it. Smaller ones are all stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = stored(pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).cast("long").alias("payload_bytes")))
    shared = known.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("last"), F.count("*").alias("copies")).where("copies > 1")
    return known.join(shared.drop("copies"), "digest", "left").select(
        "page_id", "digest", "payload_bytes", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to"))


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The folder's full URI; a path without a scheme lies in the cluster's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{uri.getPath()}"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page_id))}>"


def _record(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else (page["html"] or "").encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]), "WARC-Date": date,
        "WARC-Target-URI": " ".join((page["url"] or "").split()), "X-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}", "X-Payload-Length": page["payload_bytes"],
        **({"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(page["refers_to"]),
            "X-Refers-To-Page-ID": page["refers_to"]} if revisit else {}), "Content-Length": len(payload),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a WARC record per page below `folder` and return the index.

    `pages` needs page_id, url and html. `folder` lies in a file system that the
    executors share. Records are dated with the start of the call. A bundle appears under its name when it is complete,
    so a repeated task leaves no partial one. The index has (page_id, bundle,
    frame, offset, length), offsets being relative to the unpacked frame.
    """
    folder, date = shared_uri(pages.sparkSession, folder), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    typed = pages.select("page_id", "url", "html").join(record_types(pages, least_bytes), "page_id").withColumn(
        "html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, packer = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3)
        index, sizes, held, filled, out = [], [], [], 0, None

        def flush() -> None:
            plain = b"".join(held)
            packed = packer.compress(plain)
            sizes.append((len(packed), len(plain)))
            out.write(packed)
            held.clear()

        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}.part")
                record = _record(page, date)
                if held and filled + len(record) > FRAME_BYTES:
                    flush()
                    filled = 0
                index.append((page["page_id"], name, len(sizes), filled, len(record)))
                held.append(record)
                filled += len(record)
        if out is not None:
            flush()
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            out.close()
            store.move(f"{root}/{name}.part", f"{root}/{name}")
            columns = [pa.array(c) for c in zip(*index, strict=True)]
            yield pa.RecordBatch.from_arrays([columns[0], columns[1], *(c.cast(pa.int32()) for c in columns[2:])],
                                             ["page_id", "bundle", "frame", "offset", "length"])

    return stored(typed.mapInArrow(write, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back through the bundles' seek tables.

    Returns (page_id, url, record_type, refers_to, payload, payload_bytes,
    payload_digest). A revisit's payload is null; its size and digest are those
    of the page it refers to. Each frame that holds a wanted record is read once,
    and a task reads about eight of them.
    """
    folder = shared_uri(index.sparkSession, folder)
    tasks = -(-index.select("bundle", "frame").distinct().count() // FRAMES_PER_TASK)
    wanted = index.repartition(max(tasks, 1), "bundle", "frame").groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        tables: dict[str, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['bundle']}") as source:
                    starts = tables.get(row["bundle"])
                    if starts is None:
                        source.seek(source.size() - 9)
                        count = struct.unpack("<IBI", source.read(9))[0]
                        source.seek(source.size() - 9 - 8 * count)
                        starts = [0]
                        for packed, _ in struct.iter_unpack("<II", source.read(8 * count)):
                            starts.append(starts[-1] + packed)
                        tables = {row["bundle"]: starts}
                    source.seek(starts[row["frame"]])
                    plain = zstandard.ZstdDecompressor().decompress(source.read(starts[row["frame"] + 1] - starts[row["frame"]]))
                rows = []
                for place in row["records"]:
                    headers, payload = _parsed(plain[place["offset"]:place["offset"] + place["length"]])
                    whole = headers["WARC-Type"] == "response"
                    rows.append({
                        "page_id": int(headers["X-Page-ID"]), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                        "refers_to": None if whole else int(headers["X-Refers-To-Page-ID"]), "payload": payload if whole else None,
                        "payload_bytes": len(payload) if whole else int(headers["X-Payload-Length"]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if whole else headers["WARC-Payload-Digest"].removeprefix("sha1:")})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return wanted.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload binary, "
                                   "payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive all pages below `folder` and return the records as read back.

    Without a folder, a new one below the cluster's checkpoint folder is used.
    Null html is an empty payload, a null url an empty one. Rows without a
    page_id are left out; page_id must be unique.
    """
    folder = folder or scratch_path(pages.sparkSession, "web-archive")
    return read_records(write_bundles(pages.where("page_id is not null"), folder), folder)
