"""Web archives: written as one stream per file, normalised to one gzip member per record.

Spark writes each partition of pages as a single gzip stream, which can only be read from its
start. The normaliser inflates each such file once, writes every record as a member of its own and
puts an index of offsets beside the file. Any record can then be read alone.

Pages with the same payload of 100 bytes or more are stored once: the smallest page id is the
response and the others revisit it. A NULL page has an empty payload. Rows that repeat the smallest
id are responses too; without any id all are.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import shared_path, stored
from tidemark.sources.tables import read_table

LEAST_SHARED = 100
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".idx"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``payload``, ``size``, ``digest`` and ``refers_to`` (NULL for a response)."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.withColumns({"payload": payload, "size": F.octet_length(payload), "digest": F.sha2(payload, 256)})
    shared = (
        pages.filter(F.col("size") >= LEAST_SHARED)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    shared = stored(shared, "shared-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return pages.join(shared, pages["digest"] == shared["shared"], "left").withColumn("refers_to", refers)


def record(date: str) -> Column:
    """The WARC record of a row of :func:`with_revisits`, without the blank lines that end it."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(BREAK * 2),
    )
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    lines = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")),
    )
    return F.concat(lines, F.lit(BREAK * 2), http, body)


def write_streams(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as WARC files under ``path``, each a single gzip stream."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_revisits(pages).select(record(date).alias("value"))
    writer = rows.write.option("compression", "gzip").option("lineSep", BREAK * 2)
    writer.option("zlib.compress.level", "BEST_SPEED").text(path)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or local path, on whatever store holds it."""
    if re.match(r"file:/+", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and raw bytes of each record, one in memory at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        head, headers = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the archive ends inside a record")
        yield headers, b"".join((*head, b"\r\n", block, b"\r\n\r\n"))


def normalise_file(source: str, target: str) -> Iterator[tuple[str, int, int]]:
    """Rewrite one archive with a member per record and its index; yields id, offset and length.

    Both files appear under their names only when complete, so a repeated task leaves whole ones.
    """
    store, path = opened(source)
    out_store, out = opened(target)
    draft = f"{out}.{uuid.uuid4().hex}"
    offset = 0
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) as stream:
        with out_store.open_output_stream(draft, compression=None) as archive, out_store.open_output_stream(draft + INDEX_SUFFIX, compression=None) as index:
            for headers, whole in records(stream):
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(whole) + packer.flush()
                archive.write(member)
                name = headers["warc-record-id"]
                index.write(f"{name} {offset} {len(member)}\n".encode())
                yield name, offset, len(member)
                offset += len(member)
    out_store.move(draft, out)
    out_store.move(draft + INDEX_SUFFIX, out + INDEX_SUFFIX)


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise all ``.gz`` archives of the folder ``source``; returns the index of ``target``.

    Each file is one task, since a single stream can only be read from its start.
    """
    store, path = opened(target)
    store.create_dir(path, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame["path"]:
                new = f"{target}/{os.path.basename(file).split('.')[0]}.warc.gz"
                rows, batch = normalise_file(file, new), []
                for row in rows:
                    batch.append((new, *row))
                    if len(batch) == 10_000:
                        yield pd.DataFrame(batch, columns=["file", "record", "offset", "length"])
                        batch = []
                if batch:
                    yield pd.DataFrame(batch, columns=["file", "record", "offset", "length"])

    tasks = max(1, files.count())
    return stored(files.repartition(tasks, "path").mapInPandas(run, "file string, record string, offset long, length long"), "archive-index")


PAYLOADS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_records(index: DataFrame) -> DataFrame:
    """What the indexed records say of their payloads; each is read at its offset alone."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for file, part in frame.groupby("file"):
                store, path = opened(file)
                with store.open_input_file(path) as archive:
                    rows += [payload(archive.read_at(n, at)) for at, n in zip(part["offset"], part["length"])]
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.select("file", "offset", "length").mapInPandas(run, PAYLOADS)


def payload(member: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, size and SHA-256 of the full payload, type and revisited page of one record."""
    headers, whole = next(records(io.BytesIO(zlib.decompress(member, 31))))
    _, http, body = whole[:-4].split(b"\r\n\r\n", 2)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if headers["warc-type"] == "response" and (len(body) != size or hashlib.sha256(body).hexdigest() != digest):
        raise ValueError(f"damaged payload of {headers['warc-record-id']}")
    return _page(headers["warc-record-id"]), size, digest, headers["warc-type"], _page(headers.get("warc-refers-to"))


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives and report the payloads read back from them."""
    path = shared_path(spark, "archive")
    write_streams(read_table(spark, folder, "pages").select("page_id", "url", "html"), f"{path}/streams")
    return read_records(normalise(spark, f"{path}/streams", f"{path}/records"))
