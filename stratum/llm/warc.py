"""Write web pages as compressed WARC archives, and read them back.

Records are put in order of their id and payload and cut into shards of about equal size,
at places that depend on the records alone, so equal input gives equal files. Each task writes to temporary names; only what the manifest
of finished tasks lists is then given its final name.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import broadcast_if_small, stored
from stratum.llm.words import text_bytes

MAX_SHARDS = 4096
SAMPLE = 64  # records a shard by which the places of the cuts are chosen
FILES = "shard long, part long, path string, name string, records long, bytes long, sha256 string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
          "payload binary")


def _member(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _key(page_id: int | None, digest: str) -> tuple[bool, int, str]:
    return page_id is not None, page_id or 0, digest


def _cuts(sizes: DataFrame, shard_bytes: int) -> list[tuple[bool, int, str]]:
    """Where each shard after the first begins, from ``page_id``, ``digest`` and ``size``.

    Which records are looked at is decided by their hash, so every run chooses the same."""
    total, count = sizes.agg(F.sum("size"), F.count("*")).first()
    shards = min(MAX_SHARDS, -(-(total or 0) // shard_bytes))
    if shards < 2:
        return []
    share = min(1.0, SAMPLE * shards / count)
    looked_at = sizes.where(F.pmod(F.xxhash64("page_id", "digest"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = looked_at.groupBy("page_id", "digest").agg(F.sum("size").alias("size")).collect()  # about SAMPLE * MAX_SHARDS at most
    held = sum(r.size for r in rows)
    cuts, before, shard = [], 0, 0
    for row in sorted(rows, key=lambda r: _key(r.page_id, r.digest)):
        if before * shards // max(held, 1) > shard:
            shard = before * shards // held
            cuts.append(_key(row.page_id, row.digest))
        before += row.size
    return cuts


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, file_bytes: int = 64 << 20,
               shard_bytes: int = 16 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to new files under ``folder``, and
    return the manifest, which is also stored there: a row per file.

    A page whose payload has ``min_revisit_bytes`` or more and equals that of a smaller
    ``page_id`` becomes a revisit of the smallest. A NULL payload is an empty one. A shard
    has about ``shard_bytes`` of payload, and goes on in a new file once ``file_bytes`` are
    written. ``folder`` must be a path that all executors can write to.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_bytes("html").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload").cast("long")})
    narrow = stored(rows.select("page_id", "digest", "size"), "warc-digests")
    first = narrow.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    cuts = pages.sparkSession.sparkContext.broadcast(_cuts(narrow, shard_bytes))

    @F.udf("long", useArrow=True)
    def shard_of(page_id: int | None, digest: str) -> int:
        return bisect_right(cuts.value, _key(page_id, digest))

    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    placed = (rows.join(broadcast_if_small(stored(first, "warc-copies")), "digest", "left")
              .select(shard_of("page_id", "digest").alias("shard"), "page_id", "url", "digest", "size", refers.alias("refers_to"), "payload")
              .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))))
    store, base = fs.FileSystem.from_uri(folder)
    loose = f"{base}/unfinished-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        out, state = None, [None, 0, "", 0, 0, None]  # shard, part, path, records, bytes, digest
        target, _ = fs.FileSystem.from_uri(folder)
        target.create_dir(loose, recursive=True)

        def close() -> None:
            if out is not None:
                out.close()
                shard, part, path, records, size, digest = state
                done.append((shard, part, path, f"pages-{shard:08d}-{part:04d}.warc.gz", records, size, digest.hexdigest()))

        for batch in batches:
            for i in range(batch.num_rows):
                shard, page_id, url, digest, size, refers_to, payload = (c[i].as_py() for c in batch.columns)
                if shard != state[0] or state[4] >= file_bytes:
                    close()
                    state = [shard, state[1] + 1 if shard == state[0] else 0, f"{loose}/{uuid.uuid4().hex}", 0, 0, hashlib.sha256()]
                    out = target.open_output_stream(state[2], compression=None)
                member = _member(page_id, url, payload, digest, size, refers_to, date)
                out.write(member)
                state[3] += 1
                state[4] += len(member)
                state[5].update(member)
        close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in done], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["shard", "part", "path", "name", "records", "bytes", "sha256"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, name in zip(batch.column("path").to_pylist(), batch.column("name").to_pylist(), strict=True):
                # a repeated task finds the files that its first attempt renamed
                if target.get_file_info(path).type != fs.FileType.NotFound:
                    target.move(path, f"{base}/{name}")
            yield batch

    order = ["shard", "page_id", "digest"]
    files = stored(placed.repartition("shard").sortWithinPartitions(*order).mapInArrow(write, FILES), "warc-files")
    files.mapInArrow(rename, FILES).drop("path").write.parquet(f"{folder}/manifest")
    if store.get_file_info(loose).type != fs.FileType.NotFound:
        store.delete_dir(loose)  # what attempts that failed have left
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` lists.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original),
    ``payload_digest`` and ``payload_bytes`` (of the full payload) and ``payload`` (NULL for
    revisits, and for all without ``with_payload``). Fails where a digest doesn't match.
    """
    _, base = fs.FileSystem.from_uri(folder)

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = fs.FileSystem.from_uri(folder)
        schema = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(schema)], [n for n, _ in schema])

        for name in (n for b in batches for n in b.column("name").to_pylist()):
            with source.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.partition(b"Content-Length: ")[2].split(b"\r\n")[0])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    whole = headers["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} doesn't match its digest")
                    rows.append((page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 page(headers.get("WARC-Refers-To")), digest, size, payload if whole and with_payload else None))
                    held += len(payload)
                    if held > 16 << 20:
                        yield batch()
                        rows, held = [], 0
        yield batch()

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, min(files.count(), 10_000))).mapInArrow(parse, RECORD)
