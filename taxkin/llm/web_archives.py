"""WARC archives of web pages, and a global capture index merged from their sorted runs.

Writing: one record per page.  Of pages with equal payloads, the one with the largest id
keeps the payload as a *response*; the others become *revisit* records that refer to it.
Records are written by Spark's text writer, which works on any storage Spark knows.

Index: reading an archive yields its captures as one run, sorted by URL key and time.  Runs
are cut at common boundaries, and each range of keys is merged from its pieces with a loser
tree.  Boundaries hold URL key, time and page id, so a URL with very many captures is
spread over several ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 5000
KEYS_PER_RANGE = 100_000
SAMPLES_PER_RANGE = 50

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, _digest, refers_to) of every page that repeats a later page's payload."""
    known = pages.where(F.col("_bytes") >= min_bytes).select("page_id", "_digest")
    latest = known.groupBy("_digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return (
        known.join(latest.where("n > 1"), "_digest").where("page_id < refers_to")
        .select("page_id", "_digest", "refers_to").distinct()
    )


def write_archives(pages: DataFrame, captured_at: Column, path: str, min_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    ``captured_at`` is the capture time, a timestamp.  A null html is an empty payload, and a
    null url is written as ``about:blank``.  Payloads under ``min_bytes`` are always kept.
    Rows that repeat a page id and payload are written once each.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20").alias("_url"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("_date"),
        F.coalesce("html", F.lit("")).alias("_payload"),
    ).withColumns({"_digest": F.sha1("_payload"), "_bytes": F.octet_length("_payload")})
    marked = pages.join(_originals(pages, min_bytes), ["page_id", "_digest"], "left")
    is_revisit = F.col("refers_to").isNotNull()
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id("page_id"),
        F.lit("WARC-Target-URI: "), "_url", F.lit("\r\nWARC-Date: "), F.coalesce("_date", F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "_digest",
        F.lit("\r\nWARC-Payload-Length: "), F.col("_bytes").cast("string"),
        F.when(is_revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"
                  "WARC-Refers-To: "), record_id("refers_to"),
        )).otherwise("\r\n"),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.when(is_revisit, 0).otherwise(F.col("_bytes")) + len(_HTTP_HEAD)).cast("string"),
        F.lit("\r\n\r\n" + _HTTP_HEAD), F.when(is_revisit, "").otherwise(F.col("_payload")),
        F.lit("\r\n\r"),  # the writer's line end completes the record
    )
    (
        marked.select(record.alias("value")).write
        .options(compression="gzip", lineSep="\n", maxRecordsPerFile=RECORDS_PER_ARCHIVE).text(path)
    )


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record of one gzipped archive."""
    with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))) as f:
        while f.readline():
            headers = {}
            while (line := f.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = f.read(int(headers["Content-Length"]))
            f.read(4)
            yield headers, block.partition(b"\r\n\r\n")[2]


def url_key(url: str) -> str:
    """Sortable key of a URL: host parts in reverse order, then path and query, lower-cased."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:  # not a URL by the standard, e.g. an unclosed bracket
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


CAPTURE = pa.struct([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("intact", pa.bool_()),
])
_CAPTURE_DDL = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, intact boolean"
)


def sort_key(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], -1 if page is None else page


def _page_of(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def capture_run(archive: bytes) -> list[dict]:
    """The captures of one archive in index order."""
    run = []
    for headers, payload in read_records(archive):
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        is_response = headers["WARC-Type"] == "response"
        run.append({
            "url_key": url_key(headers["WARC-Target-URI"]), "captured_at": headers.get("WARC-Date", ""),
            "page_id": _page_of(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"], "refers_to": _page_of(headers.get("WARC-Refers-To")),
            "payload_bytes": len(payload) if is_response else int(headers["WARC-Payload-Length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if is_response else digest,
            "intact": not is_response or hashlib.sha1(payload).hexdigest() == digest,
        })
    return sorted(run, key=sort_key)


def merge_runs(runs: Iterable[Iterable[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: one comparison per level for each capture.

    Inner nodes keep the loser of their match and pass the winner up; when the winner's run
    moves on, only the matches on its way to the root are played again.
    """
    sources = [iter(run) for run in runs]
    n = len(sources)

    def head(i: int) -> tuple:
        capture = next(sources[i], None)
        return (1,) if capture is None else (0, sort_key(capture), i, capture)

    def beats(a: tuple, b: tuple) -> bool:
        return a[:3] < b[:3]

    players = [head(i) for i in range(n)]
    losers = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(players[a], players[b]) else (b, a)
    winner = winners[1] if n else None
    while n and players[winner][0] == 0:
        yield players[winner][3]
        players[winner] = head(winner)
        node = (winner + n) // 2
        while node:
            if beats(players[losers[node]], players[winner]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _boundaries(spark: SparkSession, captures: DataFrame) -> list[tuple]:
    """Keys that cut the captures into ranges of about KEYS_PER_RANGE, from a sample.

    The sample has SAMPLES_PER_RANGE keys for every range; it decides balance, not results.
    """
    total = captures.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // KEYS_PER_RANGE))
    share = min(1.0, ranges * SAMPLES_PER_RANGE / max(total, 1))
    sample = captures.select("url_key", "captured_at", "page_id").sample(share, seed=7).collect()
    keys = sorted(sort_key(r.asDict()) for r in sample)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of the archives in ``path``: one row per record, in index order.

    ``key_range`` and ``position`` give the global order by URL key, time and page id.
    ``intact`` tells whether a payload has the digest it was stored under.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                run = capture_run(content.as_py())
                yield pa.record_batch(
                    [pa.array([name.as_py()]), pa.array([run], pa.list_(CAPTURE))], names=["archive", "run"]
                )

    runs = archives.select("path", "content").mapInArrow(
        to_runs, f"archive string, run array<struct<{_CAPTURE_DDL}>>"
    ).checkpoint()
    cuts = _boundaries(spark, runs.select(F.inline("run")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("run"):
                pieces = [(k, list(g)) for k, g in groupby(run.as_py(), lambda c: bisect_right(cuts, sort_key(c)))]
                yield pa.record_batch(
                    [pa.array([k for k, _ in pieces], pa.int64()), pa.array([p for _, p in pieces], pa.list_(CAPTURE))],
                    names=["key_range", "run"],
                )

    def merge(table: pa.Table) -> pa.Table:
        merged = pa.array(list(merge_runs(table.column("run").to_pylist())), CAPTURE)
        n = len(merged)
        return pa.table({
            "key_range": pa.array([table.column("key_range")[0].as_py()] * n, pa.int64()),
            "position": pa.array(range(n), pa.int64()),
            **{f.name: merged.field(f.name) for f in CAPTURE},
        })

    merge.__annotations__ = {"table": pa.Table, "return": pa.Table}
    pieces = runs.select("run").mapInArrow(cut, f"key_range long, run array<struct<{_CAPTURE_DDL}>>")
    return pieces.groupBy("key_range").applyInArrow(merge, f"key_range long, position long, {_CAPTURE_DDL}")
