"""Web archives (WARC) of captured pages, with one ordered index over all files.

Every task writes its captures to archive files together with an index run in
URL order.  The runs then meet in key ranges, where a loser tree merges them:
the result lists each URL's captures from the first to the last.  Pages are
read back through that index.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.llm.files import create, open_file

#: A file is closed once it has grown to this size.
FILE_BYTES = 1 << 30

#: Shorter payloads are always stored whole.
LEAST_REVISIT_BYTES = 100

INDEX = ("url_key string, captured string, page_id bigint, record_type string, refers_to bigint, "
         "file string, offset bigint, size bigint")
KEYS = ["url_key", "captured", "page_id"]


def url_key(url: Column) -> Column:
    """A URL with its host turned round, so that pages of one site lie
    together: ``https://m.site.org/a?b`` gives ``org,site,m)/a?b``."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))


def record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def record(page: dict) -> bytes:
    """One gzip member.  A revisit keeps the HTTP head of its capture, with
    the payload's length, and refers to the page that holds the payload."""
    payload = page["payload"] or b""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    fields = [("WARC-Type", page["record_type"]), ("WARC-Record-ID", record_id(page["page_id"])),
              ("WARC-Date", page["captured"]), ("X-Page-ID", "" if page["page_id"] is None else page["page_id"]),
              ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest()),
              ("Content-Type", "application/http; msgtype=response")]
    if page["url"]:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])))
    block = head + payload
    if page["record_type"] == "revisit":
        block = head
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(page["refers_to"])), ("X-Refers-To-Page-ID", page["refers_to"])]
    fields.append(("Content-Length", len(block)))
    top = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(top.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of one gzip member."""
    top, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    named = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    fields = named(top)
    head, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, named(head), payload


class LoserTree:
    """Merges sorted streams.  Each inner node keeps the loser of its match,
    so the next smallest row takes one match per level."""

    def __init__(self, streams: list[Iterator[tuple]]):
        self.streams = streams
        self.size = len(streams)
        self.heads = [next(stream, None) for stream in streams]
        self.losers = [-1] * self.size
        for k in range(self.size):
            self._play(k)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return self.heads[a] <= self.heads[b]

    def _play(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.first = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.heads[self.first] is not None:
            yield self.heads[self.first]
            self.heads[self.first] = next(self.streams[self.first], None)
            self._play(self.first)


def write_archives(pages: DataFrame, folder: str, captured: datetime | Column, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one record per page and return the merged index, by URL and time.

    The payload is the text in UTF-8, empty for null.  Of equal payloads of at
    least :data:`LEAST_REVISIT_BYTES` bytes, the page with the smallest key is
    stored as a response and the others revisit it.  ``captured`` is the
    capture time or a timestamp column with it.  Repeated rows of the smallest
    page are all responses; rows without a key are stored whole.  Other
    columns are not read.
    """
    time = captured if isinstance(captured, Column) else F.lit(captured)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("bigint").alias("page_id"), F.col(url).alias("url"), body.alias("payload"),
                        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("url_key", url_key(F.col("url")))
    alike = stored(rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1")
                   .select("digest", "first_page"), f"{folder}/alike")
    rows = (rows.join(alike, "digest", "left")
            .withColumn("refers_to", F.expr("if(page_id > first_page, first_page, null)"))
            .withColumn("record_type", F.expr("if(refers_to is null, 'response', 'revisit')")).drop("digest", "first_page"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if file is None:
                    name, file = create(folder, ".warc.gz")
                member = record(page)
                index.append({column: page.get(column) for column in ("url_key", "captured", "page_id", "record_type", "refers_to")}
                             | {"file": name, "offset": file.tell(), "size": len(member)})
                file.write(member)
                if file.tell() >= FILE_BYTES:
                    file.close()
                    file = None
            yield pa.RecordBatch.from_pylist(index, schema=INDEX_SCHEMA)
        if file is not None:
            file.close()

    runs = stored(rows.sortWithinPartitions(*KEYS).mapInArrow(write, INDEX), f"{folder}/runs")
    return stored(merge_runs(runs), f"{folder}/index")


INDEX_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                          for name, kind in (column.split() for column in INDEX.split(", "))])


#: Captures whose index rows a task merges.
MERGED_AT_ONCE = 20_000


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge index runs, one per archive file and each in key order, into one
    order over all partitions.  Ranges of the whole key, as many as the number
    of captures asks for, bound what a task holds, even when one URL has most
    of the captures."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, INDEX_SCHEMA)
        slices: dict[str, list[dict]] = {}
        for row in table.to_pylist():
            slices.setdefault(row["file"], []).append(row)
        order = lambda row: (row["url_key"], row["captured"] or "", row["page_id"] is not None, row["page_id"] or 0,
                             row["file"], row["offset"])
        # Within a file, the offset is the place in the run.
        streams = [((order(row), row) for row in sorted(rows, key=lambda row: row["offset"])) for rows in slices.values()]
        merged: list[dict] = []
        for _, row in LoserTree(streams):
            merged.append(row)
            if len(merged) == 5_000:
                yield pa.RecordBatch.from_pylist(merged, schema=INDEX_SCHEMA)
                merged = []
        if merged:
            yield pa.RecordBatch.from_pylist(merged, schema=INDEX_SCHEMA)

    ranges = runs.count() // MERGED_AT_ONCE + 1
    return runs.repartitionByRange(ranges, *KEYS).mapInArrow(merge, INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The captures that an index lists, read from their files: ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and the ``payload`` itself, null
    for revisits.  A stored payload that doesn't fit its digest is an error."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            found, held = [], 0
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    if file is not None:
                        file.close()
                    name, file = entry["file"], open_file(folder, entry["file"])
                file.seek(entry["offset"])
                fields, http, payload = read_record(file.read(entry["size"]))
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record in {name} at {entry['offset']}")
                number = lambda field: int(fields[field]) if fields.get(field) else None
                found.append({"page_id": number("X-Page-ID"), "url": fields.get("WARC-Target-URI"),
                              "record_type": fields["WARC-Type"], "refers_to": number("X-Refers-To-Page-ID"),
                              "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                              "payload": None if revisit else payload})
                held += len(payload)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema=PAGES_SCHEMA)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=PAGES_SCHEMA)
        if file is not None:
            file.close()

    # Entries of one file meet in one task, in the order of the file.  They are small and what they
    # stand for is not, so the number of files sets the number of tasks.
    files = index.select("file").distinct().count()
    by_file = index.select("file", "offset", "size").repartition(max(files, 1), "file").sortWithinPartitions("file", "offset")
    return by_file.mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, "
                                    "payload_bytes bigint, payload_digest string, payload binary")


PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                          ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("payload", pa.binary())])
