"""Archives as a round trip, and the merged index against a plain sort."""

import gzip
import hashlib
import random
from datetime import datetime

from pyspark.sql import functions as F

from ledgerflow.llm import warc
from ledgerflow.llm.files import arrow_name
from ledgerflow.session import new_run_dir


def test_pages_come_back(spark):
    long, other = "<p>é</p>" * 40, "<b>x</b>\r\n\r\n" * 30
    texts = [long, None, "", "short", "short", other, long, long, other + " ", "big" * 200_000]
    rows = [(k * 7 % 10 + 1, f"http://h{k % 3}.site.org/p?q={k}", text, "x") for k, text in enumerate(texts)]
    rows += [(None, None, long, "x"), (20, "bad url\r\nX: y", other, "x"), (rows[7][0], "http://again.org", long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(4)
    folder = new_run_dir(spark, "test")
    index = warc.write_archives(pages, folder, datetime(2024, 5, 1))
    got = warc.read_archives(index, folder).collect()
    first = {}
    for page, _, html, _ in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    expected = []
    for page, _, html, _ in rows:
        data = (html or "").encode()
        refers = first.get(html) if page is not None and page != first.get(html) else None
        expected.append((page, "revisit" if refers else "response", refers, len(data), hashlib.sha256(data).hexdigest(),
                         None if refers else data))
    plain = lambda row: tuple(map(str, row))
    assert sorted(((row.page_id, row.record_type, row.refers_to, row.payload_bytes, row.payload_digest,
                    None if row.payload is None else bytes(row.payload)) for row in got), key=plain) == sorted(expected, key=plain)
    entry = index.first()
    with warc.open_file(folder, entry.file) as file:
        assert gzip.decompress(file.read()).count(b"WARC/1.1\r\n") == index.where(F.col("file") == entry.file).count()
    nothing = new_run_dir(spark, "test")
    assert warc.read_archives(warc.write_archives(pages.limit(0), nothing, datetime(2024, 5, 1)), nothing).count() == 0


def test_merged_index_is_in_url_order(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["http://b.org/", "https://a.b.org/x", "http://c.com"]), str(rng.random()),
             datetime(2024, 1, rng.randrange(1, 28))) for k in range(500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen timestamp").repartition(7)
    index = warc.write_archives(pages, new_run_dir(spark, "test"), F.col("seen"))
    keys = [(row.url_key, row.captured, row.page_id) for row in index.withColumn("part", F.input_file_name())
            .orderBy("part", F.monotonically_increasing_id()).collect()]
    assert keys == sorted(keys) and len(keys) == 500
    assert {key for key, *_ in keys} == {"org,b)/", "org,b,a)/x", "com,c)"}


def test_loser_tree_merges_any_number_of_streams():
    rng = random.Random(9)
    for size in range(12):
        streams = [sorted((rng.randrange(9), k, j) for j in range(rng.randrange(6))) for k in range(size)]
        assert list(warc.LoserTree([iter(stream) for stream in streams])) == sorted(sum(streams, []))


def test_folders_in_s3_have_arrows_name():
    assert [arrow_name(folder) for folder in ("s3a://bucket/a", "s3n://b", "s3://b/s3a://", "hdfs://host/a", "/a")] == [
        "s3://bucket/a", "s3://b", "s3://b/s3a://", "hdfs://host/a", "/a"]
