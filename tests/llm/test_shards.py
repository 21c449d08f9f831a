import os
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tally.llm.shards import shard_documents


def test_even_shards_with_gapless_slots(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    hot = docs.limit(1).select("text", "lang", "source").crossJoin(spark.range(10**6, 10**6 + 400).toDF("doc_id"))
    docs = docs.unionByName(hot, allowMissingColumns=True).withColumn("shard", F.lit("clash"))
    texts = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        texts[r.doc_id].append((r.text or "").encode())
    shards = defaultdict(list)
    for r in shard_documents(docs).collect():
        assert (r.size, r.text_crc32) in [(len(t) + 1, zlib.crc32(t)) for t in texts[r.doc_id]]
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(16)) and sum(map(len, shards.values())) == sum(map(len, texts.values()))
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert max(sizes) < 1.15 * min(sizes)


def test_tiny_tables(spark):
    schema = "doc_id bigint, text string, lang string, source string"
    assert shard_documents(spark.createDataFrame([], schema)).count() == 0
    got = shard_documents(spark.createDataFrame([(None, None, None, None), (1, "a", None, "s")], schema)).collect()
    assert len(got) == 2 and all(0 <= r.shard < 16 for r in got)


def test_every_shard_meets_the_target_and_copies_stay_together(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang", "source")
    again = docs.select(F.col("doc_id") + 10**6, "text", F.lit("xx"), F.concat(F.lit("other-"), "source")).toDF(*docs.columns)
    rows = shard_documents(docs.union(again)).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[r.text_crc32, r.size].add(r.shard)
    assert len({r.shard for r in rows}) == 16
    assert sum(len(s) > 1 for s in shards.values()) <= 15

    target, held = 5000, defaultdict(list)
    for r in shard_documents(docs, target_bytes=target).collect():
        held[r.shard].append(r.size)
    assert sorted(held) == list(range(len(held))) and len(held) > 16
    assert all(sum(sizes) <= target or len(sizes) == 1 for sizes in held.values())


def test_equal_rows_above_the_target(spark):
    docs = spark.createDataFrame([(1, "same text", "en", "s")] * 20 + [(2, "b", "en", "s")], "doc_id bigint, text string, lang string, source string")
    assert sorted(r.slot for r in shard_documents(docs, target_bytes=30).collect() if r.doc_id == 1) == list(range(20))
