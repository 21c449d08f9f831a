"""Split documents into shards of near equal bytes with a k-d tree over their metadata.

Every node splits at the weighted median along its widest dimension.  Medians come from distributed
histograms, refined inside the middle bin until the halves are close to equal; the driver keeps one cut
per node.  Equal texts take one place in the tree, so copies stay together unless they hold so much of
a node that a cut must run through them; then hashes of their ids part them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import staged
from tally.sources.files import read_table

BITS, STEP_BITS, TEXT_BITS, ID_BITS = 60, 12, 20, 24
TOLERANCE, COPIES_TOLERANCE = 0.001, 0.01
DIMENSIONS = ("by_source", "by_lang", "by_length")


class Node(NamedTuple):
    """A node to split along ``dimension``, where its keys run from ``low`` to ``high``."""

    dimension: str
    size: int
    low: int
    high: int


def _large_nodes(rows: DataFrame, target: float) -> dict[int, Node]:
    """Nodes above the target, with their widest dimension; rows that are equal throughout can't be parted."""
    ends = [f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
    sizes = rows.groupBy("node").agg(F.sum("size").alias("size"), *ends).filter(F.col("size") > target)
    place = lambda key: key >> (TEXT_BITS + ID_BITS)
    large = {}
    for n in sizes.collect():
        widest = max(DIMENSIONS, key=lambda d: place(n[f"high_{d}"]) - place(n[f"low_{d}"]))
        if n[f"low_{widest}"] < n[f"high_{widest}"]:
            large[n.node] = Node(widest, n["size"], n[f"low_{widest}"], n[f"high_{widest}"])
    return large


def _with_nodes(rows: DataFrame, values: list[tuple], schema: str, how: str) -> DataFrame:
    """Rows with values of their node and their ``key`` along its dimension; there is one value row per node, so it is broadcast."""
    known = rows.sparkSession.createDataFrame(values, f"node bigint, dimension string, {schema}")
    key = F.coalesce(*(F.when(F.col("dimension") == d, F.col(d)) for d in DIMENSIONS))
    return rows.join(F.broadcast(known), "node", how).withColumn("key", key)


def _medians(rows: DataFrame, nodes: dict[int, Node]) -> dict[int, int]:
    """For every node, the key at which the sizes of its rows are halved, up to a tolerance."""
    open_bins, cuts = dict.fromkeys(nodes, (0, 0)), {}
    for shift in range(BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_bins:
            break
        above = shift + STEP_BITS
        values = [(n, nodes[n].dimension, nodes[n].size, start >> above, below) for n, (start, below) in open_bins.items()]
        inside = _with_nodes(rows, values, "total bigint, start bigint, below bigint", "inner").filter(F.shiftright("key", above) == F.col("start"))
        bins = inside.groupBy("node", "total", "below", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size"))
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        middle = bins.withColumn("upto", upto).filter("2 * upto >= total").groupBy("node").agg(F.min(F.struct("bin", "size", "upto")).alias("bin"))
        for n, (place, size, upto) in middle.collect():
            total = nodes[n].size
            if size <= (COPIES_TOLERANCE if shift == ID_BITS else TOLERANCE) * total or not shift:
                nearer = abs(2 * upto - total) < abs(2 * (upto - size) - total)
                cuts[n] = min(max((place + nearer) << shift, nodes[n].low + 1), nodes[n].high)
                del open_bins[n]
            else:
                open_bins[n] = (place << shift, upto - size)
    return cuts


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without bringing a shard together."""
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(width)))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    return (
        dealt.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "bucket"])
        .withColumn("slot", (F.col("before") + F.col("place")).cast("bigint"))
        .drop("bucket", "before", "place")
    )


def _placed(docs: DataFrame) -> DataFrame:
    """Size, checksum and keys of every document; equal texts share the smallest source and language among them."""
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        ),
        "sizes",
    )
    copies = rows.groupBy("text_hash").agg(F.count("*").alias("n"), F.min("source").alias("one_source"), F.min("lang").alias("one_lang"))
    copies = staged(copies.filter("n > 1").drop("n"), "copies")
    hashed = lambda value, bits: value.bitwiseAND(F.lit((1 << bits) - 1))
    tie = F.shiftleft(hashed(F.col("text_hash"), TEXT_BITS), ID_BITS) + hashed(F.xxhash64("doc_id"), ID_BITS)
    places = (
        F.crc32(F.coalesce("one_source", "source")) % 65536,
        F.crc32(F.coalesce("one_lang", "lang")) % 65536,
        F.least(F.log2("size") * 1638, F.lit(65535)),
    )
    keys = (
        (F.shiftleft(place.cast("bigint"), TEXT_BITS + ID_BITS) + tie).alias(name) for name, place in zip(DIMENSIONS, places)
    )
    return staged(
        rows.join(copies, "text_hash", "left").select("doc_id", "size", "text_crc32", *keys, F.lit(1).cast("bigint").alias("node")), "keys"
    )


def shard_documents(docs: DataFrame, target_bytes: int | None = None, depth: int = 4) -> DataFrame:
    """Deal documents into shards of near equal bytes.

    With ``target_bytes``, shards split until each holds that or less, or nothing but copies of one row.  Without it
    there are at most ``2 ** depth`` shards.  The dimensions are ``source``, ``lang`` and text length.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus 1; null counts as empty), ``text_crc32``, ``shard`` and ``slot`` (from 0
    in every shard), one row per row of ``docs``; repeated rows each have a slot.
    """
    rows = _placed(docs)
    target = target_bytes or 1.5 * (rows.agg(F.sum("size")).first()[0] or 0) / 2**depth
    level = 0
    while target_bytes or level < depth:
        nodes = _large_nodes(rows, target)
        if not nodes:
            break
        cuts = [(n, nodes[n].dimension, cut) for n, cut in _medians(rows, nodes).items()]
        child = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + (F.col("key") >= F.col("cut")).cast("int"))
        rows = staged(_with_nodes(rows, cuts, "cut bigint", "left").withColumn("node", child).drop("dimension", "cut", "key"), "nodes")
        level += 1
    leaves = sorted(n.node for n in rows.select("node").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(leaves, range(len(leaves)))), "node bigint, shard int")
    return _slots(rows.join(F.broadcast(numbers), "node").select("doc_id", "size", "text_crc32", "shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
