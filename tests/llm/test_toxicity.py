import os

from pyspark.sql import functions as F

from tally.llm.toxicity import score_toxicity


def test_held_out_documents_are_told_apart(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    known = labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 0)
    chain = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    scores = score_toxicity(read("documents"), known, chain).join(labels.join(known, "doc_id", "left_anti"), "doc_id")
    shares = dict(scores.groupBy("toxic").agg(F.avg((F.col("toxic_score") >= 0.5).cast("int"))).collect())
    assert shares[1] > 0.75 and shares[0] < 0.02


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b", 1)], "doc_id bigint, text string, toxic int")
    labels = spark.createDataFrame([(2, 1), (3, None), (None, 0)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        got = score_toxicity(docs, known, {"toxic": F.col("toxic") == 1}).collect()
        assert len(got) == 3 and all(0 <= r.toxic_score <= 1 for r in got)
