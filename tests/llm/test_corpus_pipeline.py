"""All texts, addresses and benchmark items here are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = {"en": "the of and to in that was for with his they this have from".split(), "es": "el de que y los del se las por un para con una su".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, entities int, known_key string, shared_id int"


def prose(seed, lang="en", words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "n", "ra", "st", "el"]) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", 0, 7, "k", 5) for i, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose("item", words=40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts_after(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all((r.entities, r.known_key, r.shared_id) == (7, "k", 5) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_language_judges_every_row_by_its_text(spark, benchmark):
    known = [(k, prose(k, lang), lang) for k, lang in enumerate(["en", "es"] * 60)]
    odd = [(None, prose("a"), None), (None, "12 34", None), (1, "...", "en"), (500, None, "en"), (501, "", None)]
    found = texts_after(pipeline.in_a_known_language, spark, table(spark, known + odd), benchmark)
    assert found == sorted([(i, t) for i, t, _ in known + odd[:1]], key=str)
    assert texts_after(pipeline.in_a_known_language, spark, table(spark, odd), benchmark) in ([], found[-1:])


def test_one_row_of_each_group_stays(spark, benchmark):
    near = prose(1, words=200)
    rows = [(5, near, "en"), (3, near + " end", "en"), (9, prose(2), "en"), (9, prose(2), "en"), (9, prose(2), "en"), (8, prose(3), "en")]
    rows += [(None, prose(4), "en"), (None, prose(4), "en"), (None, prose(5), "en"), (6, None, None), (7, "", None)]
    found = texts_after(pipeline.one_of_each_group, spark, table(spark, rows), benchmark)
    expected = [(3, near + " end"), (9, prose(2)), (8, prose(3)), (None, prose(4)), (None, prose(5)), (6, None), (7, "")]
    assert found == sorted(expected, key=str)


def test_benchmark_passages_go(spark, benchmark):
    leak = prose(1) + " " + prose("item", words=40)
    rows = [(1, leak, "en"), (None, leak, "en"), (None, prose(2), "en"), (2, prose(3), "en"), (2, leak, "en"), (3, None, None), (4, "", None)]
    found = texts_after(pipeline.without_benchmarks, spark, table(spark, rows), benchmark)
    assert found == sorted([(None, prose(2)), (2, prose(3)), (3, None), (4, "")], key=str)


def test_personal_data_is_masked_beside_a_column_of_the_same_name(spark, benchmark):
    rows = [(1, "write to a@b.example", "en"), (1, "write to a@b.example", "en"), (None, "none", "en"), (2, None, None)]
    found = texts_after(pipeline.without_personal_data, spark, table(spark, rows), benchmark)
    assert found == sorted([(1, "write to <EMAIL>"), (1, "write to <EMAIL>"), (None, "none"), (2, None)], key=str)


def test_stages_take_empty_tables(spark, benchmark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), benchmark).collect() == []


def test_packing_keeps_every_row(spark, benchmark):
    rows = [(1, "a", "en"), (1, "a", "en"), (None, "b", "en"), (2, None, None)]
    packed = pipeline.packed(spark, table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.length) for r in packed) == [(False, 1, 2), (False, 1, 2), (False, 2, 1), (True, None, 2)]
    assert len({(r.sequence_id, r.offset) for r in packed}) == 4
