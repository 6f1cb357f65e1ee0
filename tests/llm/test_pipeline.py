"""Every stage of the corpus pipeline on made-up documents, with odd rows."""

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "this very line stands in all three of the near copies"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture
def benchmark(spark, tmp_path):
    items = [(1, sentence(9, 30)), (2, "river stone"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_a_line_of_near_copies_stays_once(spark, benchmark):
    words = sentence(3, 120)
    docs = table(spark, [(1, f"{words}\n{SHARED}"), (2, f"{words} x\n{SHARED}"), (3, f"{words} y\n{SHARED}"), (4, sentence(8, 90)), (5, SHARED)])
    docs = pipeline.remove_shared_lines(spark, docs, benchmark)
    left = pipeline.keep_one_of_each_group(spark, docs, benchmark).collect()
    assert "\n".join(r["text"] for r in left).count(SHARED) == 1
    assert {r["doc_id"] for r in left} == {3, 4, 5}


def test_emptied_documents_go(spark, benchmark):
    docs = table(spark, [(i, SHARED) for i in range(4)] + [(9, None), (10, " ")])
    assert [(r["doc_id"], r["n_chars"]) for r in pipeline.remove_shared_lines(spark, docs, benchmark).collect()] == [(3, len(SHARED))]


def test_short_benchmark_items_are_no_leak(spark, benchmark):
    docs = table(spark, [(1, f"a b {sentence(9, 30)} c"), (2, "by the river stone walls"), (3, None)])
    assert {r["doc_id"] for r in pipeline.remove_benchmark_leaks(spark, docs, benchmark).collect()} == {2, 3}


def test_poor_texts_go_and_good_ones_stay(spark, benchmark):
    docs = table(spark, [(1, sentence(3, 90)), (2, "# $ % " * 60), (3, None), (4, sentence(4, 9)), (1, sentence(3, 90))])
    assert [r["doc_id"] for r in pipeline.keep_good_texts(spark, docs, benchmark).collect()] == [1, 1]


@pytest.mark.parametrize("lang", ["en", "xx"])
def test_rates_thin_no_document(spark, benchmark, lang):
    docs = table(spark, [(i, sentence(i, 60)) for i in range(12)] + [(20, None)]).replace("en", lang, "lang")
    assert min(r["rate"] for r in pipeline.weigh_languages(spark, docs, benchmark).collect()) >= 1.0


def test_stages_take_an_empty_table(spark, benchmark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), benchmark).count() == 0
