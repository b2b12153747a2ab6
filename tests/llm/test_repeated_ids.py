"""Equal rows, and one id for several texts: what each job makes of them. All texts and data are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import plain_spans, prose
from vitrine.llm import decontamination, personal_data

MAIL = "write to jo@mail.example now"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, MAIL, "en"), (1, MAIL, "en"), (2, "or " + MAIL, "en"), (2, prose(1, 40), "en"), (3, None, None), (3, None, None), (4, prose(2, 40) + " +1 (415) 555-0100", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, CUTS string")


def test_spans_belong_to_their_text(docs):
    spans = personal_data.find_spans(docs)
    found = sorted((r["doc_id"], r["n_email"], r["spans"]) for r in personal_data.summarize(docs, spans).collect())
    at = lambda text: ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(text))
    assert found[:4] == [(1, 1, at(MAIL)), (1, 1, at(MAIL)), (2, 0, ""), (2, 1, at("or " + MAIL))] and len(found) == 7
    clean = sorted((r["doc_id"], r["text"] or "") for r in personal_data.redact(docs, spans).collect())
    assert clean[:4] == sorted([(1, "write to <email> now")] * 2 + [(2, "or write to <email> now"), (2, prose(1, 40))])
    assert personal_data.redact(docs, spans).columns == docs.columns


def test_long_runs_of_numbers_are_parted(spark):
    two = "+1 (415) 555-0100, +44 20 7946 0000, +49 30 901820 11, +33 1 70 18 99 00"
    found = set(personal_data.loose_spans("call " + two))
    assert {("phone", 5 + two.index(n), 5 + two.index(n) + len(n)) for n in two.split(", ")} <= found


def test_items_and_documents_that_share_an_id_are_all_searched(spark):
    items = [" ".join(f"q{k}w{i}" for i in range(20)) for k in range(2)]
    bench = spark.createDataFrame([(7, items[0]), (7, items[1]), (8, "yes it is")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(1, 90)} {items[0]}"), (1, prose(2, 90)), (2, f"{items[1]} {prose(3, 90)}"), (2, f"{items[1]} {prose(3, 90)}")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, bench).collect()) == [(1, 7), (2, 7)]
    assert [r["item_id"] for r in decontamination.items_left_out(bench).collect()] == [8]


def test_pipeline_stages_keep_reused_ids_apart(spark, tmp_path):
    item = " ".join(f"question{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    a, b, c = prose(1, 90), prose(2, 90), prose(3, 90) + " " + item
    rows = [(5, a, "en", "x"), (5, a, "en", "x"), (5, b, "en", "y"), (6, a, "en", "x"), (6, c, "en", "z"), (7, prose(4, 90), "en", None), (8, "12 34", "en", None), (8, prose(5, 90), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    known = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert known.count() == 7 and known.columns == docs.columns
    single = corpus_pipeline.without_near_duplicates(spark, known, str(tmp_path))
    assert sorted((r["doc_id"], r["text"]) for r in single.collect()) == sorted([(5, a), (5, b), (6, c), (7, prose(4, 90)), (8, prose(5, 90))])
    clean = corpus_pipeline.without_benchmark_items(spark, single, str(tmp_path))
    assert sorted(r["doc_id"] for r in clean.collect()) == [5, 5, 7, 8] and clean.columns == docs.columns
    assert corpus_pipeline.packed(spark, corpus_pipeline.without_personal_data(spark, clean, str(tmp_path)), str(tmp_path)).count() == 4
    nothing = docs.filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
