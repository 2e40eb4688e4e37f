"""The whole corpus pipeline, and operators on documents whose columns have clashing names.
All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm.decontaminate import find_benchmark_items
from stratum.llm.mixing import mix_sources
from stratum.llm.passages import remove_repeated_passages
from tests.llm.test_corpus import frame, prose

ITEM = "which of these made up questions was part of the benchmark"


@pytest.fixture()
def corpus(spark, workdir):
    rng = random.Random(21)
    shared, rest = (" ".join(prose(rng, n)) for n in (60, 90))
    texts = {i: " ".join(prose(rng, 90)) for i in range(120)}
    texts |= {i: texts[i] + " zurkle vomplet" * 3 for i in range(0, 120, 6)}  # toxic, in invented words
    texts |= {201: texts[1], 202: f"{texts[2]} {shared}", 203: f"{shared} {rest}", 204: f"{texts[4]} {ITEM}", 205: None, 206: ""}
    frame(spark, texts.items()).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3)).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir, texts


@pytest.mark.parametrize("items", [[(1, ITEM)], []])
def test_pipeline(spark, corpus, items):
    root, texts = corpus
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), name)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert docs.columns == spark.read.parquet(f"{root}/documents.parquet").columns
    assert {i for i in range(120) if i not in kept["toxicity"]} == set(range(0, 120, 6))
    assert 201 not in kept["simhash_near_dedup"] and 1 in kept["simhash_near_dedup"]
    assert len(kept["substring_dedup"][203].split()) == 90
    assert (204 in kept["benchmark_decontamination"]) == (not items)
    assert kept["source_mixing"] and set(kept["source_mixing"]) <= set(kept["benchmark_decontamination"])
    assert corpus_pipeline.run(spark, root).count() == docs.count()


def test_near_copies_go_without_moving_the_other_texts(spark):
    rng = random.Random(22)
    texts = [" ".join(prose(rng, 60)) for _ in range(40)]
    rows = [(i, texts[i % 40]) for i in range(48)] + [(3, texts[3]), (None, texts[5]), (None, None), (None, None)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    docs = docs.withColumn("part", F.spark_partition_id())
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in found if r.text) == [(False, i, t) for i, t in enumerate(texts)]
    assert [r.doc_id for r in found if r.text is None] == [None]
    assert all(r.now == r.part for r in found if r.text and r.doc_id != 3)


def test_short_and_missing_benchmark_items(spark):
    docs = frame(spark, [(1, "a text with an a in it"), (2, None)])
    for rows in ([], [(1, "a")], [(1, None), (2, " ")]):
        found = find_benchmark_items(docs, spark.createDataFrame(rows, "item_id long, text string"))
        assert found.collect() == [] and found.columns[:2] == ["doc_id", "item_id"]
    assert find_benchmark_items(docs, spark.createDataFrame([(1, "a text")], "item_id long, text string"), min_chars=5).count() == 1


@pytest.mark.parametrize("operator,output", [(mix_sources, "mix"), (remove_repeated_passages, "kept")])
def test_clashing_columns_stay(spark, operator, output):
    names = ["_size", "source_size", "target", "_source", "_text", "_doc", "_row", "_starts", "_appeal", "copies", "a.b"]
    docs = frame(spark, [(1, "one two"), (1, "one two"), (None, None)])
    more = docs.withColumns({n: F.lit(n) for n in names})
    found = operator(more)
    assert found.columns == [*more.columns, output]
    assert all(r[n] == n for r in found.collect() for n in names)
    assert sorted(map(str, found.select(output).collect())) == sorted(map(str, operator(docs).select(output).collect()))
