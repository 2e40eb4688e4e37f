"""Prepare a training corpus: drop toxic documents and near copies, cut repeated
passages, drop benchmark leaks, and mix the sources.

Each stage takes ``(spark, docs, sf_dir)`` and returns documents with the same columns.
``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.decontaminate import find_benchmark_items
from stratum.llm.mixing import mix_sources
from stratum.llm.passages import remove_repeated_passages
from stratum.llm.simhash import fingerprint, near_duplicate_classes
from stratum.llm.tables import broadcast_if_small, stored
from stratum.llm.toxicity import fit_from_labels, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.7 or more, by a model learned from all labels."""
    model = fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(docs, model) < 0.7)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that of the smallest ``doc_id``, or
    one without ``doc_id`` if no other is in the group.

    Rows are told apart by ``doc_id`` and text, so different texts may share a ``doc_id``.
    """
    key = F.xxhash64("doc_id", "text")
    prints = stored(docs.select("doc_id", key.alias("row"), fingerprint("text", 3).alias("fingerprint")), "row-fingerprints")
    groups = near_duplicate_classes(prints.select(F.col("row").alias("doc_id"), "fingerprint"), max_bits=3)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    firsts = prints.groupBy("fingerprint").agg(first).join(groups, "fingerprint").select("component_id", "first.*")
    kept = firsts.groupBy("component_id").agg(first).select("first.row", F.lit(True).alias("kept"))
    # The keys of rows to drop, and of equal rows of which one stays, go to the texts: most texts needn't be moved.
    counts = prints.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    listed = stored(counts.join(kept, "row", "left").where("kept is null or copies > 1").select("row", "kept"), "near-copies")
    packed = docs.select(key.alias("row"), F.struct("*").alias("doc"))
    single = packed.join(broadcast_if_small(listed.select("row"), 1_000_000), "row", "left_anti")
    equal = packed.join(broadcast_if_small(listed.where("kept").select("row"), 1_000_000), "row", "left_semi")
    return single.unionAll(equal.dropDuplicates(["row"])).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents of which
    nothing is left go. Other texts stay as they are."""
    found = remove_repeated_passages(docs, window=50, output="_kept").where("_kept.n_removed = 0 or _kept.n_removed < _kept.n_words")
    text = F.when(F.col("_kept.n_removed") > 0, F.col("_kept.text")).otherwise(F.col("text"))
    chars = F.when(F.col("_kept.n_removed") > 0, F.length("_kept.text")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": chars.cast(docs.schema["n_chars"].dataType)}).drop("_kept")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or with few edits."""
    key = F.xxhash64("doc_id", "text")
    hits = find_benchmark_items(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = hits.select(F.col("doc_id").alias("row")).distinct()
    return docs.select(key.alias("row"), F.struct("*").alias("doc")).join(broadcast_if_small(leaks), "row", "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have the weights 5, 2, 1 in turn."""
    mixed = mix_sources(docs, weights=(5, 2, 1), max_repeats=3, output="_mix").where("_mix.copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).drop("_mix", "_copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
