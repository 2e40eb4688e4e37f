"""Jobs over corpus tables. Each applies one operator to a whole table: ``(spark, root)``
jobs to the stored ``<root>/<name>.parquet``, the others to the table they are given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.chat import format_conversations, read_conversations
from stratum.llm.clusters import cluster_vectors
from stratum.llm.decontaminate import find_benchmark_items
from stratum.llm.langmodel import score_texts
from stratum.llm.language import fit_languages, identify_language
from stratum.llm.mixing import mix_sources
from stratum.llm.ngrams import crc_remainder
from stratum.llm.passages import remove_repeated_passages
from stratum.llm.runs import collapse_periodic_runs
from stratum.llm.simhash import simhash_near_duplicates
from stratum.llm.suffixes import repeated_passages
from stratum.llm.tables import stored
from stratum.llm.toxicity import fit_from_labels, toxicity_score
from stratum.llm.vectors import near_duplicate_vectors
from stratum.llm.warc import read_warc, write_warc
from stratum.session import new_work_dir
from stratum.sources.tables import read_table


def passages_shared_by_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of 50 words or more that a document shares with others, and where one match is."""
    return repeated_passages(read_table(spark, root, "documents"), min_words=50)


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = crc_remainder("doc_id", 7) == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = crc_remainder("doc_id", 3) == 1
    model = fit_from_labels(docs.where(~held_out), read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to one edit in twenty characters."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    found = near_duplicate_vectors(read_table(spark, root, "embeddings"), min_cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pages_through_warc(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    folder = new_work_dir(spark, "warc")
    write_warc(read_table(spark, root, "pages"), folder)
    return read_warc(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    held_out = crc_remainder("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    mixed = mix_sources(read_table(spark, root, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its longest stretch of words that repeat at a fixed distance, and digests
    of all such stretches and of the text that is left when each is cut to one period."""
    found = collapse_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty k-means clusters of all embeddings."""
    return cluster_vectors(read_table(spark, root, "embeddings"), clusters=40, rounds=5)


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format all conversations, store them, and sum up what is read back."""
    return read_conversations(stored(format_conversations(turns), "conversations"))
