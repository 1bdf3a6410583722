"""The corpus operators over the stored tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope.llm import exact, language, lines, mixing, neighbours, packing, quality, resampling, rules, scoring, simhash
from heartscope.llm.common import documents, held_out
from heartscope.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the boilerplate lines that five or more sources share."""
    return lines.without_boilerplate(documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the document that stays."""
    return exact.exact_duplicates(documents(spark, data_dir))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document's words are to a network trained on the whole corpus."""
    docs = documents(spark, data_dir)
    return scoring.pseudo_likelihood(docs, scoring.fit(docs))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048."""
    return packing.packed(documents(spark, data_dir), tokenizer_file())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality; a fifth of the labels is held out from learning."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held = held_out(F.col("doc_id"), 5, 0)
    model = quality.fit(docs, labels.filter(~held))
    return docs.select("doc_id", held.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of the known languages is held out from learning."""
    docs = documents(spark, data_dir)
    held = held_out(F.col("doc_id"), 3, 1)
    found = docs.select("doc_id", held.alias("held_out"),
                        language.language(F.col("text"), language.fit(docs.filter(~held))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when in training; in training order."""
    return mixing.schedule(documents(spark, data_dir).select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies",
        "positions")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of each document."""
    return rules.quality_rules(documents(spark, data_dir))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much they read like the benchmark's texts."""
    return resampling.resampled(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
