"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. All but the last
return the columns of the documents table; mixing adds each row's training position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope.llm import language, lines, mixing, packing, simhash
from heartscope.llm.common import documents, whole_row
from heartscope.llm.queries import tokenizer_file
from heartscope.session import table_path

#: Column with a row's training position; underscores are added where the documents have one of that name.
POSITION = "position"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in a language; those without a letter go. ``lang`` is filled in where it is missing.

    If no document's language is known, there is nothing to fill in.
    """
    prototypes = language.fit(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.language(F.col("text"), prototypes).alias("found")
    kept = docs.select(whole_row(docs).alias("row"), found).filter(F.col("found.lang") != language.UNKNOWN)
    return kept.select(*[F.coalesce("row.lang", "found.lang").alias(c) if c == "lang" else F.col(f"row.`{c}`")
                         for c in docs.columns])


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that five or more sources share, but for one occurrence each."""
    cleaned = lines.without_boilerplate(docs)
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`")
                            for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order documents so that sources meet their weights over training."""
    taken = {c.lower() for c in docs.columns}
    name = POSITION
    while name in taken:
        name += "_"
    return mixing.curriculum(docs, position_col=name)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens, numbered in training order."""
    # The mix adds its column last.
    return packing.packed(docs, tokenizer_file(), order_col=docs.columns[-1])


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("source mixing", source_mixture),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of one folder; each stage's result is a Parquet table in a new folder of the output root."""
    docs, name = documents(spark, data_dir), f"corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = table_path(spark, data_dir, f"{name}/{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
