"""Cleaning a text corpus into training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  All but
the last return the columns of ``documents``, so that what one stage keeps is
the next one's input.  ``run`` stores each stage's result in the shared
checkpoint folder, which cuts the lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvigil.llm.jobs import tokenizer_file
from shopvigil.llm.language_id import UNKNOWN, identify_languages, train
from shopvigil.llm.minhash_dedup import near_duplicates
from shopvigil.llm.packing import pack_documents
from shopvigil.llm.quality_rules import judge_quality
from shopvigil.llm.substring_dedup import drop_repeated_passages
from shopvigil.session import scratch_path

#: Words of a passage that stays in the first document only.
PASSAGE_WORDS = 50
#: Least share of a text's letters in its main language.
MAIN_LANGUAGE = 0.5


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents mostly in one known language; those without a label get it.

    The languages are learned from the labelled documents.  Without any, no
    language is known and nothing is dropped.
    """
    model = train(docs)
    if not model.languages:
        return docs
    judged = identify_languages(docs, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE))
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each id."""
    copies = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    # Rows without an id are only copies of each other if their texts are equal.
    kept = kept.withColumn("_text", F.when(F.col("doc_id").isNull(), F.sha2("text", 256)))
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out long passages that an earlier document has; emptied documents go."""
    cut = drop_repeated_passages(docs, window=PASSAGE_WORDS)
    cut = cut.where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
