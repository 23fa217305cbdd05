"""Turn a folder of raw documents into packed training sequences.

Stages, in order: drop toxic documents, keep one document of each group of
near duplicates, repeat or thin out sources to their target weights, and pack
what is left into sequences. Every stage gets the table its predecessor wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebridge.llm import sequence_packing, simhash, source_mixing, toxicity
from codebridge.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the toxicity classifier scores under 0.5; all of them if the labels can't tell toxic from clean."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.weights:
        return docs
    # The score replaces a column of that name, so all columns are set aside first.
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    return toxicity.score(rows, model).where(F.col("score") < 0.5).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group whose fingerprints link at 4 or fewer differing bits.

    Ids may be missing or shared by different texts, so rows are told apart by a number of their own.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("number"))
    rows = stage(rows, "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), "document.text"), shingle_words=4, max_distance=4)
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "document.doc_id"), "number")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number"))
    kept = members.groupBy("component_id").agg(least.alias("least")).select("least.number")
    return rows.join(kept, "number", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    mixed = source_mixing.mix(rows, weights=(5, 2, 1), share=1.5, most_epochs=2)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack(docs, tokenizer_file, capacity=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
