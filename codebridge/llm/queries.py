"""The operators applied to the tables of a data folder.

Each function takes the session and the folder holding ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``labels.parquet`` and returns the
operator's result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebridge.llm import (
    embedding_duplicates,
    language_id,
    nearest_vectors,
    section_tokens,
    sequence_packing,
    simhash,
    source_mixing,
    toxicity,
    warc_archive,
)
from codebridge.workspace import new_run_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=4, max_distance=4)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside a held-out fifth."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document for a mix of 1.5 times the corpus, sources weighing 5, 2, 1 in turn."""
    mixed = source_mixing.mix(_table(spark, base_dir, "documents"), weights=(5, 2, 1), share=1.5, most_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in sequences of 4,096 tokens; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack(_table(spark, base_dir, "documents"), file, capacity=4096, end_id=1)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    pages, folder = _table(spark, base_dir, "pages"), new_run_folder(spark, "archive")
    manifest = warc_archive.write_archive(pages.select(F.col("page_id").alias("id"), "url", "html"), folder)
    return warc_archive.read_archive(manifest, folder).withColumnRenamed("id", "page_id")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth."""
    return nearest_vectors.nearest(_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates.near_duplicates(_table(spark, base_dir, "embeddings"), least_cosine=0.95)


def line_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens.token_counts(_table(spark, base_dir, "documents"), file)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the languages given outside a held-out third."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = language_id.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    judged = language_id.identify(docs.select("doc_id", "text"), trees)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
