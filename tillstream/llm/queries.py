"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (html_text, language_model, mixing, ngram_join, packing, pieces, ranked_search, token_counts,
                            top_k, toxicity, vector_duplicates, warc)
from tillstream.llm.arrow import read_table


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     vocabulary("byte_bpe_50k.json"), limit=512)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return pieces.encode_pieces(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of the sources by weight 5, 2, 1."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    out = warc.archive_folder(spark)
    files = warc.write_archives(read_table(spark, folder, "pages"), out)
    found = warc.read_archives(files, out, payloads=False)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def _remainder(column: str, divisor: int):
    """The CRC-32 of an id as text, modulo a divisor: a split that never changes."""
    return F.crc32(F.col(column).cast("string")) % divisor


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from labels outside a held-out fifth."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels.where(_remainder("doc_id", 5) != 0))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learnt from all but a held-out seventh."""
    documents = read_table(spark, folder, "documents")
    model, counts = language_model.fit_language_model(
        documents.where(_remainder("doc_id", 7) != 2).select("text"))
    return language_model.score_texts(documents, model, counts).select(
        "doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth of them."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_k.top_products(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vector_duplicates.link_vectors(read_table(spark, folder, "embeddings"), least=0.95)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word n-grams."""
    return ngram_join.link_texts(read_table(spark, folder, "documents"), n=4, percent=85)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    pieces_of = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces_of.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
