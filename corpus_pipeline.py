"""A corpus from raw documents to token ids, in stages.

Each stage takes (spark, documents, tables folder) and works on all that the
stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import mixing, ngram_join, pieces, toxicity
from tillstream.llm.arrow import read_table
from tillstream.llm.queries import vocabulary
from tillstream.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a classifier learnt from the labelled ones does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 of 100 five-word n-grams, keep the one with the smallest id."""
    groups = ngram_join.link_texts(docs, n=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh the sources 5, 2, 1 in turn, repeating documents or leaving some out.

    A document that its source's budget cuts enters whole if more than half of
    it was taken. Documents without words have nothing to give and leave. Rows
    with the same id and number of words enter equally often.
    """
    plan = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id"), F.col("size").alias("words")).agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times")).where("times > 0")
    rows = docs.select(F.struct("*").alias("row"), mixing.count_words(F.col("text")).alias("size"))
    return (rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("size") == F.col("words")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids that decode to its text.

    Workers remember few words, since later runs in the session need their memory.
    """
    return pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), memo=150_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram join", keep_one_of_each_group),
    ("mixing", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{work}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
