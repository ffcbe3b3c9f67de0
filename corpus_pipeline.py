"""Prepare a document table for language-model training.

Toxic documents go, one document of each group of near copies stays,
documents that hold benchmark passages go, personal data is masked, and what
is left is encoded as token ids.  Every stage works on all that the one before
kept; stages meet in Parquet tables under spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, personal_data, sentencepiece_bpe, simhash, toxicity
from tessera.llm.components import saved
from tessera.llm.queries import piece_vocabulary, prepare, table, toxicity_model
from tessera.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, doesn't reject."""
    prepare(spark)
    model = toxicity_model(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or the first of those.

    Documents are told apart by their rows, so of repeated rows one stays, and
    an id or a missing id that stands for several texts costs none of them.
    """
    prepare(spark)
    row = max(docs.columns, key=len) + "_row"  # a name that no column has
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = simhash.simhash_groups(rows, shingle=3, max_bits=3, id_column=row).join(rows.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row))
    return rows.join(first.select(row), row, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages, or with less than one word in twenty inside them."""
    prepare(spark)
    found = decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where("NOT contaminated").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of data in place of each address and number."""
    prepare(spark)
    field = personal_data.train_field(docs)
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text"), field))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    prepare(spark)
    vocabulary = piece_vocabulary()
    encoded = docs.select("doc_id", "lang", "source", "text", sentencepiece_bpe.encode_text(F.col("text"), vocabulary).alias("ids"))
    same = sentencepiece_bpe.decode_ids(F.col("ids"), vocabulary) == F.coalesce("text", F.lit(""))
    return encoded.withColumn("decodes", same).select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = work_path(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
