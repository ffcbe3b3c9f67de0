"""Jobs over a folder of tables: each takes (spark, root) and returns a DataFrame with one row per input row.

Texts and arrays can be large, so the jobs return counts and SHA-256 digests
of them; the operators they call return the values themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, licences, main_text, personal_data, perspectives, phrases, repeated_text, sentencepiece_bpe, sharding, similar_vectors, simhash, toxicity
from tessera.session import ship_package

TEXTS_PER_BATCH = 1_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Send this package to the Python workers, and hand them texts, which can be long, in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def piece_vocabulary(folder: str | None = None) -> sentencepiece_bpe.Vocabulary:
    """Vocabulary of piece_bpe_32k.model in `folder`, by default $TOKENIZER_DIR."""
    return sentencepiece_bpe.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    prepare(spark)
    return sentencepiece_bpe.encode_documents(table(spark, root, "documents"), piece_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """A quarter of all ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model trained on the labelled documents that aren't held out."""
    return toxicity.train_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    prepare(spark)
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(docs, table(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document shares with passages of the benchmark, and whether they make it contaminated."""
    prepare(spark)
    found = decontamination.find_contamination(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document's personal data by exact patterns, and all its spans as kind:start:end."""
    prepare(spark)
    docs = table(spark, root, "documents").select("doc_id", "text")
    field = personal_data.train_field(docs)
    found = docs.select("doc_id", personal_data.personal_data_spans(F.col("text"), field).alias("found")).select("doc_id", "found.*")
    order = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: Column) -> Column:
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), digest(joined(F.col("exact"))).alias("base_sha256"), joined(F.concat("exact", "added")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    prepare(spark)
    pages = table(spark, root, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    prepare(spark)
    groups = simhash.simhash_groups(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licence sentences and licences of every document."""
    return licences.find_licences(table(spark, root, "documents"))


def rotated_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return perspectives.rotate_perspectives(table(spark, root, "conversations"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the text that smaller document ids hold too."""
    prepare(spark)
    found = repeated_text.remove_repeated_text(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    prepare(spark)
    return similar_vectors.link_similar_vectors(table(spark, root, "embeddings"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the sources mixed alike in eight shards of equal length."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, root, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    prepare(spark)
    return phrases.mine_phrases(table(spark, root, "documents"))
