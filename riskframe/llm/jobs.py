"""Jobs ``(spark, folder) -> DataFrame`` that apply the text operators to whole tables.

``folder`` holds ``documents``, ``embeddings``, ``labels``, ``benchmark`` and
``conversations``, each a Parquet file or folder.
"""

from __future__ import annotations

from hashlib import sha256
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    bpe,
    chat,
    codebooks,
    decontaminate,
    language,
    licenses,
    pseudonyms,
    repetition,
    simhash,
    toxicity,
    vector_duplicates,
)
from riskframe.session import materialize


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoded text."""
    encoded = bpe.encode_documents(read(spark, folder, "documents"), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the passage that matches it."""
    docs, benchmark = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    found = decontaminate.add_leaks(docs, benchmark, keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


# The setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.riskframe.pseudonyms.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The key that the session sets. Without one a random key is drawn, which all jobs of the
    session share: their pseudonyms are linked, those of other sessions aren't."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and where they stand."""
    docs = read(spark, folder, "documents")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), keep=["doc_id", "text"])


def remainder(parts: int) -> Column:
    """A document's part of ``parts``, by the checksum of its id; the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document is or names, and which part of the document does."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, by a model that never saw a quarter of them."""
    docs = read(spark, folder, "documents")
    model = language.learn_languages(docs.where(remainder(4) != 2))
    labelled = language.add_language(docs, model, keep=["doc_id"])
    return labelled.select(
        "doc_id",
        F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_share").alias("score"),
        "language_spans",
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labels of four fifths of all documents."""
    return toxicity.learn_toxicity(docs, read(spark, folder, "labels").where(remainder(5) != 0))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them."""
    docs = read(spark, folder, "documents")
    scored = toxicity.add_toxicity(docs, toxicity_model(spark, docs, folder), keep=["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    as_text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", as_text.alias("fingerprint"), "component_id")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document, and whether it passes the quality rules."""
    measured = repetition.add_repetition(read(spark, folder, "documents"), keep=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select("doc_id", *counts, "base_failed", "kept", "covered", "line_coverage")


def chat_digests(events: DataFrame) -> DataFrame:
    """Digests of every chat in a log of ``events``, taken from its formatted text.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the texts that a
    model learns to write.
    """
    formatted = chat.format_chats(chat.fold_events(events))
    turns = F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return chat.read_chats(formatted).select(
        "conv_id",
        F.size("messages").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 8 bytes for every embedding, and the error that it leaves, by itself and
    summed over the label."""
    rows = codebooks.to_integers(read(spark, folder, "embeddings"), keep=["vec_id", "label"])
    books = codebooks.learn_codebooks(rows)
    coded = materialize(codebooks.add_codes(rows, books), "vector-codes")
    # Written before the join, so that a label with very many rows can be split.
    totals = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    totals = materialize(totals, "label-errors")
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(totals, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates of every embedding among those with its label; one of each group is kept."""
    groups = vector_duplicates.link_vectors(read(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
