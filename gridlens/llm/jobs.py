"""Jobs over the corpus tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bpe import decode, encode
from gridlens.llm.decontamination import benchmark_leaks
from gridlens.llm.language_id import identify_language, train_language_filters
from gridlens.llm.lattice_lm import score_documents
from gridlens.llm.license_scan import scan_licenses, train_license_model
from gridlens.llm.metric_tree import top_inner_products
from gridlens.llm.near_duplicates import near_duplicates
from gridlens.llm.quality import score_quality, train_quality_model
from gridlens.llm.surrogates import replace_personal_data
from gridlens.llm.token_files import read_token_files, write_token_files
from gridlens.llm.warc import read_archives, write_archives


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, one row per document."""
    return near_duplicates(table(spark, base_dir, "documents"), shingle=3, similarity=0.85)


def held_out(parts: int, which: int = 2) -> Column:
    """Whether a document is kept from training: one of ``parts`` by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == which


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those with a label."""
    docs = table(spark, base_dir, "documents")
    filters = train_language_filters(docs.where(~held_out(4)))
    found = identify_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and how much of it they hold."""
    return benchmark_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def surrogate_key() -> str:
    """``SURROGATE_KEY`` of the environment; without it a new random key, so that nobody can compute the surrogates again."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex()


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    return replace_personal_data(table(spark, base_dir, "documents"), key or surrogate_key()).select("doc_id", "text", "n_replaced")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them, beside add-one word frequencies."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = table(spark, base_dir, "documents").withColumn("held_out", held_out(7))
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_documents(docs, "not held_out", vocabulary).withColumn("held_out", held_out(7)).select(columns)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    return read_archives(write_archives(table(spark, base_dir, "pages")))


def most_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = table(spark, base_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_token_files(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as files of token ids and list the documents that the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, base_dir, "documents"), tokenizer, end_id=2))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of each document, with the families they name."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_licenses(docs, train_license_model(docs))
    return found.select("doc_id", F.array_sort(F.array_distinct("licenses.family")).alias("families"), "licenses")


def document_quality(spark: SparkSession, base_dir: str, most: int = 6000, threshold: float = 0.3) -> DataFrame:
    """Quality of each document, learned from at most ``most`` documents labelled good and as many unlabelled ones.

    A fifth of the documents takes no part in training.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    seen = docs.where(~held_out(5, 0))
    good = table(spark, base_dir, "labels").where("quality = 1").where(~held_out(5, 0)).select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id")).limit(most)
    model = train_quality_model(seen.join(F.broadcast(good), "doc_id", "left_semi"), seen, most=most)
    return score_quality(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
