"""From raw documents to token ids of a clean training corpus, in five stages.

Every stage takes the documents that the one before kept; its result is written to the shared
folder and read back, so a lost executor costs one stage's task at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bpe import encode
from gridlens.llm.decontamination import benchmark_leaks
from gridlens.llm.jobs import surrogate_key
from gridlens.llm.language_id import identify_language, train_language_filters
from gridlens.llm.near_duplicates import near_duplicates
from gridlens.llm.shared import stored
from gridlens.llm.surrogates import replace_personal_data


#: Share of a text's letter sequences that its language must know.
LEAST_KNOWN = 0.05


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language and fill in missing language labels.

    These are null, without letters, or of letter sequences that no labelled language uses.  Without any
    label there is nothing to compare with: all texts with letters stay, unlabelled.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, filters).where(F.col("known_share") >= LEAST_KNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pseudonymised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets; see :func:`~gridlens.llm.jobs.surrogate_key` for the key."""
    replaced = replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("personal data", pseudonymised),
    ("byte-pair encoding", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
