"""From raw documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, tables_dir) over the documents that the
one before it left. `run` applies them to the table `documents` and keeps what
each stage returns as Parquet in the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import bpe, language, mixing, secrets, similar
from tradelens.session import new_workspace

# Sources in order of name are wanted in these proportions, again and again.
WEIGHTS = (5, 2, 1)


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; those that are null or have no letters go."""
    found = language.identify_language(docs, language.learn_languages(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents that share most five-word sequences, the one of smallest id."""
    classes = similar.similar_texts(docs, similarity=0.8, n=5)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    redacted = secrets.redact_secrets(docs, secrets.learn_formats(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def in_proportion(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and those of heavy sources again, up to half as many words more."""
    return mixing.mix_documents(docs, WEIGHTS, share=1.5, most=2.0, least=1.0)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, by the rank file in the folder that TOKENIZER_DIR names."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode_texts(docs, rank_file).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", in_proportion),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
