"""Corpus queries: each takes a Spark session and the folder of input tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
Each function reads its table whole and returns one row for each document,
vector found or page.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import bpe, codes, language, mixing, neighbours, passages, quality, secrets, similar, urls, warc
from tradelens.llm.samples import checkpointed, crc_of

# Sites and sections that are always or never wanted.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name every text's language; a quarter of the documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(crc_of("doc_id"), F.lit(4)) == 2
    model = language.learn_languages(documents, use=~held_out)
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text's quality; a fifth of the labels is held out from learning."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(crc_of("doc_id"), F.lit(5)) == 0
    model = quality.learn_quality(documents, _table(spark, tables_dir, "labels"), use=~held_out)
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources at weights 5, 2 and 1 in turn, to one and a half times the corpus.

    `taken` is the number of words that the mix takes of the document, repeats counted.
    """
    documents = _table(spark, tables_dir, "documents")
    sizes = checkpointed(documents.select("doc_id", "source", mixing.word_count("text").alias("size")))
    targets = checkpointed(mixing.source_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0))
    taken = mixing.words_taken(mixing.mix_sources(sizes, targets))
    return taken.select("doc_id", "size", "source", "source_size", "target", "taken")


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every text with a published byte-level BPE, decode the ids, and give digests of both.

    `rank_file` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), rank_file)
    decoded = bpe.decode_ids(encoded.drop("text"), rank_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, keys and other credentials in every text, as kind:start:end in code points."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(documents, secrets.learn_formats(documents))

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    stated = F.filter("secrets", lambda s: s["kind"] != secrets.FORMAT)
    return found.select(
        "doc_id", *map(number, secrets.KINDS[:3]),
        F.sha2(joined(stated).cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in web archives, equal pages once, and list the records read back from them."""
    pages = warc.choose_revisits(_table(spark, tables_dir, "pages"), least_bytes=1000)
    folder = warc.new_archive_folder(spark)
    written = checkpointed(warc.write_archives(pages, folder, dt.datetime.now(dt.timezone.utc)))
    records = warc.read_archives(written, keep_payload=False)

    def page(record_id: str):
        return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri", "digest_ok")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove words in windows of 20 that also start earlier in the corpus; give a digest of what is left."""
    cleaned = passages.remove_repeats(_table(spark, tables_dir, "documents"), window=20, digest=True)
    return cleaned.withColumnRenamed("kept", "kept_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest of all vectors for every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share 80% or more of their five-word sequences, and count each one's links."""
    return similar.similar_texts(_table(spark, tables_dir, "documents"), similarity=0.8, n=5)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every vector a code of eight parts, with the error it makes and that of all vectors of its label."""
    return codes.compress_vectors(_table(spark, tables_dir, "embeddings")).drop("label")
