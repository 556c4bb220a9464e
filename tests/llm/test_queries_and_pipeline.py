"""Whole results of the corpus queries against plain versions, and the pipeline stage by stage."""

import hashlib
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables_dir
from tradelens.llm import bpe, queries

WORD = re.compile("[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def test_token_digests(spark, tables, texts):
    ranks = bpe.vocabulary(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()).ranks
    known = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.token_digests(spark, tables).collect()}
    ids = {k: known.encode_ordinary(t) for k, t in texts.items()}
    assert got == {k: (len(i), digest(" ".join(map(str, i))), digest(texts[k])) for k, i in ids.items()}


def test_repeated_passages(spark, tables, texts):
    seen, wanted = set(), {}
    for k in sorted(texts):
        words = WORD.findall(texts[k])
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        wanted[k] = (len(words), len(gone), digest(" ".join(w for n, w in enumerate(words) if n not in gone)))
    rows = queries.without_repeated_passages(spark, tables).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == wanted


def test_secret_spans(spark, tables, texts):
    for row in queries.secret_spans(spark, tables).collect():
        text = texts[row["doc_id"]]
        found = [[m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        joined = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(
            (a, k, b) for k, spans in enumerate(found) for a, b in spans))
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(map(len, found))
        assert row["base_sha256"] == digest(joined)


def test_page_archives(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    holder = {}
    for page, html in pages.items():
        holder[html] = max(page, holder.get(html, page))
    rows = queries.page_archives(spark, tables).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r["page_id"]]
        again = len(html) >= 1000 and holder[html] != r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha1(html).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", holder[html]) if again else ("response", None))


def test_pipeline(spark, tmp_path):
    # All texts and credentials are made up for the test.
    english = " ".join(f"the house number {k} of the old town stands near a river" for k in range(12))
    german = " ".join(f"das Haus Nummer {k} der alten Stadt steht an einem Fluss" for k in range(12))
    secret = " and the password=hunter22 was written on the wall of that house by its owner before he left for good"
    texts = [english, english, english.replace("number 3", "number x"), german, None, "", "12 34 !", english[:300] + secret, german[:200]]
    rows = [(k, t, "de" if t and "Haus" in t else "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = docs.select("doc_id").collect()
        assert name == "tokens" or docs.columns == documents.columns
        if name == "secrets":
            assert docs.where(F.contains("text", F.lit("hunter22"))).isEmpty() and not docs.where(F.contains("text", F.lit("[secret]"))).isEmpty()
    assert {r[0] for r in kept["language"]} == {0, 1, 2, 3, 7, 8}
    assert sorted(r[0] for r in kept["near copies"]) == sorted(r[0] for r in kept["secrets"]) == [0, 3, 7, 8]
    assert {r[0] for r in kept["mixing"]} == {0, 3, 7, 8} and len(kept["tokens"]) == len(kept["mixing"])
    whole = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in whole) == sorted(r[0] for r in kept["tokens"])
    assert all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in whole)
