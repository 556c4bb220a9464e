"""Url filters, vector codes and the dataset manifest against plain versions.

All urls, vectors and records here are made up for the tests.
"""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.llm import codes, manifest, queries, urls


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proven_by_hand(rows, received):
    """`rows` are (key, part, text); gives what prove_records returns for each key."""
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    parts, paths = {}, {}
    for row in sorted(rows, key=lambda r: r[0]):
        parts.setdefault(row[1], []).append(row)
    names, tops = sorted(parts, key=lambda p: (p is not None, (p or "").encode())), []
    for name in names:
        level = [leaf(r) for r in parts[name]]
        place = {r[0]: k for k, r in enumerate(parts[name])}
        paths |= {key: [] for key in place}
        while len(level) > 1:
            for key, at in place.items():
                first = at - at % 8
                paths[key].append((level[first:at], level[at + 1:first + 8]))
                place[key] = at // 8
            level = [digest(*level[k:k + 8]) for k in range(0, len(level), 8)]
        tops.append(level[0])
    found = {}
    for k, name in enumerate(names):
        for row in parts[name]:
            path, node = paths[row[0]] + [(tops[:k], tops[k + 1:])], leaf((*row[:2], received[row[0]]))
            for before, after in path:
                node = digest(*before, node, *after)
            found[row[0]] = (leaf(row), tops[k], digest(*tops), digest(*[n for pair in path for side in pair for n in side]), node, node == digest(*tops))
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_manifest_equals_one_worked_out_by_hand(spark, block_levels):
    sizes = {None: 9, "": 1, "en": 600, "ä": 8, "de": 65}
    rows = [(key, part, None if key % 50 == 0 else "" if key % 50 == 1 else f"Text é {key}")
            for key, part in enumerate(p for p, n in sizes.items() for _ in range(n))]
    received = {key: text.upper() if text and key % 3 == 0 else text for key, _, text in rows}
    frame = spark.createDataFrame([(*r, received[r[0]], "other") for r in rows], "id long, part string, text string, came string, leaf string")
    got = manifest.prove_records(frame, "id", ["id", "part", "text"], "part", {"text": "came"}, block_levels)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == proven_by_hand(rows, received)


def test_manifest_of_repeated_and_missing_records(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], "id long, part string")
    rows = manifest.prove_records(frame, "id", ["id", "part"], "part").collect()
    assert len(rows) == 4 and all(r["verified"] for r in rows)
    assert manifest.prove_records(frame.limit(0), "id", ["id"], "part").count() == 0


def coded_by_hand(vectors, entries, turns):
    """`vectors` maps ids to usable vectors; parts of them are quantised one by one."""
    steps = np.array([[math.floor(4096 * x) for x in vectors[k]] for k in sorted(vectors)])
    found = []
    for part in np.split(steps, 8, axis=1):
        book = part[:entries].copy()
        for turn in range(turns + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
            if turn < turns:
                for k in set(nearest.tolist()):
                    own = part[nearest == k]
                    book[k] = own.sum(axis=0) // len(own)
        found.append((nearest, far.min(axis=1), book))
    code = ["".join(f"{n[k]:02x}" for n, _, _ in found) for k in range(len(steps))]
    numbers = ",".join(str(x) for _, _, book in found for x in book.reshape(-1).tolist())
    return dict(zip(sorted(vectors), zip(code, sum(f for _, f, _ in found).tolist()), strict=True)), digest(numbers)


def test_codes_equal_those_of_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = {k: (np.round(v * 3) / 3).tolist() for k, v in enumerate(rng.normal(size=(700, 24)))}
    labels = {k: None if k % 3 == 0 else k % 2 for k in vectors}
    odd = [(1000, None, 1), (1001, [None] * 24, 1), (1002, [float("nan")] * 24, 1), (1003, [], 1), (1004, [1.0], 1)]
    rows = [(k, v, labels[k]) for k, v in vectors.items()] + odd
    got = codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")).collect()
    wanted, book = coded_by_hand(vectors, 16, 6)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == wanted
    assert {r["codebooks_sha256"] for r in got} == {book}
    for r in got:
        assert r["label_error"] == sum(e for k, (_, e) in wanted.items() if labels[k] == labels[r["vec_id"]])


def test_codes_of_few_and_huge_vectors(spark):
    frame = spark.createDataFrame([(1, [1e300, -1e300, 0.5]), (1, [0.0, 0.0, 0.0])], "vec_id long, embedding array<double>").withColumn("label", F.lit("x"))
    assert sorted(r["error"] for r in codes.compress_vectors(frame).collect()) == [0, 0]
    assert codes.compress_vectors(frame.limit(0)).collect() == []


RULES = {"net/": "block", "a.net/en/": "allow", "a.com/x": "block"}


def rule_by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = host.lower()
    fits = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_urls_by_rule(spark):
    given = [None, "", "a.net/en/1", "http://", "http://A.NET/en/1?x#y", "https://b.a.net/EN/", "x://ba.net/en/", "http://aa.com/x", "http://a.com",
             "http://a.com/xy/z", "http://a.com/xy/z", "http://net", "http://net/?q=://a.net/en/", "http://é.org/" + "p/" * 5000, "http://a.org#/x\n"]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(given)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in urls.judge_urls(pages, RULES).collect()}
    assert len(got) == len(given)
    for k, url in enumerate(given):
        row = got[k]
        assert (row["host"], row["path"], row["rule"]) == rule_by_hand(url)
        assert row["verdict"] == RULES.get(row["rule"], row["verdict"]) and row["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_sections_are_judged_by_their_labels(spark):
    rows = []
    for host in range(6):
        for k in range(300):
            section = ("news", "tags", "shop")[k % 3]
            wanted = None if k % 10 or (host == 5 and section == "tags") else section != "tags"
            rows.append((len(rows), f"http://h{host}.org/{section}/{k}-{host}", wanted))
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    got = urls.judge_urls(pages, {}, labels="good").collect()
    assert {r["template"] for r in got} == {"/news/*", "/tags/*", "/shop/*"}
    assert all((r["verdict"] == "block") == r["template"].startswith("/tags") for r in got)


def test_queries_over_given_tables(spark):
    tables = tables_dir("sf0.01")
    judged, coded = queries.page_verdicts(spark, tables), queries.vector_codes(spark, tables)
    assert judged.count() == spark.read.parquet(f"{tables}/pages.parquet").count()
    assert coded.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert coded.count() == spark.read.parquet(f"{tables}/embeddings.parquet").count()
