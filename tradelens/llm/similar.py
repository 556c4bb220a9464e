"""Joining texts whose sets of word n-grams are alike, by chosen paths.

Every text gets a sketch of minima of hashed n-grams. In each run, texts are
split recursively: at a node one or two places of the sketch are sampled, and
texts with the same minimum there go on together. Like texts tend to stay
together, others part soon. Small buckets are compared one by one. In a large
one, every text is first held against a few leaders and linked to those it may be
like; what is very like a leader goes no further. A bucket whose texts are linked
already has nothing left to find. So a large group of near copies ends soon after
it is met. Once the large buckets left are cheap to compare, they are split no further.
Runs are repeated until the target recall. What was found together is then compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import slices
from tradelens.llm.hashing import Words, mixed, run_hashes
from tradelens.llm.samples import checkpointed, stored

PLACES = 64
BUCKET_ROWS, DEEPEST = 500, 6
# Large buckets are compared as they are once all their pairs are no more than this many
# times those that every text would make in a full small bucket of each run.
PAIRS_LEFT = 1.0
# Texts in a block of such a bucket. Their sketches take little room, and the larger the blocks, the
# fewer copies of a text meet others: with PAIRS_LEFT all copies are a tenth of the texts' rows at most.
SKETCH_ROWS = 5000
# Texts of a large bucket that all others there are held against.
LEADERS = 3
# A text that agrees with a leader in this share of places stays with it. What is like
# the text then still agrees with the leader in enough places to be linked to it, too.
COVERED = 0.87
BLOCK_ROWS = 1000
SKETCHED = "doc_id long, set_a long, set_b long, sketch array<int>"


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts and the offsets where each text's begin; a shorter text counts as one."""
    hashes, sizes = words.hashes(), np.diff(words.edges)
    runs = np.zeros(len(hashes), np.uint64)
    whole = run_hashes(hashes, n)
    runs[:len(whole)] = whole
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - words.edges[text]
    kept = place + n <= sizes[text]
    for k in np.flatnonzero((sizes > 0) & (sizes < n)):
        first, size = words.edges[k], sizes[k]
        kept[first], runs[first] = True, run_hashes(hashes[first:first + size], int(size))[0] + np.uint64(size)
    return mixed(runs[kept]), np.append(0, np.cumsum(kept))[words.edges]


def _sketches(n: int):
    factors = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, edges = ngram_hashes(Words.of(part.column("text")), n)
                full = np.flatnonzero(np.diff(edges))
                if not len(full):
                    continue
                # Each n-gram counts once for a text's set.
                text = np.repeat(np.arange(part.num_rows), np.diff(edges))
                order = np.lexsort((grams, text))
                grams, text = grams[order], text[order]
                once = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))
                grams, starts = grams[once], np.searchsorted(text[once], full)
                places = np.stack([np.minimum.reduceat(grams * f, starts) >> np.uint64(32) for f in factors], axis=1)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(full)),
                    pa.array(np.add.reduceat(grams, starts).view(np.int64)),
                    pa.array(np.add.reduceat(mixed(grams), starts).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, PLACES * len(full) + 1, PLACES, dtype=np.int32)),
                                             pa.array(places.astype(np.uint32).view(np.int32).reshape(-1))),
                ], names=["doc_id", "set_a", "set_b", "sketch"])
    return run


def _child(path: Column, sketch: Column, k: int = 0) -> Column:
    """The node a text goes on to by the k-th place of the sketch that is sampled at a node."""
    place = F.pmod(F.xxhash64(path, F.lit(k)), F.lit(PLACES)).cast("int")
    return F.xxhash64(path, F.lit(k), F.get(sketch, place))


def _children(path: Column, sketch: Column) -> Column:
    """The nodes a text goes on to below the first: one place is sampled, and at every other node two."""
    return F.array_compact(F.array(_child(path, sketch), F.when(F.pmod(F.xxhash64(path), F.lit(2)) == 0, _child(path, sketch, 1))))


def runs_needed(similarity: float, recall: float) -> int:
    """The runs that bring two texts of this similarity together with a chance of `recall`, however deep they are split.

    All runs share one sketch, so the chance is averaged over the places where two sketches can agree.
    """
    places = np.arange(PLACES + 1)
    chance = np.array([math.comb(PLACES, k) * similarity ** k * (1 - similarity) ** (PLACES - k) for k in range(PLACES + 1)])
    if chance[0] >= 1 - recall:
        raise ValueError(f"sketches of {PLACES} places can't find texts of similarity {similarity} with a chance of {recall}")
    together = np.ones(PLACES + 1)
    for _ in range(DEEPEST - 1):
        parted = 1 - places / PLACES * together
        together = 1 - (parted + parted ** 2) / 2
    together *= places / PLACES
    runs = 1
    while chance @ (1 - together) ** runs > 1 - recall:
        runs += 1
    return runs


def least_agreement(similarity: float) -> float:
    """In how many places the sketches of texts agree that may be so similar; four standard errors are left for chance."""
    return (similarity - 0.05 - 4 * math.sqrt(similarity * (1 - similarity) / PLACES)) * PLACES


def _led(inside: DataFrame) -> DataFrame:
    """Add `leaders`: for each text of a bucket, how many places of its sketch agree with each leader's."""
    marked = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)).alias("mark"), "doc_id", "linked", "sketch")) for k in range(LEADERS)]
    leaders = inside.groupBy("path").agg(F.array(*marked).alias("_leaders"))

    def agreement(leader: Column) -> Column:
        same = F.filter(F.zip_with("sketch", leader["sketch"], lambda x, y: x == y), lambda equal: equal)
        return F.struct(leader["doc_id"].alias("doc_id"), leader["linked"].alias("linked"), F.size(same).alias("same"))

    return inside.join(leaders, "path").withColumn("leaders", F.transform("_leaders", agreement)).drop("_leaders")


def _leader_links(near: float) -> Column:
    """Link a text to the first leader that it may be like, and that leader to the others.

    These connect the same texts as links to all leaders do. Leaders that a text is linked
    to already, if over others, are left out.
    """
    like = F.filter("leaders", lambda leader: (leader["same"] >= near) & (leader["linked"] != F.col("linked")))
    first = F.get(like, 0)["doc_id"]
    own = F.struct(F.col("doc_id").alias("a"), first.alias("b"))
    return F.when(F.size(like) > 0, F.concat(F.array(own), F.transform(
        F.slice(like, 2, LEADERS), lambda other: F.struct(first.alias("a"), other["doc_id"].alias("b")))))


def _in_blocks(level: DataFrame, large: DataFrame) -> DataFrame:
    """Buckets that stay large are cut into blocks; every two blocks of one make a bucket of their own."""
    blocks = F.ceil(F.col("count") / SKETCH_ROWS).cast("int")
    own, other = F.pmod(F.xxhash64("doc_id", F.lit(-1)), F.col("blocks")), F.col("other").cast("long")
    return (level.join(large.select("path", blocks.alias("blocks")), "path")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", F.xxhash64("path", F.least(own, other), F.greatest(own, other)).alias("path")))


def chosen_paths(sketches: DataFrame, runs: int, near: float) -> tuple[DataFrame, DataFrame | None]:
    """The buckets that texts end up in, and the groups linked on the way.

    Buckets are rows of `doc_id` and `path`, without texts that are alone there. Groups are as
    `connected` gives them, from links to leaders whose sketches agree in `near` places or more.
    """
    roots = F.sequence(F.lit(1), F.lit(runs))
    level = sketches.select("doc_id", F.explode(F.transform(
        roots, lambda r: _child(r.cast("long"), F.col("sketch")))).alias("path")).withColumn("linked", F.col("doc_id"))
    ended = groups = None
    for depth in range(1, DEEPEST + 1):
        level = stored(level)
        if depth == 1:
            affordable = PAIRS_LEFT * BUCKET_ROWS * level.count()
        sizes = level.groupBy("path").agg(F.count("*").alias("count"), F.min("linked").alias("low"), F.max("linked").alias("high")).where("low < high")
        large = checkpointed(sizes.where(F.col("count") > BUCKET_ROWS))
        here = level.join(sizes.where(F.col("count") <= BUCKET_ROWS).select("path"), "path", "left_semi").select("doc_id", "path")
        ended = here if ended is None else ended.unionByName(here)
        pairs = large.agg(F.sum(F.col("count").cast("double") * F.col("count"))).first()[0]
        if pairs is None:
            break
        if depth == DEEPEST or pairs <= affordable:
            ended = ended.unionByName(_in_blocks(level, large))
            break
        inside = level.join(large.select("path"), "path", "left_semi").join(sketches.select("doc_id", "sketch"), "doc_id")
        if LEADERS:
            # The nodes that a text goes on to take far less room than its sketch.
            inside = stored(_led(inside).withColumn("onward", _children(F.col("path"), F.col("sketch"))).drop("sketch", "path"))
            found = checkpointed(inside.select(F.explode(_leader_links(near)).alias("link")).select("link.a", "link.b").where("a != b").distinct())
            inside = inside.where(~F.exists("leaders", lambda leader: leader["same"] >= COVERED * PLACES)).select("doc_id", "linked", "onward")
            if not found.isEmpty():
                # Groups stand for all links before.
                links = found if groups is None else found.unionByName(groups.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")))
                groups = connected(links)
                inside = inside.join(groups, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("linked"), "onward")
        else:
            inside = inside.withColumn("onward", _children(F.col("path"), F.col("sketch")))
        level = inside.select("doc_id", "linked", F.explode("onward").alias("path"))
    return ended, groups


def _bucket_links(similarity: float):
    """Link the texts of each bucket that may be alike and aren't linked yet.

    A text is compared with those kept before it. One very like a kept text isn't
    kept; by the triangle inequality, what is like it is still near enough to the
    kept one. So large groups of near copies cost one comparison a text.
    """
    absorbed, near = 0.95 * PLACES, least_agreement(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, kept, ids, root, used = None, np.empty((16, PLACES), np.int32), [], {}, 0

        def find(group: int) -> int:
            while (above := root.get(group, group)) != group:
                root[group] = group = root.get(above, above)
            return group

        for batch in batches:
            links = []
            rows = zip(batch.column("path").to_numpy(), batch.column("doc_id").to_pylist(), batch.column("linked").to_pylist(),
                       batch.column("sketch").flatten().to_numpy().reshape(-1, PLACES), strict=True)
            for at, doc, group, sketch in rows:
                if at != path:
                    path, ids, root, used = at, [], {}, 0
                same = (kept[:used] == sketch).sum(axis=1)
                close = np.flatnonzero(same >= near).tolist()
                for other, its_group in map(ids.__getitem__, close):
                    if (a := find(group)) != (b := find(its_group)):
                        root[b] = a
                        links.append((doc, other))
                if not close or same.max() < absorbed:
                    if used == len(kept):
                        kept = np.concatenate([kept, np.empty_like(kept)])
                    kept[used] = sketch
                    ids.append((doc, group))
                    used += 1
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})
    return run


def connected(links: DataFrame) -> DataFrame:
    """The groups that links `a`-`b` form: each `doc_id` with the smallest one of its group as `class_id`."""
    # Both directions come from one pass, since the links may be costly to find.
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpointed(links.select(F.explode(ends).alias("link")).select("link.a", "link.b").distinct())
    labels = checkpointed(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("label")))
    while True:
        reached = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("m"))
        lower = labels.join(reached, "a").select("a", F.least("label", "m").alias("new"), "label")
        # A label is a member of the group, whose own label may be lower still.
        onward = labels.select(F.col("a").alias("new"), F.col("label").alias("further"))
        following = checkpointed(lower.join(onward, "new").select("a", F.least("new", "further").alias("new"), "label"))
        changed = not following.where("new < label").isEmpty()
        labels = following.select("a", F.col("new").alias("label"))
        if not changed:
            return labels.select(F.col("a").alias("doc_id"), F.col("label").alias("class_id"))


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, edges = ngram_hashes(Words.of(part.column("text")), n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                names = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(sets, pa.binary())], names=[*names, "grams"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), max(256, 4_000_000 // len(sets))
    for low in range(0, int(element[-1]) + 1, width):
        a, b = np.searchsorted(element, [low, low + width])
        held = np.zeros((len(sets), min(width, int(element[-1]) + 1 - low)), np.float32)
        held[owner[a:b], element[a:b] - low] = 1
        shared += held @ held.T
    return shared


def _compare(rows: list[dict], similarity: float) -> pa.RecordBatch:
    """The exact links of a block, or between two blocks.

    Gives for each linked text the number of documents it is linked to, and the
    text it was reached from, itself for the first of a group. These links are a
    spanning forest: they connect what all of them connect.
    """
    ids, links = [r["doc_id"] for r in rows], []
    if len(rows) > 1:
        sets = [np.frombuffer(r["grams"], np.uint64) for r in rows]
        sizes, copies, side = (np.array(x) for x in (list(map(len, sets)), [r["copies"] for r in rows], [r["block"] for r in rows]))
        shared = shared_counts(sets)
        alike = shared >= similarity * (sizes[:, None] + sizes[None] - shared) - 1e-6
        np.fill_diagonal(alike, False)
        if rows[0]["low"] != rows[0]["high"]:
            alike &= side[:, None] != side[None]
        left = alike.any(axis=1)
        while left.any():
            first = int(left.argmax())
            left[first] = False
            pending = [(first, first)]
            while pending:
                k, before = pending.pop()
                links.append((ids[k], int(copies[alike[k]].sum()), ids[before]))
                reached = np.flatnonzero(alike[k] & left)
                left[reached] = False
                pending += [(j, k) for j in reached]
    columns = zip(*links, strict=True) if links else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "links", "with"])


def _exact(similarity: float):
    """Rows come by group and pair of blocks; only those of one pair are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                at = row["class_id"], row["low"], row["high"]
                if at != key and rows:
                    yield _compare(rows, similarity)
                    rows = []
                key = at
                rows.append(row)
        if rows:
            yield _compare(rows, similarity)
    return run


def similar_texts(documents: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard index of `similarity` or more.

    `documents` has unique integer `doc_id` and `text`. Each row of the result has
    `class_id`, the smallest doc_id of those reached over links, and `links`, the number
    of other documents as alike as that. Texts of fewer than n words are like equal
    ones only; texts without words, null ones too, are like none. `recall` is the least
    chance that a link at the threshold is found; links found are exact.
    """
    texts = documents.select("doc_id", "text")
    sketches = checkpointed(texts.where(F.col("doc_id").isNotNull()).mapInArrow(_sketches(n), SKETCHED))
    equal = sketches.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("holder"), F.count("*").alias("copies"))
    members = sketches.select("doc_id", "set_a", "set_b").join(equal, ["set_a", "set_b"]).select("doc_id", "holder", "copies")
    holders = equal.select(F.col("holder").alias("doc_id"), "copies")
    distinct = checkpointed(sketches.join(holders, "doc_id", "left_semi").select("doc_id", "sketch"))

    buckets, led = chosen_paths(distinct, runs_needed(similarity, recall), least_agreement(similarity))
    # In order of a hash, so that a group's texts are linked to the same ones in most buckets.
    linked = distinct.withColumn("linked", F.col("doc_id")) if led is None else distinct.join(led, "doc_id", "left").select(
        "doc_id", "sketch", F.coalesce("class_id", "doc_id").alias("linked"))
    near = buckets.join(linked, "doc_id").repartition("path").sortWithinPartitions("path", F.xxhash64("doc_id", F.lit(0))).mapInArrow(
        _bucket_links(similarity), "a long, b long")
    groups = connected(near if led is None else near.unionByName(led.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))))

    # Groups are cut into blocks, and every two blocks of a group are compared in one place.
    blocks = groups.groupBy("class_id").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = (
        groups.join(blocks, "class_id").join(holders, "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    )
    sets = texts.join(placed, "doc_id").mapInArrow(
        _sets(n), "doc_id long, class_id long, blocks int, copies long, block int, grams binary")
    paired = (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    found = checkpointed(
        paired.select("class_id", "low", "high", "doc_id", "copies", "block", "grams")
        .repartition("class_id", "low", "high").sortWithinPartitions("class_id", "low", "high", "doc_id")
        .mapInArrow(_exact(similarity), "doc_id long, links long, with long"))
    counts = found.groupBy(F.col("doc_id").alias("holder")).agg(F.sum("links").alias("others"))
    classes = connected(found.select(F.col("doc_id").alias("a"), F.col("with").alias("b"))).withColumnRenamed("doc_id", "holder")
    joined = members.join(counts, "holder", "left").join(classes, "holder", "left").select(
        "doc_id", F.coalesce("class_id", "holder").alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return documents.select("doc_id").join(joined, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
