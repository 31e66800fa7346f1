"""Near-duplicate documents by order min-hash, verified by a banded alignment.

The shingles of a text are its runs of five words, each labelled with how often it occurred
before, so that repeats count. A sketch takes the few shingles with the least hashes and keeps
them in text order; two texts agree on a sketch only if they share these shingles in this order,
which follows edit similarity rather than common vocabulary. Texts that agree on one of many
sketches share a bucket.

All members of a bucket are first compared with one of them, which finds large groups of copies in
as many steps as they have members. Buckets whose members are then still in different classes
are looked at again: small ones pair by pair. In large ones the members are compared with one from
another class, again and again while that finds links, so a large family of loosely similar texts becomes
one class before its pairs are formed. What boilerplate brought together stays apart: of these, all pairs from
different classes are compared but those whose rarest common shingle already shows that they have too few in common.
A pair is linked if the shingles that an alignment of both texts matches are at least 0.8 of all
their shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.staging import Stage
from vitrine.llm.words import scramble, signed, window_hashes, word_hashes
from vitrine.sources.tables import read_source

SHINGLE = 5
SKETCHES = 30
KEPT = 5
SMALL_BUCKET = 8
# Large buckets get another hub as long as more than this share of the comparisons finds a link.
WORTHWHILE = 0.01
SIMILARITY = 0.8
# Similarity is estimated from 150 samples, so it is under this for one similar pair in 100,000 at most.
LEAST_ESTIMATE = 0.65
SLICE = 1 << 15
# An odd factor per sketch; the order of the products is a random order of the shingles.
ORDERS = scramble(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def labelled_shingles(text: str | None) -> np.ndarray:
    """Hashes of the shingles with their occurrence number; a shorter text is one shingle."""
    words = word_hashes(text)
    shingles = window_hashes(words, SHINGLE if len(words) >= SHINGLE else max(len(words), 1))
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)]
    if not new.all():
        starts = np.flatnonzero(new)
        seen = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
        shingles = shingles.copy()
        shingles[order] = ranked + scramble(seen.astype(np.uint64)) * (seen > 0).astype(np.uint64)
    return shingles


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCHES`` hash orders, the places in that order of its ``KEPT`` least shingles, in text order."""
    least = np.empty((SKETCHES, 0), np.int64)
    for start in range(0, len(shingles), SLICE):
        new = np.arange(start, min(start + SLICE, len(shingles)))
        pool = np.concatenate([least, np.broadcast_to(new, (SKETCHES, len(new)))], axis=1)
        keys = shingles[pool] if start else np.broadcast_to(shingles[new], pool.shape)
        if pool.shape[1] > KEPT:
            least = np.take_along_axis(pool, np.argpartition(keys * ORDERS, KEPT, axis=1)[:, :KEPT], axis=1)
        else:
            least = pool
    return ((shingles[np.sort(least, axis=1)] * ORDERS) >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()


def sketch_hashes(places: str = "signature") -> Column:
    """A hash for each sketch in a signature: texts agree on it if their least shingles and these' order agree."""
    kept = (F.size(places) / SKETCHES).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda number: F.xxhash64(number, F.slice(places, number * kept + 1, kept)))


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of common shingles among the least of both texts, for rows of whole signatures."""
    both = np.sort(np.concatenate([x.view(np.uint32).reshape(-1, SKETCHES, KEPT) for x in (left, right)], axis=2), axis=2)
    again = np.concatenate([np.zeros((*both.shape[:2], 1), bool), both[:, :, 1:] == both[:, :, :-1]], axis=2)
    among_least = np.cumsum(~again, axis=2) <= KEPT
    return (again & among_least).sum(axis=(1, 2)) / (SKETCHES * KEPT)


def short_parts(shingles: np.ndarray) -> np.ndarray:
    """What tells whether a text of ``KEPT`` shingles holds one with a shingle less.

    A sketch of either is all its shingles, so these two never agree on one. The shorter text has
    one part, the hash of its shingles; the longer has one for each shingle left out; others have none.
    """
    if len(shingles) == KEPT - 1:
        return window_hashes(shingles, KEPT - 1)
    left = [np.delete(shingles, place) for place in range(KEPT if len(shingles) == KEPT else 0)]
    return np.concatenate([np.empty(0, np.uint64), *(window_hashes(part, KEPT - 1) for part in left)])


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles matched by the best order-preserving alignment, as a share of all shingles.

    Texts that reach ``least`` can't be shifted against each other by more than the shingles
    they don't share, so matches outside that band are left out.
    """
    total = len(left) + len(right)
    if not len(left) or not len(right) or min(len(left), len(right)) < least * max(len(left), len(right)):
        return float(total == 0)
    _, here, there = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    band = int((1 - least) / (1 + least) * total) + 1
    inside = np.abs(here - there) <= band
    there = there[inside][np.argsort(here[inside])]
    matched = len(there)
    if matched / (total - matched) < least:
        return matched / (total - matched)
    if (np.diff(there) < 0).any():
        tails: list[int] = []
        for place in there.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        matched = len(tails)
    return matched / (total - matched)


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with the key of their text: equal texts share it, whatever their ids are."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.md5(F.encode(text, "UTF-8"))).alias("key"), text.alias("text"))


def _pairs(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def similar_pairs(pairs: DataFrame, texts: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose texts are similar. Most others are told by their signatures, so their texts don't travel."""
    def likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            whole = (frame.left.map(len) == SKETCHES * KEPT) & (frame.right.map(len) == SKETCHES * KEPT)
            keep = ~whole.to_numpy()
            for start in range(0, len(frame), 1000):
                rows = start + np.flatnonzero(whole[start:start + 1000])
                if len(rows):
                    left, right = (np.stack(frame[side].iloc[rows].to_list()) for side in ("left", "right"))
                    keep[rows] = estimated_similarity(left, right) >= LEAST_ESTIMATE + similarity - SIMILARITY
            yield frame.loc[keep, ["a", "b"]]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, shingles = None, None
        for frame in frames:
            kept = []
            for a, left, right in zip(frame.a, frame.left, frame.right):
                if a != last:
                    last, shingles = a, labelled_shingles(left)
                kept.append(aligned_similarity(shingles, labelled_shingles(right), similarity) >= similarity)
            yield frame.loc[kept, ["a", "b"]]

    def with_both(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
        return (pairs.join(values.select(F.col("id").alias("b"), F.col(value).alias("right")), "b")
                .join(values.select(F.col("id").alias("a"), F.col(value).alias("left")), "a").select("a", "b", "left", "right"))

    close = with_both(pairs, texts, "signature").mapInPandas(likely, "a long, b long")
    return with_both(close, bodies, "text").mapInPandas(compare, "a long, b long")


def crowd_pairs(crowd: DataFrame, bodies: DataFrame, stage: Stage, similarity: float) -> DataFrame:
    """Pairs (a, b) from different classes of ``crowd(id, class)``, with every pair that is similar among them.

    The shingles of a text that other classes have too are numbered from the most frequent on. The number of the
    rarest shingle that two texts share is, in both, at least the number of all that they share. So only
    shingles with a number that a similar pair needs are joined, which leaves out boilerplate.
    """
    def shingles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                held = signed(labelled_shingles(row.text))
                yield pd.DataFrame({"shingle": held, "id": row.id, "class": row[3], "total": len(held)})

    held = stage.write(bodies.join(crowd, "id").select("id", "text", "class").mapInPandas(shingles, "shingle long, id long, class long, total long"), "shingles")
    shared = stage.write(held.groupBy("shingle").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
                         .where("low < high").select("shingle", "size"), "shared")
    from_frequent = Window.partitionBy("id").orderBy(F.desc("size"), "shingle")
    telling = stage.write(held.join(shared, "shingle").withColumn("number", F.row_number().over(from_frequent))
                          .where(F.col("number") >= F.col("total") * similarity - 1e-6).drop("size"), "telling")
    one, other = telling.alias("one"), telling.alias("other")
    enough = (F.col("one.total") + F.col("other.total")) * (similarity / (1 + similarity)) - 1e-6
    return (one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.id") < F.col("other.id")) & (F.col("one.class") != F.col("other.class"))
                     & (F.least("one.number", "other.number") >= enough))
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct())


def open_buckets(members: DataFrame, links: DataFrame, stage: Stage, turn: int) -> DataFrame:
    """(bucket, id, size, class) of the buckets whose members are in different classes after ``links``."""
    name = f"class-{turn}"
    classes = connected_components(links, stage, name).select(F.col("key").alias("id"), F.col(f"`{name}`").alias("class"))
    classed = stage.write(members.join(classes, "id", "left").select("bucket", "id", "size", F.coalesce("class", "id").alias("class")), f"classed-{turn}")
    split = stage.write(classed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket"), f"split-{turn}")
    found = stage.write(classed.join(split, "bucket"), f"open-{turn}")
    stage.drop(f"classed-{turn}", f"split-{turn}")
    return found


def pairs_with_another_hub(crowded: DataFrame, stage: Stage, turn: int) -> DataFrame:
    """Pairs (a, b) of the members of each bucket with one of them, another one each turn, from a different class."""
    pick = F.xxhash64(F.lit(turn), "bucket", "id")
    hubs = stage.write(crowded.groupBy("bucket").agg(F.min(F.struct(pick.alias("pick"), "id", "class")).alias("hub"))
                       .select("bucket", F.col("hub.id").alias("hub"), F.col("hub.class").alias("hub_class")), f"hubs-{turn}")
    return crowded.join(hubs, "bucket").where("class <> hub_class").select(*_pairs("id", "hub")).distinct()


def text_classes(texts: DataFrame, bodies: DataFrame, members: DataFrame, stage: Stage, similarity: float) -> DataFrame:
    """(key, component) of the texts that are similar to any other, from ``members(bucket, id, size, hub)``."""
    turn, compared = 0, stage.write(members.where("id <> hub").select(*_pairs("id", "hub")).distinct(), "compared-0")
    links = stage.write(similar_pairs(compared, texts, bodies, similarity), "links-0")
    open_members = open_buckets(members, links, stage, turn)
    while not (crowded := open_members.where(F.col("size") > SMALL_BUCKET)).isEmpty():
        turn += 1
        pairs = stage.write(pairs_with_another_hub(crowded, stage, turn).join(compared, ["a", "b"], "left_anti"), f"compared-{turn}")
        more = stage.write(similar_pairs(pairs, texts, bodies, similarity), f"links-{turn}")
        tried, found = pairs.count(), more.count()
        compared, links = compared.unionByName(pairs), links.unionByName(more)
        if found:
            open_members = open_buckets(open_members.drop("class"), links, stage, turn)
        if found <= tried * WORTHWHILE:
            break
    few = open_members.where(F.col("size") <= SMALL_BUCKET)
    within = (few.select("bucket", F.col("id").alias("a"), F.col("class").alias("one"))
              .join(few.select("bucket", F.col("id").alias("b"), F.col("class").alias("other")), "bucket").where("a < b and one <> other").select("a", "b"))
    crowd = open_members.where(F.col("size") > SMALL_BUCKET).select("id", "class").distinct()
    rest = stage.write(within.unionByName(crowd_pairs(crowd, bodies, stage, similarity)).distinct().join(compared, ["a", "b"], "left_anti"), "rest")
    stage.drop("shingles", "shared", "telling", *(f"{name}-{x}" for x in range(turn + 1) for name in ("open", "hubs", "compared")))
    more = stage.write(similar_pairs(rest, texts, bodies, similarity), "rest-links")
    return connected_components(links.unionByName(more), stage)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs``.

    ``class_id`` is the least ``doc_id`` of the class. Rows with equal texts are one class without any
    comparison; null and empty texts are such a class too. Texts under five words are similar only
    if their words are equal. Rows without a ``doc_id`` get the class of their text.
    """
    stage = Stage(docs.sparkSession, "near-duplicates")

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shingles = [labelled_shingles(text) for text in frame.text]
            yield pd.DataFrame({"doc_id": frame.doc_id, "key": frame.key, "signature": [signature(x) for x in shingles],
                                "parts": [signed(short_parts(x)) for x in shingles]})

    keyed = _keyed(docs)
    rows = stage.write(keyed.mapInPandas(sketch, "doc_id long, key binary, signature array<int>, parts array<long>"), "sketches")
    texts = stage.write(rows.groupBy("key").agg(F.first("signature").alias("signature"), F.first("parts").alias("parts"))
                        .withColumn("id", F.monotonically_increasing_id()), "texts")
    # What is known of each bucket is written before its members join it, as adaptive execution can
    # split a hot bucket only where no aggregation stands between shuffle and join.
    placed = texts.select("id", F.explode(F.concat(sketch_hashes(), "parts")).alias("bucket"))
    buckets = stage.write(placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("hub")).where("size > 1"), "buckets")
    members = stage.write(placed.join(buckets, "bucket"), "members")
    needed = stage.write(texts.select("id", "key").join(members.select("id").distinct(), "id", "left_semi"), "needed")
    # Copies are reduced to one before the shuffle, so a text with many copies doesn't fill one task.
    bodies = stage.write(keyed.select("key", "text").dropDuplicates(["key"]).join(needed, "key").select("id", "text"), "bodies")
    classes = text_classes(texts, bodies, members, stage, similarity)
    stage.drop("bodies", "members", "buckets")
    named = stage.write(
        rows.select("doc_id", "key").join(texts.join(classes.withColumnRenamed("key", "id"), "id").select("key", "component"), "key", "left")
        .select("doc_id", F.coalesce(F.col("component").cast("string"), F.hex("key")).alias("component")), "named")
    least = stage.write(named.groupBy("component").agg(F.min("doc_id").alias("class_id")), "least")
    found = stage.write(named.join(least, "component").select("doc_id", "class_id"), "classes")
    stage.keep("classes")
    return found


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_source(spark, source_dir, "documents", ["doc_id", "text"]))
