"""Removal of long word spans that an earlier document also has, by de Bruijn compaction.

Every window of ``WINDOW`` words is an edge of a de Bruijn graph, from its first words to its
last. Neighbouring windows whose least inner n-gram (their anchor) is the same travel as one
piece, about one for twenty windows.

* Pieces with an anchor that a single document has are unique and leave at once.
* A join of each piece with the one after it finds where the graph doesn't branch: all places of
  the one are followed by the other, and all places of the other follow it. Such pieces are
  compacted into one path, which is known by its first piece and belongs to the least document.
* Where documents branch off inside a piece, its windows are looked up one by one, once for each
  distinct piece. What is found holds for every place where the owning document has the piece.

All this compares hashes. In the end the words of each span are compared with those at its source
coordinates, and only equal words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage
from vitrine.llm.words import FIRST, SECOND, scramble, signed, window_hashes, word_hashes, word_lists
from vitrine.sources.tables import read_source

WINDOW = 50
ANCHOR = 12
PIECE_COLUMNS = "doc_id long, text_key long, start int, windows int, anchor long, path long, after long"
SOURCE_COLUMNS = "doc_id long, text_key long, first int, offset int, one long, two long, passage binary"
TEXT = ["doc_id", "text_key"]
NO_PIECE = 0
PASSAGE = -1
BATCH_ROWS = 500_000


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def window_pieces(text: str | None) -> tuple[np.ndarray, ...]:
    """(start, windows, anchor, hash, hash of the next piece) of the pieces of a text, in order."""
    hashes = word_hashes(text)
    if len(hashes) < WINDOW:
        return (np.empty(0, np.int32),) * 2 + (np.empty(0, np.int64),) * 3
    anchors = least_in_windows(scramble(window_hashes(hashes, ANCHOR)), WINDOW - ANCHOR + 1)
    starts = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1]
    counts = np.diff(np.r_[starts, len(anchors)])
    offsets = np.arange(len(anchors)) - np.repeat(starts, counts)
    powers = np.multiply.accumulate(np.full(counts.max(), SECOND, np.uint64))
    paths = signed(np.add.reduceat(window_hashes(hashes, WINDOW) * powers[offsets], starts))
    return starts.astype(np.int32), counts.astype(np.int32), signed(anchors[starts]), paths, np.r_[paths[1:], NO_PIECE]


def shared_pieces(docs: DataFrame, stage: Stage) -> DataFrame:
    """All places of the pieces whose anchor several documents have."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [window_pieces(text) for text in frame.text]
            sizes = [len(x[0]) for x in found]
            columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * 5
            yield pd.DataFrame({name: np.repeat(frame[name].to_numpy(), sizes) for name in TEXT}
                               | dict(zip(("start", "windows", "anchor", "path", "after"), columns)))

    pieces = stage.write(docs.mapInPandas(cut, PIECE_COLUMNS), "pieces")
    anchors = stage.write(pieces.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                          .where("least < most").select("anchor"), "anchors")
    shared = stage.write(pieces.join(anchors, "anchor", "left_semi"), "shared")
    stage.drop("pieces", "anchors")
    return shared


def distinct_pieces(shared: DataFrame) -> DataFrame:
    """One row per distinct piece: its least place, the number of places, and what follows all of them."""
    return (shared.groupBy("anchor", "path")
            .agg(F.min(F.struct(*TEXT, "start", "windows")).alias("source"), F.max("doc_id").alias("most"), F.count("*").alias("places"),
                 F.min("after").alias("after"), F.max("after").alias("other"))
            .select("anchor", "path", "source.*", "most", "places", F.when(F.col("after") == F.col("other"), F.col("after")).alias("after")))


def compact_paths(pieces: DataFrame) -> DataFrame:
    """(anchor, path, doc_id, text_key, start, words): nonbranching paths that later documents repeat.

    ``anchor`` and ``path`` are those of the first piece. Two pieces are linked if one always
    precedes the other and both have equally many places; the least places of linked pieces then
    lie side by side in one text, so a path is a run of links along that text.
    """
    before = pieces.where(F.col("after") != NO_PIECE).select(F.col("after").alias("path"), "places")
    marked = pieces.join(before.withColumn("linked", F.lit(True)), ["path", "places"], "left")
    along = Window.partitionBy(*TEXT).orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("run", F.count(F.when(F.col("linked").isNull(), 1)).over(along))
            .groupBy(*TEXT, "run").agg(F.min(F.struct("start", "anchor", "path")).alias("head"), F.max("most").alias("most"),
                                       (F.sum("windows") + WINDOW - 1).cast("int").alias("words"))
            .where(F.col("most") > F.col("doc_id")).select("head.anchor", "head.path", *TEXT, "head.start", "words"))


def read_sources(docs: DataFrame, paths: DataFrame, branching: DataFrame) -> DataFrame:
    """The words of ``paths`` and ``branching`` pieces, and the hashed windows of the latter, from one pass over the texts.

    A row with the offset ``PASSAGE`` holds the words from ``first`` on; every other row a window.
    """
    wanted = (paths.select(*TEXT, "start", "words", F.lit(0).alias("windows"))
              .unionByName(branching.select(*TEXT, "start", (F.col("windows") + WINDOW - 1).alias("words"), "windows"))
              .groupBy(*TEXT).agg(F.collect_list(F.struct("start", "words", "windows")).alias("wanted")))

    def rows_of(doc_id: int, text_key: int, text: str, wanted: list) -> Iterator[pd.DataFrame]:
        words, longest = [word for part in word_lists(text) for word in part], {}
        for item in wanted:
            longest[item["start"]] = max(item["words"], longest.get(item["start"], 0))
        yield pd.DataFrame({"doc_id": doc_id, "text_key": text_key, "first": np.array(list(longest), np.int32), "offset": np.int32(PASSAGE),
                            "one": 0, "two": 0, "passage": [b" ".join(words[start:start + size]) for start, size in longest.items()]})
        unfold = [(item["start"], item["windows"]) for item in wanted if item["windows"]]
        if unfold:
            hashes = word_hashes(text)
            first = np.repeat(*np.array(unfold, np.int32).T)
            places = np.concatenate([np.arange(start, start + windows, dtype=np.int32) for start, windows in unfold])
            yield pd.DataFrame({"doc_id": doc_id, "text_key": text_key, "first": first, "offset": places - first,
                                "one": signed(window_hashes(hashes, WINDOW, FIRST)[places]),
                                "two": signed(window_hashes(hashes, WINDOW, SECOND)[places]), "passage": None})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts, size = [], 0
            for row in frame.itertuples(index=False):
                for part in rows_of(*row):
                    parts.append(part)
                    size += len(part)
                if size > BATCH_ROWS:
                    yield pd.concat(parts)
                    parts, size = [], 0
            if parts:
                yield pd.concat(parts)

    return (docs.join(wanted, TEXT).select(*TEXT, "text", "wanted").dropDuplicates(TEXT).mapInPandas(read, SOURCE_COLUMNS))


def repeated_windows(windows: DataFrame, stage: Stage) -> DataFrame:
    """Runs of windows of a piece that an earlier document has: (doc_id, text_key, first, low, words, source, skip)."""
    earlier = stage.write(windows.groupBy("one", "two")
                          .agg(F.min(F.struct(*TEXT, "first", "offset")).alias("source"), F.max("doc_id").alias("most"))
                          .where("source.doc_id < most").drop("most"), "earlier")
    # Windows fewer than WINDOW apart overlap, so a run within one such block has no gap.
    block = F.floor(F.col("offset") / WINDOW).alias("block")
    return (windows.join(earlier, ["one", "two"]).where("source.doc_id < doc_id")
            .groupBy(*TEXT, "first", F.struct("source.doc_id", "source.text_key", "source.first").alias("source"),
                     (F.col("source.offset") - F.col("offset")).alias("shift"), block)
            .agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
            .select(*TEXT, "first", "low", (F.col("high") - F.col("low") + WINDOW).alias("words"), "source",
                    (F.col("low") + F.col("shift")).alias("skip")))


def repeated_spans(docs: DataFrame, stage: Stage) -> DataFrame:
    """(doc_id, text_key, spans): where each text repeats an earlier document, with the words found there.

    A span is (start, words, skip, passage): from ``start`` on, ``words`` words should be those of
    the passage after its first ``skip``.
    """
    shared = shared_pieces(docs, stage)
    pieces = stage.write(distinct_pieces(shared), "distinct")
    paths = stage.write(compact_paths(pieces), "paths")
    anchors = stage.write(pieces.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1").select("anchor"), "branching-anchors")
    branching = stage.write(pieces.join(anchors, "anchor", "left_semi").select("anchor", "path", *TEXT, "start", "windows"), "branching")
    sources = stage.write(read_sources(docs, paths, branching), "sources")

    def named(found: DataFrame) -> DataFrame:
        return found.select("anchor", "path", F.struct(*TEXT, F.col("start").alias("first")).alias("source"), *set(found.columns) & {"words"})

    whole = (shared.join(named(paths), ["anchor", "path"]).where("source.doc_id < doc_id")
             .select(*TEXT, "start", "words", F.lit(0).alias("skip"), "source"))
    places = (shared.join(named(branching), ["anchor", "path"]).where("source.doc_id = doc_id")
              .select("doc_id", F.col("source.text_key").alias("text_key"), F.col("source.first").alias("first"),
                      F.col("text_key").alias("in_text"), "start").distinct())
    parts = (repeated_windows(sources.where(F.col("offset") != PASSAGE).drop("passage"), stage).join(places, [*TEXT, "first"])
             .select("doc_id", F.col("in_text").alias("text_key"), (F.col("start") + F.col("low")).alias("start"), "words", "skip", "source"))
    spans = stage.write(whole.unionByName(parts).distinct(), "spans")
    passages = sources.where(F.col("offset") == PASSAGE).select(F.struct(*TEXT, "first").alias("source"), "passage")
    return (spans.join(passages, "source").groupBy(*TEXT)
            .agg(F.collect_list(F.struct("start", "words", "skip", "passage")).alias("spans")))


def repeated_words(words: list[bytes], spans: list | None) -> np.ndarray:
    """Which words lie in a span whose words are those of its source."""
    depth = np.zeros(len(words) + 1, np.int64)
    for span in () if spans is None else spans:
        start, stop = span["start"], span["start"] + span["words"]
        if words[start:stop] == span["passage"].split()[span["skip"]:span["skip"] + span["words"]]:
            depth[start] += 1
            depth[stop] -= 1
    return np.cumsum(depth)[:-1] > 0


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``; ``kept`` joins the words left by one space.

    A word goes if a window over it also starts in a document with a smaller ``doc_id``. Windows
    are judged on the texts as given. Null texts have no words; texts under ``WINDOW`` words,
    rows without an id and repeats inside one document stay whole; rows that share an id don't
    count as earlier than each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    spans = repeated_spans(keyed.where("doc_id is not null"), Stage(docs.sparkSession, "repeated-spans"))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, found in zip(frame.text, frame.spans):
                words = [word for part in word_lists(text) for word in part]
                repeated = repeated_words(words, found)
                rows.append((len(words), int(repeated.sum()), b" ".join(compress(words, ~repeated)).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(doc_id=frame.doc_id)[["doc_id", "n_words", "n_removed", "kept"]]

    return (keyed.join(spans, TEXT, "left").select("doc_id", "text", "spans")
            .mapInPandas(keep, "doc_id long, n_words long, n_removed long, kept string"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without long spans of earlier ones."""
    kept = remove_repeated(read_source(spark, source_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
