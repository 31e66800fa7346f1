"""Benchmark questions inside documents, also with other numbers, names or units.

Texts are read as templates: numbers, capitalised words and units become typed placeholders.
Documents and questions meet where windows of template tokens have the same hash. A window
counts if its slots agree: the same value of the question always stands for the same value in
the document and the other way round. Windows that are mostly slots must have equal values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import WordTable, window_hashes, word_lists, signed
from vitrine.sources.tables import read_source

# Units of measure and money that a question may exchange for others.
UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles g kg gram grams pound pounds ounce ounces ton tons
    ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years cent cents dollar dollars euro euros percent degree degrees celsius fahrenheit
    """.split())
EDGES = ".,;:!?\"'()[]{}"
WINDOW = 13
LEAST_WORDS = 5
BLOCK_WINDOWS = 1_000_000


def template_token(word: bytes) -> int:
    """Hash of a word's template token; its lowest bit tells a placeholder."""
    text = word.decode("utf-8", "replace").strip(EDGES)
    if any(x.isdigit() for x in text):
        token = "<number>"
    elif text.lower() in UNITS:
        token = "<unit>"
    elif text[:1].isupper():
        token = "<name>"
    else:
        return xxhash.xxh3_64_intdigest(text.encode()) & ~1
    return xxhash.xxh3_64_intdigest(token.encode()) | 1


_tokens = WordTable(template_token)


def _windows(text: str | None, widths: list[int], known: np.ndarray | None) -> Iterator[tuple]:
    """(hash, position, slot values, mostly literal) of the windows whose hash is ``known``."""
    words = [word for part in word_lists(text) for word in part]
    tokens = np.fromiter(map(_tokens.__getitem__, words), np.uint64, len(words))
    for width in widths:
        hashes = signed(window_hashes(tokens, width))
        if known is None:
            places = range(len(hashes)) if len(hashes) else ()
        else:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            places = np.flatnonzero(known[at] == hashes).tolist()
        for place in places:
            slots = [words[place + i].decode("utf-8", "replace").strip(EDGES)
                     for i in range(width) if int(tokens[place + i]) & 1]
            yield int(hashes[place]), place, slots, 2 * len(slots) <= width


def template_windows(texts: DataFrame, key: str, widths: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """Template windows of every text; with ``widths`` None, one width that fits the text."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row, text in zip(frame[key], frame.text):
                width = widths or [min(WINDOW, len((text or "").encode("utf-8", "replace").split()))]
                if width[0] >= LEAST_WORDS:
                    rows += [(row, width_hash, place, slots, literal)
                             for width_hash, place, slots, literal in _windows(text, width, shared.value)]
            yield pd.DataFrame(rows, columns=[key, "window", "place", "slots", "literal"])

    return (texts.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), "text")
            .mapInPandas(find, f"{key} long, window long, place long, slots array<string>, literal boolean"))


def consistent_slots(left: str, right: str, literal: str) -> F.Column:
    """Whether the slot values of two windows replace each other one to one, or are equal."""
    pairs = F.size(F.array_distinct(F.arrays_zip(left, right)))
    swapped = (pairs == F.size(F.array_distinct(left))) & (pairs == F.size(F.array_distinct(right)))
    return (F.col(left) == F.col(right)) | (F.col(literal) & swapped)


def find_questions(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """(doc_id, item_id, windows, first_word) for every document that holds part of a question.

    A match needs ``WINDOW`` template tokens in a row, or all of a shorter question of
    ``LEAST_WORDS`` words or more. Null and shorter texts match nothing; rows without an id are
    left out, as no result could name them; repeated rows count once. The windows of the
    questions go to the tasks in blocks of ``BLOCK_WINDOWS`` hashes, each block over all documents.
    """
    asked = template_windows(questions, "item_id").withColumnRenamed("slots", "asked").drop("place").distinct()
    lengths = questions.select(F.least(F.size(F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")),
                                       F.lit(WINDOW)).alias("n")).where(F.col("n") >= LEAST_WORDS).distinct()
    widths = sorted(row.n for row in lengths.collect())
    blocks = max(1, -(-asked.select("window").distinct().count() // BLOCK_WINDOWS))
    found = None
    for block in range(blocks):
        part = asked.select("window").distinct().where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        known = np.sort(part.toPandas().window.to_numpy(np.int64))
        if len(known):
            hits = template_windows(docs, "doc_id", widths, known)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, windows long, first_word long")
    return (found.join(asked.drop("literal"), "window").where(consistent_slots("slots", "asked", "literal"))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("place").alias("windows"), F.min("place").alias("first_word")))


def documents_with_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold text of a benchmark question, with the question."""
    return find_questions(read_source(spark, source_dir, "documents", ["doc_id", "text"]),
                          read_source(spark, source_dir, "benchmark"))
