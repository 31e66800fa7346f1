"""Ranked lexical search of many queries over a corpus, by term at a time and then document at a time.

The corpus is indexed in shards of some thousand documents, each a row of a table; a shard holds
postings of the terms that the queries ask for. For a query, the short posting lists of a shard
are summed term by term into accumulators. These then act as one more list beside the long ones:
documents are taken in order, and ranges of them are skipped where the greatest accumulator and the
greatest impacts of the long lists together can't reach the results found so far.

A term is a run of digits, Latin letters without regard to case, and characters beyond ASCII.
Scores are integers, so every plan and every order of summing gives the same ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage
from vitrine.llm.words import as_bytes, word_lists
from vitrine.sources.tables import read_source

TOP = 20
BLOCK_QUERIES = 5_000
BLOCK_TERMS = 200_000
SHARD_DOCUMENTS = 4096
SHARD_WORDS = 4_000_000
SHORT = 8  # a list is short if it has less than one in so many documents of its shard
RANGE = 64  # documents that are skipped together
TURN = 8  # ranges looked at before the threshold is raised
NO_ID = (1 << 63) - 1
LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPACED = bytes(byte if byte >= 0x80 else ord(chr(byte).lower()) if byte in LETTERS else 0x20 for byte in range(256))
SHARD_COLUMNS = "documents long, words long, doc_ids binary, lengths binary, terms binary, counts binary, places binary, repeats binary"


def term_lists(text: str | bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    return word_lists(as_bytes(text).translate(SPACED))


@dataclass
class QueryBlock:
    """Queries that are answered in one pass: their ids, and each one's terms with their counts."""

    item_ids: list = field(default_factory=list)
    terms: list[dict[int, int]] = field(default_factory=list)
    numbers: dict[bytes, int] = field(default_factory=dict)

    def add(self, item_id, text: str | None) -> None:
        counts = Counter(term for terms in term_lists(text) for term in terms)
        self.item_ids.append(item_id)
        self.terms.append({self.numbers.setdefault(term, len(self.numbers)): count for term, count in counts.items()})


def query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """The queries in blocks small enough for every task; the driver holds one block at a time."""
    block = QueryBlock()
    for row in queries.select("item_id", "text").toLocalIterator():
        block.add(row.item_id, row.text)
        if len(block.item_ids) >= BLOCK_QUERIES or len(block.numbers) >= BLOCK_TERMS:
            yield block
            block = QueryBlock()
    if block.item_ids:
        yield block


def shard_row(doc_ids: list[int], lengths: list[int], found: list[np.ndarray]) -> dict:
    """A shard from the numbers of the asked terms in each document."""
    places = np.repeat(np.arange(len(found), dtype=np.int64), [len(terms) for terms in found])
    keys, repeats = np.unique((np.concatenate([np.empty(0, np.int64), *found]) << 32) | places, return_counts=True)
    terms, counts = np.unique(keys >> 32, return_counts=True)
    return {"documents": sum(length > 0 for length in lengths), "words": sum(lengths),
            "doc_ids": np.array(doc_ids, "<i8").tobytes(), "lengths": np.array(lengths, "<i8").tobytes(),
            "terms": terms.astype("<u4").tobytes(), "counts": counts.astype("<u4").tobytes(),
            "places": (keys & 0xFFFFFFFF).astype("<u2").tobytes(), "repeats": repeats.astype("<u4").tobytes()}


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Shards of ``docs`` with the postings of the terms in ``numbers``."""
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, lengths, found, words = [], [], [], 0
        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                length, asked = 0, [np.empty(0, np.int64)]
                for terms in term_lists(text):
                    length += len(terms)
                    known = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
                    asked.append(known[known >= 0])
                doc_ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
                lengths.append(length)
                found.append(np.concatenate(asked))
                words += length
                if len(doc_ids) == SHARD_DOCUMENTS or words >= SHARD_WORDS:
                    yield pd.DataFrame([shard_row(doc_ids, lengths, found)])
                    doc_ids, lengths, found, words = [], [], [], 0
        if doc_ids:
            yield pd.DataFrame([shard_row(doc_ids, lengths, found)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(build, SHARD_COLUMNS)


def document_counts(shards: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the numbered terms."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, np.int64)
        for frame in frames:
            for numbers, counts in zip(frame.terms, frame.counts):
                total[np.frombuffer(numbers, "<u4")] += np.frombuffer(counts, "<u4")
        some = np.flatnonzero(total)
        yield pd.DataFrame({"term": some, "documents": total[some]})

    total = np.zeros(terms, np.int64)
    for row in shards.select("terms", "counts").mapInPandas(add, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        total[row.term] = row.documents
    return total


class Shard:
    """Posting lists of a shard with the impacts that follow from the statistics of the corpus."""

    def __init__(self, row, documents: int, words: int):
        self.doc_ids = np.frombuffer(row.doc_ids, "<i8")
        norm = 75 + 25 * np.frombuffer(row.lengths, "<i8") * documents // max(words, 1)
        self.places = np.frombuffer(row.places, "<u2").astype(np.int64)
        repeats = np.frombuffer(row.repeats, "<u4").astype(np.int64)
        self.impacts = 1_000_000_000 * repeats // (1000 * repeats + 12 * norm[self.places])
        counts = np.frombuffer(row.counts, "<u4").astype(np.int64)
        ends = np.cumsum(counts)
        self.lists = dict(zip(np.frombuffer(row.terms, "<u4").tolist(), zip((ends - counts).tolist(), ends.tolist())))
        # Long lists also lie side by side, one column for each document, with the greatest impact of each range.
        self.ranges = -(-len(self.doc_ids) // RANGE)
        long = [term for term, (start, end) in self.lists.items() if (end - start) * SHORT >= len(self.doc_ids)]
        self.long = {term: line for line, term in enumerate(long)}
        self.lines = np.zeros((len(long), self.ranges * RANGE), np.int32)
        for line, term in enumerate(long):
            start, end = self.lists[term]
            self.lines[line, self.places[start:end]] = self.impacts[start:end]
        self.most = self.lines.reshape(len(long), self.ranges, RANGE).max(axis=2).astype(np.int64)

    def search(self, weights: dict[int, int], best: "Best") -> None:
        """Add the documents of this shard that belong to the best for a query."""
        summed = np.zeros(self.ranges * RANGE, np.int64)
        lines, factors = [], []
        for term, weight in weights.items():
            if term in self.long:
                lines.append(self.long[term])
                factors.append(weight)
            elif term in self.lists:
                start, end = self.lists[term]
                summed[self.places[start:end]] += weight * self.impacts[start:end]
        by_range, factors = summed.reshape(self.ranges, RANGE), np.array(factors, np.int64)
        bound = by_range.max(axis=1) + factors @ self.most[lines]
        start = 0
        while start < self.ranges:
            open_ranges = start + np.flatnonzero(bound[start:] >= max(best.least, 1))[:TURN]
            if not len(open_ranges):
                return
            start = int(open_ranges[-1]) + 1
            places = (open_ranges[:, None] * RANGE + np.arange(RANGE)).ravel()
            scores = summed[places] + factors @ self.lines[np.ix_(lines, places)].astype(np.int64)
            good = scores >= max(best.least, 1)
            best.add(scores[good], self.doc_ids[places[good]])


class Best:
    """The ``top`` highest scores so far, equal ones by ascending id."""

    def __init__(self, top: int):
        self.top, self.least = top, 0
        self.scores, self.doc_ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        if not len(scores):
            return
        scores, doc_ids = np.concatenate([self.scores, scores]), np.concatenate([self.doc_ids, doc_ids])
        order = np.lexsort((doc_ids, -scores))[:self.top]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        if len(order) == self.top:
            self.least = int(self.scores[-1])


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for every row of ``queries(item_id, text)``.

    Only scores above 0 count; equal scores are ranked by ascending ``doc_id``, those without an id
    last. Null and empty texts have no terms: as documents they are never found, as queries they find
    nothing. Rows that share an id are ranked on their own, documents and queries alike.
    """
    stage, results = Stage(docs.sparkSession, "search"), None
    for number, block in enumerate(query_blocks(queries)):
        shards = stage.write(index_documents(docs, block.numbers), f"index-{number}")
        size = shards.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
        documents, words = size.documents or 0, size.words or 0
        counts = document_counts(shards, len(block.numbers)).tolist()
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in counts]
        weighed = [{term: rarity[term] * count for term, count in terms.items()} for terms in block.terms]

        def find(frames: Iterator[pd.DataFrame], weighed=weighed, documents=documents, words=words) -> Iterator[pd.DataFrame]:
            best = [Best(top) for _ in weighed]
            for frame in frames:
                for row in frame.itertuples():
                    shard = Shard(row, documents, words)
                    for weights, one in zip(weighed, best):
                        shard.search(weights, one)
            for query, one in enumerate(best):
                yield pd.DataFrame({"query": query, "doc_id": one.doc_ids, "score": one.scores})

        found = shards.select("doc_ids", "lengths", "terms", "counts", "places", "repeats").mapInPandas(find, "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(list(enumerate(block.item_ids)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        part = stage.write(ranked.join(names, "query").select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"), f"found-{number}")
        stage.drop(f"index-{number}")
        results = part if results is None else results.unionByName(part)
    if results is None:
        return queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return results


def documents_for_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark question."""
    return search(read_source(spark, source_dir, "documents", ["doc_id", "text"]), read_source(spark, source_dir, "benchmark"))
