"""Packing documents into training sequences of a fixed length with little padding.

Documents are turned into token ids, longer ones are cut at the sequence length, and the pieces
are dealt into groups at random. Every group is packed on its own by first-fit decreasing: the
longest piece first, each into the first sequence with room for it. A tournament tree over the
room left in the sequences finds that one in as many steps as the tree has levels.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_source

LENGTH = 2048
GROUP_PIECES = 8192
ROWS_PER_FRAME = 2000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_COLUMNS = ("sequence_id long, ids binary, "
                    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>")


class ByteTokenizer:
    """Ids of a byte-level tokenizer file without normaliser, whose merges are numbered in order.

    Its vocabulary is given to a faster encoder; texts that spell a special token go to the
    tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): number
                 for token, number in content["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


_tokenizers: dict[str, ByteTokenizer] = {}


def tokenizer_at(path: str) -> ByteTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _tokenizers:
        _tokenizers[path] = ByteTokenizer(path)
    return _tokenizers[path]


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, in the order given; each goes into the first bin with room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    most = [room] * (2 * leaves)  # most[1] is the winner, bin b stands at leaves + b
    bins, offsets = [], []
    for length in lengths:
        if length > room:
            raise ValueError(f"an item of {length} doesn't fit a bin of {room}")
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(room - most[node])
        most[node] -= length
        while node > 1:
            node //= 2
            winner = max(most[2 * node], most[2 * node + 1])
            if most[node] == winner:
                break
            most[node] = winner
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 1,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Sequences of up to ``length`` ids that hold every id of every document once.

    Returns (sequence_id, ids, pieces): ``ids`` are little-endian unsigned 32-bit integers without
    padding; ``pieces`` tells which ids of which document lie where. ``end_id`` follows each document.
    Documents of up to ``length`` ids stay whole. A null or empty text is its end id alone; rows
    that share an id or have none are documents of their own; an empty table gives no sequences.

    A group holds about ``group_pieces`` pieces or fewer, so its size doesn't grow with the table.
    The group of a piece follows from its content and, for equal pieces, from their number in the
    task, so a task that runs again deals them alike.
    """
    size = docs.select(F.octet_length("text").alias("bytes")).agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).first()
    # A token covers a byte at least, which bounds the number of pieces.
    groups = (size.rows + (size.bytes or 0) // length) // group_pieces + 1

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, copies = tokenizer_at(tokenizer_file), Counter()
        kind = "<u2" if max(tokenizer.tokenizer.get_vocab_size(), end_id) <= 1 << 16 else "<u4"
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids = np.append(tokenizer.encode(text), end_id).astype(kind)
                for start in range(0, len(ids), length):
                    data = ids[start:start + length].tobytes()
                    key = xxhash.xxh3_64_intdigest(data, xxhash.xxh3_64_intdigest(f"{doc_id} {start}"))
                    copies[key] += 1
                    group = xxhash.xxh3_64_intdigest(key.to_bytes(8, "little"), copies[key]) % groups
                    rows.append((doc_id, start, len(ids), group, data))
                    if len(rows) == ROWS_PER_FRAME:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "group", "data"])
                        rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "group", "data"])

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        kind = "<u2" if max(tokenizer_at(tokenizer_file).tokenizer.get_vocab_size(), end_id) <= 1 << 16 else "<u4"
        frame["length"] = frame.data.map(len) // np.dtype(kind).itemsize
        frame = frame.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins, frame["offset"] = first_fit(frame.length.tolist(), length)
        doc_ids = [None if pd.isna(doc_id) else int(doc_id) for doc_id in frame.doc_id]
        sequences: dict[int, tuple[list, list]] = {}
        for number, doc_id, *place, data in zip(bins, doc_ids, frame.start, frame.length, frame.doc_tokens, frame.offset, frame.data):
            parts, pieces = sequences.setdefault(number, ([], []))
            parts.append(data)
            pieces.append(dict(zip(("doc_id", "start", "length", "doc_tokens", "offset"), (doc_id, *place))))
        return pd.DataFrame({
            "sequence_id": [(key[0] << 32) + number for number in sequences],
            "ids": [np.frombuffer(b"".join(parts), kind).astype("<u4").tobytes() for parts, _ in sequences.values()],
            "pieces": [pieces for _, pieces in sequences.values()]})

    pieces = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInPandas(cut, "doc_id long, start long, doc_tokens long, group long, data binary"))
    return pieces.groupBy("group").applyInPandas(pack, SEQUENCE_COLUMNS)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the ids of every document lie in the packed sequences, with their checksums."""
    packed = pack_documents(read_source(spark, source_dir, "documents", ["doc_id", "text"]), default_tokenizer())
    checked = F.transform("pieces", lambda piece: piece.withField(
        "ids_crc32", F.crc32(F.substring("ids", (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")))))
    return (packed.select("sequence_id", F.explode(checked).alias("piece"))
            .select("piece.doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens", "sequence_id", "piece.offset"))
