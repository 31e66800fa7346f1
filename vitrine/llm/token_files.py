"""Token ids of documents in zstandard files from which single documents can be read.

A file holds one independent zstandard frame per document, then a skippable frame with the
document ids, then the seek table of the zstandard seekable format: compressed and plain size
and an XXH64 checksum of every frame. Any zstandard tool can unpack a file; a reader that wants
a few documents fetches the two tables at its end and only the frames of those documents.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.words import WordTable, word_lists
from vitrine.session import new_run_folder
from vitrine.sources.tables import read_source

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
NO_ID = -(1 << 63)
LATIN_END = "\u0250"
NO_LETTER = "\0"
INDEX_COLUMNS = "shard int, file string, first_id long, last_id long, documents long, tokens long"


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder named by URI or plain path."""
    if "://" in uri:
        return pyarrow.fs.FileSystem.from_uri(uri)
    return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")


class Letters(dict):
    """What the model sees of each letter, by code point; ``NO_LETTER`` if a letter becomes several characters."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(code))
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self[code] = pieces[0][0] if len(normal) == 1 and len(pieces) == 1 else NO_LETTER
        return self[code]


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    It fits tokenizers that drop white space, where no token spans two words. Letters followed
    by stops or commas are looked up apart, as such tokenizers split them too.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = Letters(self.tokenizer)
        self.table = WordTable(self._encode, limit=400_000)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(".,")
        if letters != text and letters.isalpha():
            return self.table[letters.encode()] + self.table[text[len(letters):].encode()]
        if text.isalpha() and (text.isascii() or max(text) < LATIN_END) and NO_LETTER not in (seen := text.translate(self.letters)):
            # Latin letters pass the normaliser one by one and stay together in the splitter, so
            # what each becomes is looked up and the model alone is asked.
            ids = [token.id for token in self.tokenizer.model.tokenize(seen)]
        else:
            ids = self._ids(text)
        return struct.pack(f"<{len(ids)}{'H' if self.type.itemsize == 2 else 'I'}", *ids)

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(b"".join(map(self.table.__getitem__, words)) for words in word_lists(text))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def write_file(folder: str, name: str, documents: Iterable[tuple[int | None, bytes]]) -> list[int]:
    """Write ids of documents, in the order given; return the ids of the documents."""
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    packer, doc_ids, table = zstandard.ZstdCompressor(level=3), [], bytearray()
    path = f"{root}/{name}"
    with files.open_output_stream(path, compression=None) as out:
        for doc_id, plain in documents:
            frame = packer.compress(plain)
            out.write(frame)
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            table += struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF)
        packed = packer.compress(np.array(doc_ids, "<i8").tobytes())
        out.write(struct.pack("<II", SKIPPABLE_IDS, len(packed)) + packed)
        table += struct.pack("<III", len(packed) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)
        table += struct.pack("<IBI", len(doc_ids) + 1, 0x80, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
    return doc_ids


def read_file(folder: str, name: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, plain bytes before it, plain bytes) of the wanted documents, or of all.

    Only their frames are read; a frame that doesn't fit its checksum raises ``ValueError``.
    """
    files, root = open_folder(folder)
    with files.open_input_file(f"{root}/{name}") as source:
        size = source.size()
        source.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError(f"{name} has no seek table with checksums")
        source.seek(size - 9 - 12 * frames)
        table = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        packed, plain = np.cumsum(table[:, 0]) - table[:, 0], np.cumsum(table[:, 1]) - table[:, 1]
        unpack = zstandard.ZstdDecompressor()
        source.seek(int(packed[-1]) + 8)
        doc_ids = np.frombuffer(unpack.decompress(source.read(int(table[-1, 0]) - 8)), "<i8")
        rows = range(len(doc_ids)) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted))).tolist()
        at = None
        for row in rows:
            if at != row:
                source.seek(int(packed[row]))
            data, at = unpack.decompress(source.read(int(table[row, 0])), int(table[row, 1]) or 1), row + 1
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table[row, 2]:
                raise ValueError(f"{name}: the frame of document {doc_ids[row]} is damaged")
            yield None if doc_ids[row] == NO_ID else int(doc_ids[row]), int(plain[row]), data


def in_id_order(docs: DataFrame) -> DataFrame:
    """(doc_id, text) in ranges of ascending ids; rows that share an id, or have none, follow a hash of their text.

    The hash lets many texts under one id spread over several ranges.
    """
    order = F.col("doc_id"), F.xxhash64("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode ``text`` of every row and write ids to ``folder`` in ascending ``doc_id`` order.

    Returns the index, one row per file, which is also kept in ``folder/index``. Each task names
    its file itself and the index lists those of the tasks that succeeded, so a task that runs
    again leaves no wrong ids behind. A null text gives the end id alone; rows without a
    ``doc_id`` come first; rows that share one are all kept; an empty table gives an empty index.
    """
    end = None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal end
        tokenizer = tokenizer_at(tokenizer_file)
        end, tokens = np.array([end_id], tokenizer.type).tobytes(), 0

        def documents(rows: pa.RecordBatch):
            nonlocal tokens
            for batch in rows:
                for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                    plain = tokenizer.encode(text.as_py()) + end
                    tokens += len(plain) // tokenizer.type.itemsize
                    yield doc_id.as_py(), plain

        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid4().hex[:12]}.u{8 * tokenizer.type.itemsize}.zst"
        ids = write_file(folder, name, documents(_again(first, batches)))
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "file": [name], "first_id": [ids[0]], "last_id": [ids[-1]],
             "documents": [len(ids)], "tokens": [tokens]})

    in_id_order(docs).mapInArrow(encode, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")


def _again(first, rest):
    yield first
    yield from rest


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of a folder written by ``write_tokens``: all, or those with the given ids.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is over the ids as
    little-endian unsigned 32-bit integers; ``ids`` is left out unless ``with_ids``.
    """
    index = spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    index = index.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        index = index.where((F.col("last_id") >= min(wanted, default=0)) & (F.col("first_id") <= max(wanted, default=-1)))
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                kind, rows = np.dtype(f"<u{int(row['file'].split('.u')[1][:2]) // 8}"), []
                for doc_id, offset, data in read_file(folder, row["file"], wanted):
                    ids = np.frombuffer(data, kind).astype("<u4")
                    out = {"doc_id": doc_id, "start": row["before"] + offset // kind.itemsize, "n_tokens": len(ids),
                           "ids_crc32": zlib.crc32(ids.tobytes())}
                    rows.append(out | {"ids": ids.astype(np.int64)} if with_ids else out)
                    if len(rows) == (500 if with_ids else 20_000):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")]
                       + [("ids", pa.list_(pa.int64()))] * with_ids)
    files = max(1, index.count())
    return index.repartition(files).mapInArrow(decode, columns)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_index(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to a new folder of token files and list the documents as read back from it."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "tokens")
    write_tokens(docs, folder, tokenizer_file or default_tokenizer())
    return read_tokens(spark, folder, with_ids=False)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, length and checksum of the token ids of every document."""
    return token_index(read_source(spark, source_dir, "documents"))
