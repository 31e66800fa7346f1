import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import packing as p


def encoded(texts):
    tokenizer = Tokenizer.from_file(p.default_tokenizer())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]


def pieces(packed):
    """(doc_id, start, ids) of every piece, after checks of the sequences."""
    out = []
    for row in packed.collect():
        ids, end = np.frombuffer(row.ids, "<u4"), 0
        assert 0 < len(ids) <= p.LENGTH
        for piece in row.pieces:
            assert piece.offset == end
            end += piece.length
            out.append((piece.doc_id, piece.start, piece.doc_tokens, ids[piece.offset:end].tolist()))
        assert end == len(ids)
    return out


def test_first_fit_equals_a_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 60))]
        left, want = [20] * len(lengths), []
        for length in lengths:
            place = next(i for i, room in enumerate(left) if room >= length)
            want.append((place, 20 - left[place]))
            left[place] -= length
        assert list(zip(*p.first_fit(lengths, 20))) == want
    with pytest.raises(ValueError):
        p.first_fit([21], 20)


def test_documents(spark, texts, sf001):
    rows = p.document_pieces(spark, sf001).collect()
    tokens = dict(zip(texts, encoded(texts.values())))
    placed, used = {}, {}
    for row in rows:
        ids = tokens[row.doc_id][row.start:row.start + row.length]
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(np.array(ids, "<u4").tobytes()), len(tokens[row.doc_id]))
        placed.setdefault(row.doc_id, []).append((row.start, row.length))
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, ids in tokens.items():
        assert sum(length for _, length in placed[doc_id]) == len(ids)
        assert [start for start, _ in sorted(placed[doc_id])] == list(range(0, len(ids), p.LENGTH))
    for parts in used.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= p.LENGTH
    assert len(used) * p.LENGTH < 1.02 * sum(map(len, tokens.values())) + p.LENGTH


def test_odd_rows(make):
    texts = [None, "", "twice", "twice", "no id", "It's  42 \n \n x\t é中\U0001f600 ", "a<|endoftext|>b", "x" * 30_000, "word " * 9000, "  \n" * 3000]
    rows = list(zip([1, 2, 3, 3, None, 4, 5, 6, 7, 8], texts))
    got = pieces(p.pack_documents(make(*rows), p.default_tokenizer()))
    want = [(doc_id, start, len(ids), ids[start:start + p.LENGTH])
            for (doc_id, _), ids in zip(rows, encoded(texts)) for start in range(0, len(ids), p.LENGTH)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_groups_stay_small(make):
    # Made-up rows: many equal ones without an id must not share a group.
    packed = p.pack_documents(make(*[(None, "same text")] * 500), p.default_tokenizer(), group_pieces=50)
    groups = {}
    for row in packed.collect():
        groups[row.sequence_id >> 32] = groups.get(row.sequence_id >> 32, 0) + len(row.pieces)
    assert sum(groups.values()) == 500 and max(groups.values()) < 150


def test_empty_table(make):
    assert p.pack_documents(make((1, "x")).limit(0), p.default_tokenizer()).count() == 0
