import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import token_files as t


def expected(texts):
    tokenizer, start, out = Tokenizer.from_file(t.default_tokenizer()), 0, []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_ids_equal_those_of_the_tokenizer(spark, documents, texts):
    assert sorted(map(tuple, t.token_index(documents).collect())) == expected(sorted(texts.items()))


def test_odd_rows(make):
    rows = [(3, "It's 42%, Ünïcode ﬁ ǅ İI"), (1, None), (2, ""), (2, "twice"), (None, "no id"), (9, "á e x\x1cy \U0001f600 ΟΔΟΣ'll" * 50)]
    got = sorted(map(tuple, t.token_index(make(*rows)).collect()), key=lambda x: x[1])
    ordered = [rows[4], rows[1], *sorted(rows[2:4], key=lambda x: got[2][2] != 1 and x[1] == ""), rows[0], rows[5]]
    assert got == expected(ordered)


def test_empty_table(make):
    assert t.token_index(make((1, "x")).limit(0)).count() == 0


def test_single_documents_are_read_alone(spark, make, tmp_path):
    folder = f"{tmp_path}/tokens"
    t.write_tokens(make(*[(x, f"word {x}") for x in range(50)]), folder, t.default_tokenizer())
    rows = t.read_tokens(spark, folder, [7, 31, 99]).collect()
    whole = {row.doc_id: row for row in t.read_tokens(spark, folder).collect()}
    assert {row.doc_id for row in rows} == {7, 31} and all(row == whole[row.doc_id] for row in rows)


def test_damage_is_found_and_other_tools_can_unpack(tmp_path):
    import zstandard

    t.write_file(str(tmp_path), "a", [(1, b"one" * 9), (None, b""), (2, b"two" * 9)])
    assert list(t.read_file(str(tmp_path), "a")) == [(1, 0, b"one" * 9), (None, 27, b""), (2, 27, b"two" * 9)]
    data = bytearray((tmp_path / "a").read_bytes())
    with zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True) as stream:
        assert stream.read(1000).startswith(b"one" * 9)
    data[11] ^= 1  # deliberately corrupted
    (tmp_path / "a").write_bytes(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(t.read_file(str(tmp_path), "a", {1}))
    assert len(list(t.read_file(str(tmp_path), "a", {2}))) == 1


def test_rows_without_an_id_spread_over_ranges(spark, make):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        docs = make(*[(None if x % 3 == 0 else x, f"text {x}") for x in range(3000)])
        parts = t.in_id_order(docs).where("doc_id is null").selectExpr("spark_partition_id() AS part").distinct().count()
    finally:
        spark.conf.set(name, before)
    assert parts > 1
