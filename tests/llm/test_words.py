import numpy as np
import xxhash

from vitrine.llm import words


def test_tables_of_many_words_stay_small():
    made_up = [f"w{i}" for i in range(150_000)]
    table = words.WordTable()
    hashes = words.word_hashes(" ".join(made_up), table)
    assert np.array_equal(hashes, np.array([xxhash.xxh3_64_intdigest(word) for word in made_up], np.uint64))
    assert len(table) <= 100_000
