import numpy as np

from featherlens.llm.hashing import Words
from featherlens.llm.tokens import KnownHashes


def words_of(*texts):
    parts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    words = Words(data, np.cumsum([0, *map(len, parts)]))
    raw = data.tobytes()
    return [(int(k), raw[a:b].decode()) for k, a, b in zip(words.text, words.starts, words.ends, strict=True)]


def test_words_of_every_script():
    assert words_of("“Été”—it's 3 ok", "他说hi。再见", "ไทย", "дом, мир…", "", "x") == [
        (0, "Été"), (0, "it"), (0, "s"), (0, "3"), (0, "ok"), (1, "他"), (1, "说"), (1, "hi"), (1, "再"), (1, "见"),
        (2, "ไ"), (2, "ท"), (2, "ย"), (3, "дом"), (3, "мир"), (5, "x")]


def test_a_hash_table_takes_more_keys_than_it_has_slots():
    table, keys = KnownHashes(), np.arange(1, 5_000_001, dtype=np.uint64)
    table.add(keys[:3_000_000], np.arange(3_000_000))
    table.add(keys[3_000_000:], np.arange(3_000_000, 5_000_000))
    assert (table.find(keys) == np.arange(5_000_000)).all() and table.find(keys[:5] + np.uint64(5_000_000)).max() == -1
