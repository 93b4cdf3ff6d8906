import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featherlens.llm.hashing import text_slices
from featherlens.llm.packing import pack_documents, plan_sequences
from featherlens.llm.token_files import read_token_files, token_index, write_token_files
from featherlens.llm.tokens import PieceEncoder, ids_crc32

#: Made-up texts around every place where a text may be cut.
TEXTS = ["", " ", "  ", " a", "a ", "a  b", "a   b", "a\n b", " \n b  ", "<|endoftext|> x", "can't  do", "Ünï ́x", "a\n\nb",
         "\x85 x\x1cy  z", "日本 語 12 3", "ΣΑΣ Σ x", "é ́e", "a 's b", "a.\n\n\nb.", "x.\nTo. ", "5kg a;b", "STRASSE straße Ÿ ÿ"]


def whole(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [[*e.ids, end] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_vocabulary", "byte_vocabulary"])
def test_pieces_encode_like_whole_texts(name, request):
    path = request.getfixturevalue(name)
    ((_, data, offsets),) = text_slices([pa.record_batch({"text": TEXTS * 2})])
    ids, bounds = PieceEncoder(path).encode(data, offsets, 2)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == whole(path, TEXTS * 2, 2)


@pytest.mark.parametrize("lengths", [[64], [1] * 500, [33] * 90 + [31] * 40, list(range(1, 65)) * 9, []])
def test_plan_uses_every_piece_once_and_never_overflows(lengths):
    histogram = np.bincount(lengths, minlength=65) if lengths else np.zeros(65, int)
    plan = plan_sequences(histogram, 64)
    used = np.zeros(65, int)
    for repeats, parts in plan:
        assert repeats > 0 and sum(length * count for length, count in parts) <= 64
        for length, count in parts:
            used[length] += repeats * count
    assert used.tolist() == histogram.tolist()


def test_packed_pieces_hold_all_ids(odd_docs, no_docs, word_vocabulary):
    rows = pack_documents(odd_docs, word_vocabulary, size=512).collect()
    documents = [(r.doc_id, ids) for r, ids in zip(odd_docs.collect(), whole(
        word_vocabulary, [r.text or "" for r in odd_docs.collect()], 2), strict=True)]
    want = sorted((str(i), at, len(ids[at:at + 512]), ids_crc32(np.array(ids[at:at + 512])), len(ids))
                  for i, ids in documents for at in range(0, len(ids), 512))
    assert sorted((str(r.doc_id), r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512 and sorted(sequences) == list(range(len(sequences)))
    assert pack_documents(no_docs, word_vocabulary).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, byte_vocabulary, tmp_path):
    docs = odd_docs.filter("doc_id > 1")
    write_token_files(docs, str(tmp_path / "ids"), byte_vocabulary)
    files = read_token_files(spark, str(tmp_path / "ids"))
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    want = whole(byte_vocabulary, [r.text or "" for r in rows], 0)
    assert [r.ids for r in files.orderBy("doc_id").collect()] == want
    starts = np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert [tuple(r) for r in token_index(files).orderBy("doc_id").collect()] == [
        (r.doc_id, at, len(ids), ids_crc32(np.array(ids))) for r, at, ids in zip(rows, starts, want, strict=True)]
    write_token_files(no_docs, str(tmp_path / "none"), byte_vocabulary)
    assert token_index(read_token_files(spark, str(tmp_path / "none"))).count() == 0
