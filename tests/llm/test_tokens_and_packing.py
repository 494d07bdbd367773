"""Token files and sequence packing: round trips and packing bounds.

All texts are made up for the tests.
"""

import zlib

import numpy as np
from tokenizers import Tokenizer

from millrace.llm import packing, token_files, tokens

TEXTS = ["A short text.", None, "", "zwölf Boxkämpfer  jagen\n\n Viktor ", "many words in a row " * 900, "no_space" * 50]


def documents(spark):
    return spark.createDataFrame([(10 * i, text, "extra") for i, text in enumerate(TEXTS)], "doc_id long, text string, length string")


def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in TEXTS]


def test_bits_are_unpacked_from_any_place():
    for width in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64).astype(np.uint32)
        payload = token_files.pack_bits(ids, width)
        assert len(payload) == -(-1000 * width // 8)
        assert (token_files.unpack_bits(payload, width, 0, 1000) == ids).all()
        assert (token_files.unpack_bits(payload, width, 333, 777) == ids[333:777]).all()


def test_cut_texts_have_the_ids_of_the_whole(monkeypatch):
    path = tokens.tokenizer_file(token_files.TOKENIZER)
    whole = expected(path)
    for size in (1, 5, 64):
        for text, ids in zip(TEXTS, whole):
            pieces = [Tokenizer.from_file(path).encode(piece, add_special_tokens=False).ids for piece in tokens.text_pieces((text or "")[:300], size)]
            direct = Tokenizer.from_file(path).encode((text or "")[:300], add_special_tokens=False).ids
            assert sum(pieces, []) == direct


def test_words_looked_up_have_the_ids_of_the_whole_text():
    text = "In, in. Straße, ÀÉ; don't a,b ,, . , x. ÿ× ª º e\u0301x ſ. İ, in!! on$$$ it's. it.'s x'' a_b a_ (b) c) d-e f... g?!\u0301 h.\" no.\u00a0x i.1 j.²  in,  in\nIn, one.\nTwo 3, é, ä. <unk> "
    for name in (token_files.TOKENIZER, packing.TOKENIZER):
        path = tokens.tokenizer_file(name)
        for part in [text, *text.split("  "), " a, ", ",", " ", ""] * 2:
            assert tokens.encode(path, part).tolist() == [*Tokenizer.from_file(path).encode(part, add_special_tokens=False).ids, 0]


def test_token_files_return_what_was_written(spark, scratch_dir):
    path = tokens.tokenizer_file(token_files.TOKENIZER)
    token_files.write_token_files(documents(spark), scratch_dir, path, block_tokens=50)
    rows = sorted(token_files.document_tokens(token_files.read_token_files(spark, scratch_dir)).collect())
    start = 0
    for row, ids in zip(rows, expected(path), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_sequences_hold_every_piece_once_without_gaps(spark):
    path = tokens.tokenizer_file(packing.TOKENIZER)
    rows = packing.packed_sequences(documents(spark), path, capacity=64).collect()
    for doc_id, ids in enumerate(expected(path)):
        own = sorted((row for row in rows if row.doc_id == 10 * doc_id), key=lambda row: row.piece)
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == ids
        assert [row.start for row in own] == list(range(0, len(ids), 64))
    for number in {row.sequence_id for row in rows}:
        at = 0
        for row in sorted((row for row in rows if row.sequence_id == number), key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64


def test_packing_comes_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 1200, 5000)
    sequence, _ = packing.pack(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 2


def test_two_pieces_replace_the_smallest_when_they_fit_tighter():
    sequence, _ = packing.pack(np.array([60, 30, 25, 15]), 100)
    assert sequence.tolist() == [0, 1, 0, 0]
