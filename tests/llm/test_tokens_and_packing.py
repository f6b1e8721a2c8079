"""Token ids against the tokenizers library, round trips, and packed sequences."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from crease.llm import bpe_trie
from crease.llm.bpe_trie import TrieBpe, encode_and_decode
from crease.llm.packing import Limits, pack, pack_documents
from crease.llm.tokenizer_files import tokenizer_file

TEXTS = ["", "The cat's  hat,\n\n  isn't here. ", "naïve İstanbul ΣΑΣ fi ½", "日本語 テキスト　x \xa0 y", "a<|endoftext|> b", "\x1cab\x1d c", "aaaaaaaaaaaa 123 4567 'LL", "\0 x\0"]


def test_trie_encoding_equals_library_and_round_trips(table, odd_rows):
    rows = [(100 + i, t) for i, t in enumerate(TEXTS)] + odd_rows
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in encode_and_decode(table(rows), tokenizer_file("byte_bpe_50k.json")).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ",".join(map(str, ids)) and found[i].n_tokens == len(ids)
        assert found[i].decoded == (text or "")


def test_long_words_and_line_breaks_equal_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["a" * 5000, "ab" * 90 + " " + "ab" * 900, "one.\nTwo\nthree", "\nfour ", "five\n six", "\n", " ", "seven\n\neight nine"]
    with open(path, encoding="utf-8") as f:
        found = TrieBpe(f.read()).encode(texts)
    assert found == [",".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in texts]


def test_known_words_are_not_encoded_again(monkeypatch):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        bpe = TrieBpe(f.read())
    walked = []
    walk = bpe.walk
    monkeypatch.setattr(bpe, "walk", lambda words: walked.extend(words) or walk(words))
    monkeypatch.setattr(bpe_trie, "MAX_CACHED", 3)
    bpe.encode(["one two three four"])
    bpe.encode(["one two\none five"])  # beyond the limit, words in use stay
    assert sorted(walked) == sorted([b"one", b" two", b" three", b" four", b"\n", b" five"])


def test_packed_pieces_rebuild_every_document(table, odd_rows):
    rows = [(100 + i, t) for i, t in enumerate(TEXTS)] + odd_rows
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = pack_documents(table(rows), tokenizer_file("word_bpe_49k.json")).collect()
    for i, text in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in own) == ids and own[0].doc_tokens == len(ids) // 4
        assert all(p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) for p in own)
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # full, or a power of two: no padding


def test_packing_respects_all_limits():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 300, 200)
    masked = (lengths * rng.random(200)).astype(int)
    limits = Limits(tokens=256, segments=4, loss_tokens=100)
    sequences = pack(lengths, masked, limits)
    total = np.zeros(200, int)
    for pieces in sequences:
        assert len(pieces) <= 4 and sum(n for _, _, n in pieces) <= 256
        assert sum(max(0, s + n - max(s, masked[i])) for i, s, n in pieces) <= 100
        for i, start, n in pieces:
            assert start == total[i]
            total[i] += n
    assert (total == lengths).all()


def test_empty_table(table):
    assert pack_documents(table([]), tokenizer_file("word_bpe_49k.json")).count() == 0
