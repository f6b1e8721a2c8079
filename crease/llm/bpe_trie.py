"""Byte-level BPE for whole texts by one depth-first walk over a trie of distinct words.

The BPE encoding of a word ends in exactly one token that is compatible with
the encoding of what comes before it.  So the last token of each prefix
determines its whole encoding, and a walk over the trie of all distinct words
computes it once for every shared prefix.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tokenizer_files import send_file
from crease.session import ship_package

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TWO_SPACES = regex.compile(r"\s\s")
CUTS = regex.compile(r"(?<=\S)(?= \S)")
DEEP = 200  # bytes of a word
MAX_CACHED = 600_000  # words, some 120 MB
AT_ONCE = 2000  # texts


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieBpe:
    def __init__(self, source: str):
        spec = json.loads(source)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {str(i): bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.bytes_of |= {str(i): t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}  # when two tokens merge
        self.made: dict[int, int] = {}  # when a token is made
        self.right_edge = {i: (i,) for i in vocab.values()}  # last tokens while a token is put together
        self.left_edge = {i: (i,) for i in vocab.values()}
        stable = {i for t, i in vocab.items() if len(t) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b, token = vocab[a], vocab[b], vocab[a + b]
            self.rank[a, b] = rank
            if token in self.made:
                continue
            self.made[token] = rank
            self.right_edge[token] = (*self.right_edge[b], token)
            self.left_edge[token] = (*self.left_edge[a], token)
        for token, rank in self.made.items():
            a, b = self.left_edge[token][-2], self.right_edge[token][-2]
            if a in stable and b in stable and self._stay_apart(a, b, until=rank):
                stable.add(token)
        self.vocab = {self.bytes_of[str(i)]: i for i in stable}
        self.reach: dict[bytes, int] = {}  # the longest token by its last three bytes
        for token in self.vocab:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.fits: dict[tuple[int, int], bool] = {}
        self.known = {t: str(i) for t, i in self.special.items()}  # decimal ids, joined by commas, of pre-tokens and fields

    def _stay_apart(self, a: int, b: int, until: float = inf) -> bool:
        """Whether no merge crosses from token a to token b while both are put together.

        Follows the tokens on either side of the border in the order in which
        they are made.  Equal merges happen from left to right.
        """
        left, right, i, j = self.right_edge[a], self.left_edge[b], 0, 0
        while True:
            next_left = self.made[left[i + 1]] if i + 1 < len(left) else inf
            next_right = self.made[right[j + 1]] if j + 1 < len(right) else inf
            meet = self.rank.get((left[i], right[j]), inf)
            if meet < until and meet < next_left and meet <= next_right:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def walk(self, words: list[bytes]) -> Iterator[list[int]]:
        """The encoding of each word of a sorted list, in depth-first order of their trie.

        ``last[n]`` is the last token of the current path's first n bytes, and
        ``came[n]`` the length of the path before that token.  They are worked
        out when a word first needs them, and kept for the words that follow.
        """
        vocab, fits, reach = self.vocab, self.fits, self.reach
        last: list[int | None] = [-1]
        came, path, word = [0], b"", b""

        def find(end: int) -> int:
            start = end - reach.get(word[end - 3 if end > 3 else 0 : end], 2)
            for start in range(start if start > 0 else 0, end):
                token = vocab.get(word[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start]
                    if before is None:
                        before = find(start)
                    pair = (before, token)
                    ok = fits.get(pair)
                    if ok is None:
                        ok = fits[pair] = self._stay_apart(*pair)
                    if not ok:
                        continue
                last[end] = token
                came[end] = start
                return token
            raise ValueError("the vocabulary lacks a byte")

        for word in words:
            shared = 0
            for x, y in zip(path, word):
                if x != y:
                    break
                shared += 1
            size = len(word)
            last[shared + 1 :] = [None] * (size - shared)
            came[shared + 1 :] = [0] * (size - shared)
            if size > DEEP:  # from the front, so that no search goes deep
                for end in range(shared + 1, size):
                    find(end)
            if last[size] is None:
                find(size)
            path = word
            out, at = [], size
            while at:
                out.append(last[at])
                at = came[at]
            yield out[::-1]

    @staticmethod
    def _pieces(field: str) -> list[str]:
        """The field's pre-tokens; a space and letters, perhaps with a final mark, need no pattern."""
        if field[0] == " ":
            if field[1:].isalpha():
                return [field]
            if field[-1] in ",." and field[1:-1].isalpha():
                return [field[:-1], field[-1]]
        return PIECES.findall(field)

    def _learn(self, fields: set[str]) -> None:
        """Add the encodings of new text fields."""
        if len(self.known) > MAX_CACHED:  # words that are frequent come again here
            self.known = {f: self.known[f] for f in fields.union(self.special) if f in self.known}
        if len(self.fits) > MAX_CACHED:
            self.fits.clear()
        known = self.known
        cut = {f: self._pieces(f) for f in fields.difference(known)}
        new = {p.encode(): p for p in set().union(*cut.values()).difference(known)}
        words = sorted(new)
        for word, ids in zip(words, self.walk(words), strict=True):
            known[new[word]] = ",".join(map(str, ids))
        for field, pieces in cut.items():
            if len(pieces) > 1:
                known[field] = ",".join([known[p] for p in pieces])

    def _split(self, text: str) -> list[str]:
        """Cut the text where a token must start: at a single space or line break between other characters."""
        if TWO_SPACES.search(text):
            return CUTS.split(text)
        return [f for f in text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if f] if "\0" not in text else [text]

    def encode(self, texts: list[str]) -> list[str]:
        """Each text's ids in decimal, joined by commas."""
        parts = []
        for text in texts:
            if any(s in text for s in self.special):
                found = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
                parts.append([x for f in found if f for x in ([f] if f in self.special else self._split(f))])
            else:
                parts.append(self._split(text))
        self._learn(set().union(*parts))
        return [",".join(map(self.known.__getitem__, p)) if text else "" for text, p in zip(texts, parts, strict=True)]

    def decode(self, ids: str) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


@lru_cache(maxsize=1)
def trie_bpe(source: str) -> TrieBpe:
    """The encoder of this worker process, with the words it has seen in earlier tasks."""
    return TrieBpe(source)


def encode_and_decode(docs: DataFrame, vocabulary: str, texts: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids and decoded (or, without ``texts``, their SHA-256) of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file.  Null counts as the
    empty text, which has no ids.  Special tokens in a text get their own id.
    """
    ship_package(docs.sparkSession)
    source = send_file(docs.sparkSession, vocabulary)

    def digest(text: str) -> str:
        return text if texts else hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = trie_bpe(source.value)
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                some = batch.iloc[at : at + AT_ONCE]
                ids = bpe.encode(some["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": some["doc_id"],
                    "n_tokens": [x.count(",") + 1 if x else 0 for x in ids],
                    "ids": [digest(x) for x in ids],
                    "decoded": [digest(bpe.decode(x)) for x in ids],
                })

    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, n_tokens long, ids string, decoded string")
