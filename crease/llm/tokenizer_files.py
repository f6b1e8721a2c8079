"""Tokenizer files, sent once to the executors, and exact encoding with a cache of words."""

import os
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

MAX_CACHED = 300_000  # words, some 60 MB


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def send_file(spark: SparkSession, path: str):
    """Broadcast a tokenizer's JSON text (a few MB, whatever the data)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordCachedTokenizer:
    """The ids that a tokenizer gives whole texts, computed once per distinct word.

    For tokenizers that drop white space and split at it, as word_bpe_49k
    does: the ids of a text are then those of its words in order.
    """

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """As _encode, for words of letters only: encoded as one text and cut where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        cuts = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(cuts) != len(words):
            return self._encode(words)
        data, cuts = ids.tobytes(), cuts.tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Cache the ids of new words; a comma or full stop after letters is a token of its own."""
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        marked = [w for w in new if w[-1] in ",." and w[:-1].isalpha()]
        plain = list((set(new).difference(marked) | {w[:-1] for w in marked} | {",", "."}).difference(self.known))
        letters = [w for w in plain if w.isalpha()]
        others = [w for w in plain if not w.isalpha()]
        for at in range(0, len(letters), 5000):
            some = letters[at : at + 5000]
            self.known.update(zip(some, self._encode_letters(some), strict=True))
        self.known.update(zip(others, self._encode(others), strict=True))
        for w in marked:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit unsigned integers in the machine's order."""
        split = []
        for text in texts:
            if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
                split.append(None)  # white space to Python alone
                continue
            if "|>" not in text:
                try:  # lower-casing Latin-1 text early changes no id and leaves fewer distinct words
                    text.encode("latin-1")
                    text = text.lower()
                except UnicodeEncodeError:
                    pass
            split.append(text.split())
        self._learn(set().union(*(w for w in split if w)))
        get = self.known.__getitem__
        return [self._encode([text])[0] if words is None else b"".join(map(get, words)) for text, words in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def word_cached(source: str) -> WordCachedTokenizer:
    """The tokenizer of this worker process, with the words it has seen.

    A task clears it (``word_cached.cache_clear()``) when it ends, since idle workers keep their memory.
    """
    return WordCachedTokenizer(source)
