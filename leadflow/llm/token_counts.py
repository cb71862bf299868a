"""Number of tokens per text under a byte-level BPE vocabulary, without making the tokens.

Budgets and context limits need the count alone. Each task lays the new words of
its texts side by side in flat arrays. In every step each word's pair of lowest
rank is merged at all its places, in all words at once; words without a pair left
leave the arrays, and the symbols they still have are their number of tokens.
The numbers are kept, in a store of bounded size, for the texts that follow.

A step takes time in proportion to what is left, and a word takes as many steps
as it has different merges, so only unbroken runs of many thousand letters are slow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from leadflow.llm.bpe import byte_letters

#: How byte-level vocabularies part a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS_KEPT = 200_000
#: Texts whose new words are merged side by side.
TEXTS_TOGETHER = 250
#: Latin, Greek and Cyrillic, punctuation, Han, kana and Hangul: all versions of Unicode agree on these.
_FAMILIAR = regex.compile(r"[\x00-ԯ‐-⁞　-鿿가-힣]*+")
_NEVER = np.iinfo(np.int64).max


class TokenCounter:
    """One vocabulary, with the numbers of tokens of the words met so far."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in spec["model"]["merges"]], np.int64)
        self.merged = np.array([ids[a + b] for a, b in spec["model"]["merges"]], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.bytes = np.array([ids[x] for x in byte_letters()], np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = frozenset(special)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORDS)
        self.split = Split(Regex(WORDS), "isolated")
        self.known: dict[str, int] = {}

    def _rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place ``at``."""
        right = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[right]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        good = (self.pairs[found] == pair) & (word[at] == word[right]) & (right > at)
        return np.where(good, self.ranks[found], _NEVER)

    def surviving(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each (not empty) word has once no pair is left to merge."""
        left = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), left)
        rank = self._rank(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            left[word[starts]] = sizes
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            keep = lowest != _NEVER  # words without a pair are done
            at = np.flatnonzero(keep & (rank == lowest))
            # In a row of equal symbols every second pair is merged, from the left.
            step = np.arange(len(at))
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, step, 0))
            at = at[(step - row) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            if len(moved):
                changed = np.concatenate([moved, np.maximum(moved - 1, 0)])
                rank[changed] = self._rank(symbols, word, changed)
        return left

    def _words(self, text: str) -> list[str]:
        if _FAMILIAR.fullmatch(text):
            return self.words.findall(text)
        # Which characters are letters differs between versions of Unicode; the tokenizer's own decides.
        return [word for word, _ in self.split.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        """Each text's number of tokens; a special token's string is one token."""
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        split = []
        for text in texts:
            parts = self.parts.split(text) if self.parts else [text]
            split.append([w for p in parts for w in ([p] if p in self.special else self._words(p))])
        if new := list({w for words in split for w in words} - self.known.keys() - self.special):
            sizes = self.surviving([w.encode("utf-8", "surrogatepass") for w in new])
            self.known.update(zip(new, sizes.tolist(), strict=True))
        self.known.update(dict.fromkeys(self.special, 1))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def with_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text; 0 for NULL and empty texts.

    The driver reads ``tokenizer_file``, a byte-level BPE of the ``tokenizers``
    library. A column named ``n_tokens`` is replaced; all others stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(definition.value)
        for texts in batches:
            sizes: list[int] = []
            for start in range(0, len(texts), TEXTS_TOGETHER):
                sizes += counter.count([t or "" for t in texts.slice(start, TEXTS_TOGETHER).to_pylist()])
            yield pa.array(sizes, pa.int64())

    return docs.withColumn("n_tokens", counted(text_col))
