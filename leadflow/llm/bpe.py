"""Byte-pair encoding and decoding of whole texts with an existing vocabulary.

Reads tokenizer files of the ``tokenizers`` library whose model is byte-level
BPE with word ends, and gives the same ids. Each task encodes a batch of texts
together: their new words are laid side by side, an index maps every pair of
neighbouring symbols to all its positions, and merges are applied by rank, each
to all its positions at once, updating the lists of the pairs it touches. The
words' ids are kept, in a store of bounded size, for the task's batches that follow.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

WORDS_KEPT = 200_000
#: Texts whose new words are encoded side by side.
TEXTS_TOGETHER = 250
#: Latin text and general punctuation, on which all versions of Unicode agree.
_FAMILIAR = regex.compile(r"[\x00-\u02AF\u2010-\u2027\u20AC]*+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """One vocabulary, with the words it has encoded so far."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner, self.last = [ids[x] for x in letters], [ids[x + end] for x in letters]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (ids | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        self.normalizer, self.split = Tokenizer.from_str(definition).normalizer, Split(Regex(pattern), "removed", invert=True)
        self.known = {t: np.uint32(i).tobytes() for t, i in self.special.items()}

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` together, by the positions of their pairs."""
        symbols: list[int] = []
        starts = []
        for word in words:
            raw = word.encode("utf-8", "surrogatepass")
            starts.append(len(symbols))
            symbols += [self.inner[b] for b in raw[:-1]]
            symbols += [self.last[raw[-1]], -1]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: dict[tuple[int, int], list[int]] = {}
        for k, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            if pair in self.merges:
                places.setdefault(pair, []).append(k)
        active = [(self.merges[pair], pair) for pair in places]
        heapq.heapify(active)
        while active:
            (_, merged), pair = heapq.heappop(active)
            a, b = pair
            for k in sorted(places.pop(pair)):
                right = after[k]
                if symbols[k] != a or right >= len(symbols) or symbols[right] != b:
                    continue  # a merge before this one took a symbol away
                symbols[k], symbols[right] = merged, -2
                after[k] = after[right]
                before[after[k]] = k
                for at in (before[k], k):
                    if at >= 0:
                        new = (symbols[at], symbols[after[at]])
                        if new in self.merges:
                            if new not in places:
                                places[new] = []
                                heapq.heappush(active, (self.merges[new], new))
                            places[new].append(at)
        flat = np.array(symbols, np.int64)
        kept = np.concatenate([[0], np.cumsum(flat >= 0)])
        packed = flat[flat >= 0].astype("<u4").tobytes()
        bounds = kept[np.array([*starts, len(symbols)])].tolist()
        for k, word in enumerate(words):
            self.known[word] = packed[4 * bounds[k] : 4 * bounds[k + 1]]

    def _pieces(self, text: str) -> list[str]:
        """The normalised words of ``text``."""
        if _FAMILIAR.fullmatch(text):
            return self.pattern.findall(unicodedata.normalize("NFC", text).lower())
        # Which characters are letters differs between versions of Unicode; the tokenizer's own decides.
        return [word for word, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.parts.split(text) if self.parts else [text]
            split.append([x for p in parts for x in ([p] if p in self.special else self._pieces(p))])
        if len(self.known) > WORDS_KEPT:
            self.known = {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        if new := list({w for words in split for w in words} - self.known.keys()):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids, parted by spaces, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _definition(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", check: bool = False) -> DataFrame:
    """``docs`` with the text replaced by ``token_ids``: packed little-endian unsigned
    32-bit integers (``numpy.frombuffer(ids, '<u4')``), the form token files are stored in.

    With ``check``, ``decoded`` holds the text that the ids decode to. NULL and
    empty texts have no ids. All other columns stay, but for any that are named
    like the new ones. ``tokenizer_file`` is read by the driver.
    """
    shared = _definition(docs, tokenizer_file)
    added = [T.StructField("token_ids", T.BinaryType()), *([T.StructField("decoded", T.StringType())] if check else [])]
    others = [c for c in docs.columns if c not in (text_col, *(f.name for f in added))]
    shape = T.StructType([*(docs.schema[c] for c in others), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)  # goes with the task, as workers are reused for other work
        for batch in batches:
            for start in range(0, len(batch), TEXTS_TOGETHER):
                *kept, texts = batch.slice(start, TEXTS_TOGETHER).columns
                ids = encoder.encode([t or "" for t in texts.to_pylist()])
                new = [pa.array(ids, pa.binary()), *([pa.array(map(encoder.decode, ids), pa.string())] if check else [])]
                yield pa.record_batch([*kept, *new], names=shape.names)

    return docs.select(*others, text_col).mapInArrow(run, shape)


def decode(tokens: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text of packed ids; empty for NULL."""
    shared = _definition(tokens, tokenizer_file)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)  # goes with the task, as workers are reused for other work
        for ids in batches:
            yield pd.Series([encoder.decode(x or b"") for x in ids], dtype=object)

    return tokens.withColumn("decoded", decoded(ids_col))
