"""Phrases whose words stand together far more often than they stand apart.

Phrases are found by length, each length from the one before. The candidates of a
length (all their parts are frequent, so none that counts can be missing) go into
double-array tries of bounded size that every executor gets. numpy then advances
the states of all positions of a text together, word by word, and counts the
states in which a candidate ends; the tasks' counts are added up, packed closely
since there are nearly as many as words. The same pass
proposes the longer candidates: a frequent phrase with a word that often follows.

Texts are cut into words once. Words are kept as 64-bit hashes, in chunks of one
language, which every pass reads again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.storage import stored

#: Candidates of one trie; when there are more, further tries take further passes.
PHRASES_TOGETHER = 500_000
#: Bytes of text that a task holds before it cuts those of one language into words.
TEXT_TOGETHER = 4_000_000
#: Words of a chunk, up to the next break. Readers and writers hold at least a hundred rows, so rows must be small.
WORDS_TOGETHER = 16_384
#: Bytes of a row group: what every task that reads chunks holds at once.
ROW_GROUP = 16 << 20
#: Hashed pairs of a phrase and its next word that a task holds before it hands them on.
PAIRS_HELD = 2_000_000
#: Chunks for each part that counts are dealt to, and the least number of parts.
CHUNKS_PER_PART, LEAST_PARTS = 128, 200
_BREAK = b"\xff"  # stands in no UTF-8 text
_LETTERS = bytearray(range(256))
_LETTERS[65:91] = range(97, 123)
for _mark in b".,;:!?\n\x0b\x0c\r":
    _LETTERS[_mark] = 0xFF
_CHUNK = "lang string, codes binary, vocabulary array<struct<word:string,code:bigint,n:bigint>>"


def pieces(text: str) -> bytes:
    """The words of ``text``, A-Z lower-cased, with a break wherever punctuation parts them."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).replace(_BREAK, b" \xff ") + b" \xff "


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (lang, text) as chunks: all words' hashes in order, 0 for a break, and how often each word occurs."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    total = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = pieces(text.as_py())
            held.setdefault(lang, []).append(own)
            sizes[lang] = sizes.get(lang, 0) + len(own)
            total += len(own)
            if total > TEXT_TOGETHER:
                most = max(sizes, key=sizes.__getitem__)
                total -= sizes.pop(most)
                yield _chunks_of(most, b"".join(held.pop(most)))
    for lang, texts in held.items():
        yield _chunks_of(lang, b"".join(texts))


def _chunks_of(lang: str, text: bytes) -> pa.RecordBatch:
    """Chunks of one language, cut at breaks, which no phrase spans. Each has a share of the vocabulary of all."""
    words = pa.array(text.split(), pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_pylist()
    codes = np.fromiter((w != _BREAK and xxhash.xxh3_64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))
    places = words.indices.to_numpy()
    packed = codes[places]
    breaks = np.flatnonzero(packed == 0) + 1  # the last word is a break
    ends = np.unique(np.append(breaks[np.searchsorted(breaks, np.arange(WORDS_TOGETHER, len(packed), WORDS_TOGETHER))], len(packed)))

    real = np.array([w != _BREAK for w in vocabulary])
    counts = np.bincount(places, minlength=len(vocabulary))[real]
    known = pa.StructArray.from_arrays(
        [words.dictionary.filter(pa.array(real)).cast(pa.string()), pa.array(codes[real].view(np.int64)), pa.array(counts)],
        ["word", "code", "n"],
    )
    shares = pa.array(np.linspace(0, len(known), len(ends) + 1).astype(np.int32))
    rows = pa.array([part.tobytes() for part in np.split(packed, ends[:-1])], pa.binary())
    return pa.record_batch(
        [pa.array([lang] * len(ends)), rows, pa.ListArray.from_arrays(shares, known)], names=["lang", "codes", "vocabulary"]
    )


class PhraseTrie:
    """Phrases of one length as a double array: the state after a word is ``base[state] + letter``
    if ``parent`` names the state before there. A phrase's language is its first letter.
    ``words`` (hashes) have letters too, whether or not a phrase holds them."""

    def __init__(self, langs: list[str], phrases: np.ndarray, words: np.ndarray) -> None:
        first = np.array([self._code(lang) for lang in langs], np.uint64).reshape(-1, 1)
        rows = np.hstack([first, phrases.view(np.uint64)])
        self.codes = np.unique(np.concatenate([rows.ravel(), words.view(np.uint64)]))
        letters = np.searchsorted(self.codes, rows)
        # Frequent words get the low letters, so that the children of a state lie close together.
        order = np.argsort(-np.bincount(letters.ravel(), minlength=len(self.codes)), kind="stable")
        self.letters = np.empty(len(order), np.int64)
        self.letters[order] = np.arange(len(order))
        letters = self.letters[letters]

        self.free = np.zeros(0, bool)
        self.base, self.parent = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._grow(2 * len(rows) + len(order))
        self.free[0] = False  # the root
        by_path = np.lexsort(letters.T[::-1])
        paths = letters[by_path]
        states, node = np.zeros(1, np.int64), np.zeros(len(paths), np.int64)
        fresh = np.zeros(len(paths), bool)
        fresh[:1] = True
        for column in paths.T:
            fresh[1:] |= column[1:] != column[:-1]
            begins = np.flatnonzero(fresh)
            states = self._place(states, node[begins], column[begins])
            node = np.cumsum(fresh) - 1
        self.phrase = np.full(len(self.free), -1, np.int32)
        self.phrase[states[node]] = by_path
        self.base, self.parent = self.base.astype(np.int32), self.parent.astype(np.int32)
        del self.free

    @staticmethod
    def _code(lang: str) -> int:
        return xxhash.xxh3_64_intdigest(_BREAK + lang.encode("utf-8", "surrogatepass"))

    def _grow(self, size: int) -> None:
        more = max(0, size - len(self.free))
        if not more:
            return
        more += len(self.free) // 4
        self.free = np.concatenate([self.free, np.ones(more, bool)])
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.parent = np.concatenate([self.parent, np.full(more, -1)])

    def _place(self, states: np.ndarray, above: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Find room for the children of each state; ``above`` (sorted) has the number of each child's state."""
        begins = np.flatnonzero(np.diff(above, prepend=-1))
        sizes = np.diff(begins, append=len(above))
        out = np.empty(len(above), np.int64)
        window, start, last = 2048, 0, int(sizes.max(initial=0))
        for k in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            own = letters[begins[k] : begins[k] + sizes[k]]
            if 2 * sizes[k] <= last:  # the gaps that larger families left may do now
                start, last = 0, int(sizes[k])
            while True:
                self._grow(start + window + int(own[-1]) + 1)
                room = self.free[start + own[0] : start + own[0] + window].copy()
                for letter in own[1:].tolist():
                    room &= self.free[start + letter : start + letter + window]
                    if not room.any():
                        break
                else:
                    if room.any():
                        break
                start += window
            base = start + int(room.argmax())
            self.free[base + own] = False
            self.base[states[above[begins[k]]]] = base
            out[begins[k] : begins[k] + sizes[k]] = base + own
        # A single child fits anywhere.
        single = begins[sizes == 1]
        room = np.flatnonzero(self.free)
        if len(room) < len(single):
            self._grow(len(self.free) + len(single))
            room = np.flatnonzero(self.free)
        out[single] = room[: len(single)]
        self.free[out[single]] = False
        self.base[states[above[single]]] = out[single] - letters[single]
        self.parent[out] = states[above]
        return out

    def _letters_of(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.letters[at], -1)

    def _step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states after one more word each; -1 where no phrase goes on."""
        to = self.base[states] + letters
        good = (letters >= 0) & (to >= 0) & (to < len(self.parent))
        to[~good] = 0
        return np.where(good & (self.parent[to] == states), to, -1)

    def find(self, lang: str, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and number of every phrase in a text that is given as its words' hashes, and all words' letters."""
        start = self._step(np.zeros(1, np.int64), self._letters_of(np.array([self._code(lang)], np.uint64)))
        letters = self._letters_of(codes)
        at = np.flatnonzero(letters[: max(0, len(letters) - length + 1)] >= 0) if start[0] >= 0 else np.empty(0, np.int64)
        states = np.repeat(start, len(at))
        for k in range(length):
            states = self._step(states, letters[at + k])
            at, states = at[states >= 0], states[states >= 0]
        return at, self.phrase[states], letters


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte: first the lowest byte of each, then the next. Small ones compress well so."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel().astype(np.int64)


class PairParts:
    """Counted pairs of a phrase and a letter, dealt to ``parts`` so that those of one phrase
    spread over all. A part's pairs are numbered without gaps, sorted, and kept as differences."""

    def __init__(self, letters: int, parts: int) -> None:
        self.parts, self.width = parts, letters // parts + 1

    def pack(self, phrases: np.ndarray, letters: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """One row (part, pairs, counts) for each part that has any of the pairs, which are sorted."""
        part = (phrases + letters) % self.parts
        order = np.argsort(part, kind="stable")
        numbers, counts = (phrases * self.width + letters // self.parts)[order], counts[order]
        found, begins = np.unique(part[order], return_index=True)
        return pa.record_batch([
            pa.array(found), pa.array([_packed(np.diff(own, prepend=0)) for own in np.split(numbers, begins[1:])], pa.binary()),
            pa.array([_packed(own) for own in np.split(counts, begins[1:])], pa.binary()),
        ], names=["part", "pairs", "counts"])

    def total(self, rows: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, letter, count) of the pairs that the rows of one part count ``least`` times or more in all."""
        numbers = np.concatenate([np.cumsum(_unpacked(own.as_py())) for own in rows.column("pairs")])
        counts = np.concatenate([_unpacked(own.as_py()) for own in rows.column("counts")])
        order = np.argsort(numbers, kind="stable")
        numbers = numbers[order]
        begins = np.flatnonzero(np.diff(numbers, prepend=-1))
        sums = np.add.reduceat(counts[order], begins)
        numbers, sums = numbers[begins[sums >= least]], sums[sums >= least]
        phrases = numbers // self.width
        return phrases, numbers % self.width * self.parts + (rows.column("part")[0].as_py() - phrases) % self.parts, sums


def _count(chunks: DataFrame, phrases: DataFrame, words: np.ndarray, length: int, least: int, parts: int, onward: bool,
           whole: bool) -> DataFrame:
    """(key, next, n) over all chunks, from ``least`` on: how often each phrase occurs (``next`` NULL)
    and, with ``onward``, how often with which of the frequent ``words`` behind it (hashes).
    If ``phrases`` are the ``whole`` level, words are left out where none of them ends:
    a longer phrase is frequent only if the part without its first word is a candidate too."""
    rows = phrases.select("lang", "key", "codes").toArrow()
    codes = rows.column("codes").combine_chunks().flatten().to_numpy().reshape(-1, length)
    trie = PhraseTrie(rows.column("lang").to_pylist(), codes, words)
    size, alone = len(codes), len(trie.codes)  # stands for no word behind the phrase
    dealt = PairParts(alone + 1, parts)
    context = chunks.sparkSession.sparkContext
    shared = context.broadcast(trie)
    names = context.broadcast((rows.column("key").to_numpy(), trie.codes[np.argsort(trie.letters)].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        totals = np.zeros(size, np.int64)
        held: list[np.ndarray] = []

        def pairs() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return dealt.pack(found >> 32, found & 0xFFFFFFFF, counts)

        for batch in batches:
            for lang, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                at, found, letters = trie.find(lang, np.frombuffer(packed.as_buffer(), np.uint64), length)
                totals += np.bincount(found, minlength=len(totals))
                if onward:
                    # The last word of every chunk is a break, which has no letter.
                    following = letters[np.minimum(at + length, len(letters) - 1)]
                    inside = np.diff(at, append=-1) == 1 if whole else following >= 0
                    held.append(found[inside].astype(np.int64) << 32 | following[inside])
                    if sum(map(len, held)) > PAIRS_HELD:
                        yield pairs()
        if sum(map(len, held)):
            yield pairs()
        some = np.flatnonzero(totals)
        if len(some):
            yield dealt.pack(some, np.full(len(some), alone), totals[some])

    def add(rows: pa.Table) -> pa.Table:
        keys, words = names.value
        found, letters, counts = dealt.total(rows, least)
        after = pa.array(words[np.minimum(letters, alone - 1)], mask=letters == alone)
        return pa.table([pa.array(keys[found]), after, pa.array(counts)], names=["key", "next", "n"])

    found = chunks.select("lang", "codes").mapInArrow(run, "part long, pairs binary, counts binary")
    return found.groupBy("part").applyInArrow(add, "key long, next long, n long")


def _key(phrase: Column) -> Column:
    return F.xxhash64("lang", phrase)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns (lang, phrase, length, n), and (lang, n) with the number of all words.
    Occurrences may overlap; punctuation and line ends part phrases. A NULL
    language is ``und``; NULL and empty texts have no words.
    """
    texts = docs.filter(F.col(text_col) != "").select(F.coalesce(lang_col, F.lit("und")).alias("lang"), text_col)
    chunks = stored(texts.mapInArrow(_chunks, _CHUNK), "word_chunks", ROW_GROUP, "zstd")
    vocabulary = stored(
        chunks.select("lang", F.inline("vocabulary")).groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "vocabulary"
    )
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = vocabulary.filter(F.col("n") >= least).select("lang", "word", "code")
    known = words.select("code").distinct().toArrow().column("code").to_numpy()
    parts = max(LEAST_PARTS, chunks.count() // CHUNKS_PER_PART)
    candidates = words.select("lang", F.col("word").alias("phrase"), F.array("code").alias("codes"), _key(F.col("word")).alias("key"))
    levels = []
    for length in range(1, longest + 1):
        candidates = stored(candidates, "phrase_candidates")
        tries = -(-candidates.count() // PHRASES_TOGETHER)
        counts = [
            stored(
                _count(chunks, candidates.filter(F.pmod("key", F.lit(tries)) == k), known, length, least, parts,
                       length < longest, tries == 1), "phrase_counts"
            )
            for k in range(tries)
        ]
        if not counts:
            break
        every = counts[0]
        for more in counts[1:]:
            every = every.unionAll(more)
        totals = every.filter("next IS NULL").drop("next")
        frequent = stored(candidates.join(totals, "key"), "frequent_phrases")
        levels.append(frequent.select("lang", "phrase", F.lit(length).alias("length"), "n"))
        if length == longest:
            break
        often = every.filter("next IS NOT NULL")
        following = words.withColumn("next", F.col("code"))
        longer = frequent.drop("n").join(often.drop("n"), "key").join(following, ["lang", "next"]).select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("codes", F.array("code")).alias("codes")
        )
        ending = _key(F.substring_index("phrase", " ", -length))
        candidates = longer.withColumn("ending", ending).join(
            frequent.select(F.col("key").alias("ending")), "ending", "left_semi"
        ).select("lang", "phrase", "codes", _key(F.col("phrase")).alias("key"))
    phrases = levels[0] if levels else candidates.select("lang", "phrase", F.lit(1).alias("length"), F.lit(0).cast("long").alias("n"))
    for level in levels[1:]:
        phrases = phrases.unionAll(level)
    return phrases, sizes


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, first: int = 2000, covered_pct: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``first`` phrases of each language whose words belong together most.

    A phrase that occurs ``a`` times is cut in two at its weakest place; its
    score is 2,000,000 * a / (l + r), where l and r count the parts, so phrases
    whose parts never stand apart get 1,000,000. Phrases of which a longer one
    covers at least ``covered_pct`` percent are left out. Ties go to the more
    frequent phrase, then to the first in byte order. Returns lang, rank, phrase,
    a, l, r, n (all words of the language) and score; see ``frequent_phrases``
    for NULL and empty input.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, text_col, lang_col)
    counted = phrases.select("lang", "phrase", "n")
    several = phrases.filter("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length", F.split("phrase", " ").alias("words"))

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right"))
    cuts = cuts.join(counted.toDF("lang", "left", "l"), ["lang", "left"]).join(counted.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(CAST(a AS DECIMAL(20)) * 2000000) DIV NULLIF(CAST(l AS DECIMAL(20)) + r, 0)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: _part(start, size))))
    covers = several.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    share = F.col("longer").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * covered_pct
    kept = weakest.join(covers, ["lang", "phrase"], "left").filter(~F.coalesce(share, F.lit(False)))

    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    # Ranked in parts first, so that no task sorts a whole language.
    kept = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= first)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= first).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
