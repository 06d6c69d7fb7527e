"""Grouping spelling variants: words that differ from a more frequent one by a single letter.

Comparing all pairs of words is out of the question, and so is writing out every
word one letter away from each. Instead the alphabet is reduced: every letter is
hashed to one of a few symbols. Words one edit apart are at most one edit apart
after that, and a reduced word has few neighbours, so all of them are generated
and joined with the reduced vocabulary. What meets there is compared letter by
letter.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.worktables import WorkTables

MIN_LETTERS = 6
MIN_COUNT = 5
# A variant's form is at least so many times as frequent.
FORM_FACTOR = 5
# Words longer than this stay out of the tables of neighbours, which then hold a hash in their place.
INLINE_LETTERS = 64

LETTERS = "a-zÀ-ÿ"
_PIECE = 1 << 18
_FLUSH = 50_000
_GAP = re.compile(f"[^{LETTERS}]")
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other characters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of about a quarter of a million characters, cut between words, so that lists of words stay short."""
    start = 0
    while len(text) - start > _PIECE:
        gap = _GAP.search(text, start + _PIECE)
        if not gap:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:] if start else text


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often (``n``) each ``word`` of at least so many letters occurs in all texts, if at least ``min_count`` times.

    Words are unbroken runs of the letters A-Z and U+00C0 to U+00FF, with A-Z in
    lower case. Null texts have none.
    """
    long_word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in pieces(lower_ascii(text.as_py() or "")):
                    counts.update(long_word.findall(piece))
                if len(counts) > _FLUSH:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def alphabet_size(words: int) -> int:
    """Symbols of the reduced alphabet: enough for more reduced words of nine letters than there are words."""
    return max(3, int(np.ceil(words ** (1 / 9))))


def reduced_neighbours(words: list[str], symbols: int) -> np.ndarray:
    """Hashes of equally long words after reducing, one row a word: the reduced word first, then all that are one edit away.

    A symbol left out of a run of equal ones, or put into it, gives the same word
    wherever in the run it is; those repeats are zero.
    """
    length = len(words[0])
    code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (code * np.uint64(0xD1B54A32D192ED03) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
        power = np.cumprod(np.concatenate(([np.uint64(1)], np.full(length, _BASE, np.uint64))), dtype=np.uint64)
        before = np.zeros((len(words), length + 1), np.uint64)
        np.cumsum(x * power[:length], axis=1, out=before[:, 1:], dtype=np.uint64)
        whole = before[:, -1:]
        deleted = before[:, :-1] + (whole - before[:, 1:]) * _INVERSE
        deleted[:, :-1][x[:, :-1] == x[:, 1:]] = 0
        found = [whole, deleted]
        for s in range(1, symbols + 1):
            symbol = np.uint64(s)
            replaced = whole + (symbol - x) * power[:length]
            inserted = before + symbol * power + (whole - before) * np.uint64(_BASE)
            same = x == symbol
            replaced[same] = 0
            inserted[:, :-1][same] = 0
            found += [replaced, inserted]
    return np.concatenate(found, axis=1)


def _reduced(words: DataFrame, symbols: int) -> DataFrame:
    """``words`` (word, n) with ``own``, the hash of the reduced word, and ``near``, those of all words up to an edit away."""

    def reduce_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list] = {}
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                by_length.setdefault(len(word), []).append((word, n))
            for length, some in by_length.items():
                step = max(1, 40_000 // length)
                for k in range(0, len(some), step):
                    texts, counts = zip(*some[k : k + step], strict=True)
                    hashes = reduced_neighbours(list(texts), symbols)
                    kept = hashes != 0
                    kept[:, 0] = True
                    ends = np.concatenate(([0], np.cumsum(kept.sum(1)))).astype(np.int32)
                    near = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[kept].view(np.int64)))
                    own = pa.array(hashes[:, 0].copy().view(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(counts, pa.int64()), own, near], ["word", "n", "own", "near"])

    return words.select("word", "n").mapInArrow(reduce_words, "word string, n bigint, own bigint, near array<bigint>")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by exactly one letter put in, left out or replaced: word, near_word, near_n.

    Every pair is given in both directions. The neighbours are many times as
    many as the words, which Spark's estimate of their size does not show; the
    merge hints keep it from collecting them for a broadcast.
    """
    reduced = _reduced(words, alphabet_size(words.count()))
    letters = F.char_length("word")
    others = reduced.select("own", F.col("word").alias("near_word"), F.col("n").alias("near_n"))

    def one_edit(pairs: DataFrame) -> DataFrame:
        return pairs.where(F.levenshtein("word", "near_word", 1) == 1).select("word", "near_word", "near_n")

    short = reduced.where(letters <= INLINE_LETTERS).select("word", F.explode("near").alias("own"))
    found = one_edit(short.hint("merge").join(others.where(F.char_length("near_word") <= INLINE_LETTERS + 1), "own"))
    # A long word has so many neighbours that only its hash goes along; the few that meet a word fetch it again.
    long = reduced.where(letters > INLINE_LETTERS).withColumn("hash", F.xxhash64("word"))
    met = long.select("hash", F.explode("near").alias("own")).hint("merge").join(others.where(F.char_length("near_word") >= INLINE_LETTERS), "own")
    return found.unionByName(one_edit(met.join(long.select("hash", "word").hint("merge"), "hash")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per frequent word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's ``form`` is the most frequent word one edit away (of equally
    frequent ones the first in code-point order), if it is at least
    ``FORM_FACTOR`` times as frequent as the word, else null. ``root`` is where
    forms of forms end, the word itself if it has none. ``n_near`` counts the
    words one edit away. Repeated documents count each time.
    """
    tables = WorkTables(docs.sparkSession, "spelling")
    words = tables.keep(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near_word")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near.hint("merge"), "word", "left")
    has_form = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    found = tables.keep(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near_word")).alias("form"), F.when(has_form, -F.col("best.order")).alias("form_n")),
        "forms",
    )
    # Each turn looks two, four, eight forms ahead. Forms grow in frequency, so chains are short and end.
    roots, turn = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = tables.keep(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{turn}")
        roots, turn = ahead.select("word", "root"), turn + 1
        if ahead.where("moved").isEmpty():
            break
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
