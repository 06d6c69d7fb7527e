"""Rule-based quality filter: a cascade whose order is learned from a sample.

Every rule rejects a document by itself, so their order never changes a
verdict, only its cost. ``plan_cascade`` runs each rule on a small sample, and
orders the rules by rejections per second; a rule then only sees the documents
that all earlier ones let pass.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import wordblocks as wb

SAMPLE_ROWS = 2000
SAMPLE_PARTITIONS = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_BANG = np.zeros(256, bool)
_BANG[[*b"!?"]] = True
_LEADS_CHAR = np.ones(256, bool)
_LEADS_CHAR[0x80:0xC0] = False


class TextStats:
    """Statistics of a block of texts, one value per text, each computed when first asked for."""

    def __init__(self, block: wb.Block):
        self.block = block

    def subset(self, rows: np.ndarray) -> "TextStats":
        """Statistics of some of the texts only."""
        if len(rows) == self.block.rows:
            return self
        sizes = np.diff(self.block.bounds)[rows]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        starts = self.block.bounds[rows]
        data = np.concatenate([self.block.data[a : a + n] for a, n in zip(starts, sizes, strict=True)] or [self.block.data[:0]])
        return TextStats(wb.Block(0, len(rows), data, bounds))

    def count(self, table: np.ndarray) -> np.ndarray:
        return self.block.per_text(table[self.block.data])

    @cached_property
    def words(self) -> wb.Words:
        return wb.words(self.block, wb.NON_SPACE)

    @cached_property
    def hashes(self) -> np.ndarray:
        return wb.word_hashes(self.block.data, self.words)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(wb.NON_SPACE & _LEADS_CHAR)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        data, out = self.block.data.tobytes(), np.zeros(self.block.rows, np.int64)
        for k, (a, b) in enumerate(zip(self.block.bounds[:-1], self.block.bounds[1:], strict=True)):
            lines = [x for x in data[a:b].split(b"\n") if x and not x.isspace()]
            out[k] = len(lines) - len(set(lines))
        return out

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        return self._covered(8)

    @cached_property
    def n_stuttered(self) -> np.ndarray:
        """Words equal to the word before them."""
        same = np.zeros(len(self.hashes), bool)
        same[1:] = (self.hashes[1:] == self.hashes[:-1]) & wb.within_text(self.words, 2)
        total = np.concatenate(([0], np.cumsum(same)))
        return total[self.words.bounds[1:]] - total[self.words.bounds[:-1]]

    def _covered(self, length: int) -> np.ndarray:
        """Words inside a window of ``length`` words that its text holds more than once."""
        text = self.words.text_of()
        inside = np.flatnonzero(wb.within_text(self.words, length))
        keys = wb.window_hashes(self.hashes, length)[inside] ^ wb.mix(text[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[order][1:] == keys[order][:-1]
        again = inside[order[same[1:] | same[:-1]]]
        steps = np.zeros(len(text) + 1, np.int64)
        np.add.at(steps, again, 1)
        np.add.at(steps, again + length, -1)
        total = np.concatenate(([0], np.cumsum(np.cumsum(steps[:-1]) > 0)))
        return total[self.words.bounds[1:]] - total[self.words.bounds[:-1]]


Rule = Callable[[TextStats], np.ndarray]

# What every kept document must pass.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda s: s.n_words < 20,
    "repeated_passages": lambda s: 100 * s.n_repeat_words > 30 * s.n_words,
}
# Marks of markup debris, shouting, stuttering and boilerplate; set well above what ordinary prose reaches.
EXTRA_RULES: dict[str, Rule] = {
    "symbol_heavy": lambda s: 10 * s.n_symbols > s.n_words,
    "shouting": lambda s: 10 * s.count(_BANG) > 3 * s.n_words,
    "upper_case": lambda s: 2 * s.count(_UPPER) > np.maximum(s.count(_LETTER), 40),
    "stuttering": lambda s: 10 * s.n_stuttered > 3 * s.n_words,
    "repeated_lines": lambda s: 2 * s.n_dup_lines > s.block.per_text(s.block.data == 0x0A) + 1,
    "odd_word_length": lambda s: (s.word_chars > 15 * s.n_words) | (2 * s.word_chars < 3 * s.n_words),
}
RULES = BASE_RULES | EXTRA_RULES


def _alive(stats: TextStats, order: Iterable[str]) -> np.ndarray:
    """The numbers of the texts that pass all rules.

    Rejected texts are cut out once fewer than half are left; before that,
    splitting the rest into words again would cost more than it saves.
    """
    alive, passed = np.arange(stats.block.rows), np.ones(stats.block.rows, bool)
    for name in order:
        passed &= ~RULES[name](stats)
        if not passed.any():
            break
        if 2 * passed.sum() < len(passed):
            left = np.flatnonzero(passed)
            alive, stats, passed = alive[left], stats.subset(left), np.ones(len(left), bool)
    return alive[passed]


def plan_cascade(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Order the rules by rejections per second on about ``sample_rows`` documents.

    They are the first rows of a few partitions, of which Spark reads a batch or
    so for this. The sample only sets the order in which rules run. Rules that
    reject nothing there come last, the cheapest first.
    """
    rows_each = max(1, sample_rows // SAMPLE_PARTITIONS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected, left = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0), rows_each
        for batch in batches:
            for block in wb.blocks(batch.column("text")[:left]):
                for name, rule in RULES.items():
                    began = time.perf_counter()
                    rejected[name] += int(rule(TextStats(block)).sum())
                    seconds[name] += time.perf_counter() - began
            left -= batch.num_rows
            if left <= 0:
                break
        yield pa.RecordBatch.from_pydict({"measured": [json.dumps([seconds, rejected])]})

    seconds, rejected = dict.fromkeys(RULES, 1e-9), dict.fromkeys(RULES, 0)
    texts = docs.select(F.col("text").cast("string").alias("text"))
    for row in texts.mapInArrow(measure, "measured string").limit(SAMPLE_PARTITIONS).collect():
        for total, part in zip((seconds, rejected), json.loads(row.measured), strict=True):
            for name, x in part.items():
                total[name] += x
    return sorted(RULES, key=lambda name: (-rejected[name] / seconds[name], seconds[name]))


def keep_good_documents(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns.

    Null and empty texts have no words and are rejected as too short. Repeated
    rows are judged alike.
    """
    order = order or plan_cascade(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [block.first + _alive(TextStats(block), order) for block in wb.blocks(batch.column("text"))]
            if sum(map(len, rows)):
                yield batch.take(pa.array(np.concatenate(rows)))

    return docs.mapInArrow(keep, docs.schema)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Per row: doc_id, the five text measures, ``base_failed`` and ``kept``.

    The measures are given for every document. The cascade then decides
    ``kept``; it only looks at documents that pass the base rules. Null texts
    count as empty: no words, not kept. Other columns are ignored.
    """
    order = [name for name in order or plan_cascade(docs) if name in EXTRA_RULES]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in wb.blocks(batch.column("text")):
                stats = TextStats(block)
                failed = np.logical_or.reduce([rule(stats) for rule in BASE_RULES.values()])
                kept = np.zeros(block.rows, bool)
                left = np.flatnonzero(~failed)
                kept[left[_alive(stats.subset(left), order)]] = True
                columns = {"doc_id": batch.column("doc_id").slice(block.first, block.rows)}
                columns |= {name: pa.array(getattr(stats, name), pa.int64()) for name in MEASURES}
                yield pa.RecordBatch.from_pydict(columns | {"base_failed": pa.array(failed), "kept": pa.array(kept)})

    schema = f"doc_id {id_type}, {', '.join(f'{name} bigint' for name in MEASURES)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(judge, schema)
