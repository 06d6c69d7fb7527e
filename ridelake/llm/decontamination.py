"""Finding benchmark passages in training documents by winnowed fingerprints.

Both sides are cut into words and hashed in runs of ``GRAM`` words. From every
window of ``WINDOW`` neighbouring runs the smallest hash is kept, so any shared
passage of ``GRAM + WINDOW - 1 = SPAN`` words has a fingerprint on both sides.
Fingerprints that meet are extended word by word in both directions, which
gives the exact shared passage. Items shorter than a span are looked up whole.

Documents are never shuffled: the benchmark comes to them, in blocks of bounded
size, one pass over the documents for each block, of which one is in memory at a time.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import wordblocks as wb
from ridelake.llm.worktables import WorkTables

GRAM = 5
WINDOW = 6
SPAN = GRAM + WINDOW - 1
# Bytes of benchmark text that one pass carries to the executors.
BENCHMARK_BLOCK_BYTES = 16 << 20


def _hashed(block: wb.Block) -> tuple[wb.Words, np.ndarray]:
    block.data = wb.ASCII_LOWER[block.data]
    found = wb.words(block, wb.ALNUM)
    return found, wb.word_hashes(block.data, found)


def winnow(found: wb.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept runs: the last smallest one of each window."""
    grams = wb.window_hashes(hashes, GRAM)
    windows = np.flatnonzero(wb.within_text(found, SPAN))
    if not len(windows):
        return windows, np.zeros(0, np.uint64)
    at = windows + WINDOW - 1
    for k in range(WINDOW - 2, -1, -1):
        at = np.where(grams[windows + k] < grams[at], windows + k, at)
    at = np.unique(at)
    return at, grams[at]


class BenchmarkIndex:
    """Fingerprints of a block of benchmark items; items of equal words are one entry."""

    def __init__(self, items: pa.Table):
        self.item_ids: list[list[int]] = []
        self.words: list[np.ndarray] = []
        short: dict[int, dict[int, int]] = defaultdict(dict)
        prints: list[tuple[np.ndarray, np.ndarray, int]] = []
        known: dict[bytes, int] = {}
        ids = items.column("item_id").to_pylist()
        for block in wb.blocks(items.column("text")):
            found, hashes = _hashed(block)
            at, kept = winnow(found, hashes)
            for k in range(block.rows):
                a, b = found.bounds[k], found.bounds[k + 1]
                if a == b:
                    continue
                own = hashes[a:b].copy()
                entry = known.setdefault(own.tobytes(), len(self.words))
                if entry < len(self.words):
                    self.item_ids[entry].append(ids[block.first + k])
                    continue
                self.words.append(own)
                self.item_ids.append([ids[block.first + k]])
                if b - a < SPAN:
                    short[int(b - a)][int(wb.window_hashes(own, int(b - a))[0])] = entry
                else:
                    i, j = np.searchsorted(at, (a, b))
                    prints.append((kept[i:j], at[i:j] - a, entry))
        self.short = {n: (np.array(sorted(x), np.uint64), x) for n, x in short.items()}
        hashes = np.concatenate([p[0] for p in prints] or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.places = np.concatenate([p[1] for p in prints] or [np.zeros(0, np.int64)])[order]
        self.entries = np.repeat([p[2] for p in prints], [len(p[0]) for p in prints]).astype(np.int64)[order]

    def matches(self, found: wb.Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Shared passages as (first word, word after the last, entry), words counted over the block."""
        text = found.text_of()
        at, kept = winnow(found, hashes)
        low, high = np.searchsorted(self.hashes, kept, "left"), np.searchsorted(self.hashes, kept, "right")
        reach: dict[tuple[int, int, int], int] = {}
        for k in np.flatnonzero(high > low):
            place = int(at[k])
            first, last = int(found.bounds[text[place]]), int(found.bounds[text[place] + 1])
            for m in range(low[k], high[k]):
                entry, own = int(self.entries[m]), int(self.places[m])
                line = (int(text[place]), entry, place - own)
                if reach.get(line, -1) > place:
                    continue
                a, b = self._extend(hashes, place, first, last, self.words[entry], own)
                reach[line] = b
                if b - a >= SPAN:
                    yield a, b, entry
        for n, (keys, entry_of) in self.short.items():
            whole = wb.window_hashes(hashes, n)
            slot = np.minimum(np.searchsorted(keys, whole), len(keys) - 1)
            for k in np.flatnonzero((keys[slot] == whole) & wb.within_text(found, n)):
                yield int(k), int(k) + n, entry_of[int(whole[k])]

    @staticmethod
    def _extend(hashes: np.ndarray, place: int, first: int, last: int, item: np.ndarray, own: int) -> tuple[int, int]:
        """The longest run of equal words around document word ``place`` and item word ``own``."""
        back = min(place - first, own)
        differs = np.flatnonzero(hashes[place - back : place][::-1] != item[own - back : own][::-1])
        a = place - (int(differs[0]) if len(differs) else back)
        ahead = min(last - place, len(item) - own)
        differs = np.flatnonzero(hashes[place : place + ahead] != item[own : own + ahead])
        return a, place + (int(differs[0]) if len(differs) else ahead)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES) -> Iterator[BenchmarkIndex]:
    """Indexes of the benchmark's items, each over about ``block_bytes`` of text."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n = -(-total // block_bytes)
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else items
        yield BenchmarkIndex(part.toArrow())


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


HITS = "n_words bigint, hit_spans array<struct<first:bigint,after:bigint>>, item_ids array<bigint>"


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """Per row: doc_id, n_words, ``hit_spans`` (word positions) and ``item_ids`` of the passages found.

    Null texts have no words, on either side. An empty benchmark hits nothing.
    Repeated documents are reported alike, repeated items all by their ids;
    items without an id still hit but are not listed. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "hit_spans": F.array().cast("array<struct<first:bigint,after:bigint>>"),
        "item_ids": F.array().cast("array<bigint>"),
    })
    no_items = BenchmarkIndex(pa.table({"item_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())}))
    indexes = benchmark_blocks(benchmark, block_bytes)
    indexes = chain([next(indexes, no_items)], indexes)
    return _one_by_one(found, indexes, _marker, f"doc_id {id_type}, text string, {HITS}").drop("text")


def _one_by_one(docs: DataFrame, indexes: Iterator[BenchmarkIndex], task, schema) -> DataFrame:
    """Documents after the ``task`` of every index; with several, each pass is written before the next index is sent."""
    tables, sent = None, None
    for k, index in enumerate(indexes):
        if sent is not None:
            tables = tables or WorkTables(docs.sparkSession, "benchmark")
            docs = tables.keep(docs, f"pass-{k}")
            sent.destroy()
        sent = docs.sparkSession.sparkContext.broadcast(index)
        docs = docs.mapInArrow(task(sent), schema)
    return docs


def _marker(index):
    """Adds the passages of one benchmark block to what earlier blocks found."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist()
            for block in wb.blocks(batch.column("text")):
                found, hashes = _hashed(block)
                counts.append(np.diff(found.bounds))
                new_spans, entries = defaultdict(list), defaultdict(set)
                for a, b, entry in index.value.matches(found, hashes):
                    k = int(np.searchsorted(found.bounds, a, "right")) - 1
                    new_spans[k].append((a - int(found.bounds[k]), b - int(found.bounds[k])))
                    entries[k].add(entry)
                for k, new in new_spans.items():
                    row = block.first + k
                    before = [(x["first"], x["after"]) for x in spans[row]]
                    spans[row] = [{"first": a, "after": b} for a, b in _merge(before + new)]
                    ids = {x for e in entries[k] for x in index.value.item_ids[e] if x is not None}
                    items[row] = sorted(ids.union(items[row]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "text": batch.column("text"),
                "n_words": pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]), pa.int64()),
                "hit_spans": pa.array(spans, batch.schema.field("hit_spans").type),
                "item_ids": pa.array(items, batch.schema.field("item_ids").type),
            })

    return mark


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no passage with the benchmark."""
    return _one_by_one(docs, benchmark_blocks(benchmark, block_bytes), _cleaner, docs.schema)


def _cleaner(index):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for block in wb.blocks(batch.column("text")):
                found, hashes = _hashed(block)
                hits = [a for a, _, _ in index.value.matches(found, hashes)]
                keep[block.first + np.searchsorted(found.bounds, hits, "right").astype(int) - 1] = False
            yield batch.filter(pa.array(keep))

    return clean
