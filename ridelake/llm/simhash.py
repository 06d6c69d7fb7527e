"""Near-duplicate documents by SimHash fingerprints and BK-trees.

1. Each text gets a 64-bit fingerprint; equal fingerprints become one node.
2. Two fingerprints that differ in at most three bits agree on one of four
   16-bit parts, so nodes are sharded by each part. A shard that is still
   large is sharded again by parts of the bits its members do not share; after
   a few levels a shard cannot hold more distinct fingerprints than fit one tree.
3. Each shard builds a BK-tree, whose children are keyed by their distance to
   the parent, and searches it along the edges that the radius allows. A shard
   reports a spanning forest of its links, never all pairs.
4. Links are joined to components by label propagation between tables.

The trees stay in the tasks that search them; together they would be as large
as the set of all fingerprints, which is no size to broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.worktables import WorkTables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# A tree holds at most about this many fingerprints; larger shards are split.
TREE_SIZE = 2048
_HASH_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is 1 if more than half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, _HASH_CHUNK):
        spans = zip(starts[k : k + _HASH_CHUNK], ends[k : k + _HASH_CHUNK], strict=True)
        values = np.array([hashed(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: doc_id and its fingerprint as a signed 64-bit number; texts without words have 0."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            values = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values)})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(compute, f"doc_id {id_type}, fingerprint bigint")


class BKTree:
    """Numbers under their Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                if distance:
                    node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All numbers at most ``radius`` away; only edges that can lead there are followed."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                yield other
            if children:
                for edge, child in children.items():
                    if -radius <= edge - distance <= radius:
                        open_nodes.append(child)


def shard_links(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within one shard, each node tied to the smallest it reaches."""
    if len(members) == 2:
        if (members[0] ^ members[1]).bit_count() <= radius:
            yield max(members), min(members)
        return
    tree, parent = BKTree(), {x: x for x in members}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x in parent:
        for y in tree.within(x, radius):
            a, b = top(x), top(y)
            parent[max(a, b)] = min(a, b)
        tree.add(x)
    for x in parent:
        if (least := top(x)) != x:
            yield x, least


def _link_shards(radius: int):
    """Searches shards that arrive one after the other, sorted by shard; a shard may span batches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ready(shards: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = np.concatenate(([0], np.flatnonzero((shards[1:] != shards[:-1]).any(1)) + 1, [len(shards)]))
            members, links = values.tolist(), []
            for k in np.flatnonzero(np.diff(cuts) > 1):
                links += shard_links(members[cuts[k] : cuts[k + 1]], radius)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_pydict({"src": pa.array(pairs[:, 0]), "dst": pa.array(pairs[:, 1])})

        shards, values = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            new = np.column_stack([batch.column("mask").to_numpy(), batch.column("bits").to_numpy()])
            shards = np.concatenate([shards, new])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if len(shards):
                cut = len(shards) - int(np.argmax((shards[::-1] != shards[-1]).any(1))) if (shards != shards[-1]).any() else 0
                yield ready(shards[:cut], values[:cut])
                shards, values = shards[cut:], values[cut:]
        yield ready(shards, values)

    return search


def _parts(free: int, count: int) -> list[int]:
    """Split the bits set in ``free`` into ``count`` masks of neighbouring bits, as even as possible."""
    bits = [1 << k for k in range(64) if free >> k & 1]
    return [sum(bits[len(bits) * k // count : len(bits) * (k + 1) // count]) for k in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(nodes: DataFrame, radius: int = MAX_DISTANCE, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints at most ``radius`` bits apart.

    ``nodes`` has one distinct ``fingerprint`` per row. A shard is named by a
    ``mask`` of bits and the value its members have there; a shard beyond
    ``tree_size`` is split by every part of the remaining bits, so no pair is
    lost: what differs in ``radius`` bits agrees on one of ``radius + 1`` parts.
    """
    kept = WorkTables(nodes.sparkSession, "near-links").keep
    tree_size = max(tree_size, 2 << radius)  # so that every part of a split has bits
    level, masks, links = nodes.withColumn("mask", F.lit(0).cast("bigint")), [0], None
    for depth in range(64):
        split = {m: [m | part for part in _parts(~m & (1 << 64) - 1, radius + 1)] for m in masks}
        # Masks of one level are few: four at first, four for each of those next.
        options = F.map_from_arrays(
            F.array(*(F.lit(_signed(m)) for m in split)),
            F.array(*(F.array(*(F.lit(_signed(x)) for x in new)) for new in split.values())),
        )
        keyed = level.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask"))
        keyed = keyed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if depth:
            keyed = keyed.distinct()  # different ways to split can lead to the same shard
        sizes = keyed.groupBy("mask", "bits").count()
        large = kept(sizes.where(F.col("count") > tree_size).select("mask", "bits"), f"large-{depth}")
        masks = [row.mask % (1 << 64) for row in large.select("mask").distinct().collect()]
        small = keyed.join(large, ["mask", "bits"], "left_anti") if masks else keyed
        found = (
            small.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInArrow(_link_shards(radius), "src bigint, dst bigint")
        )
        links = found if links is None else links.unionByName(found)
        if not masks:
            return links
        level = keyed.join(large, ["mask", "bits"], "left_semi").select("fingerprint", "mask")
    raise AssertionError("every split fixes more bits, so shards must have become small")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Per row: doc_id, its fingerprint and ``component_id``, the smallest doc_id it is linked to.

    Links join fingerprints at most ``radius`` bits apart, directly or over
    others. Texts without words have fingerprint zero and are linked like any
    other. Repeated rows share a component; a component of null ids only has a
    null ``component_id``. Other columns are ignored.
    """
    kept = WorkTables(docs.sparkSession, "simhash").keep
    marked = kept(fingerprints(docs, shingle_words), "documents")
    nodes = kept(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "nodes")
    labels = connected_components(near_links(nodes.select("fingerprint"), radius))
    classes = (
        nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
