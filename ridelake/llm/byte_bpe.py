"""Byte-level BPE: token ids of texts, and texts of token ids, by a given table of ranks.

Each match of the split pattern is encoded by itself. A segment tree over its
byte positions holds in every node the leftmost smallest rank of a pair of
neighbouring parts; a merge changes at most three leaves, so it costs
logarithmic time however long the match is. Short matches are merged many at a
time, as rows of numpy arrays. Matches repeat, so each task remembers a bounded
number of them.
"""

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.wordblocks import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and numbers that Unicode got after version 16, or that it has yet to get; for this pattern they are neither.
NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
NO_PAIR = 1 << 40
# Remembered matches and stretches of text in one task, each; beyond that it starts afresh.
MEMORY_ENTRIES = 100_000
# Rows that are decoded and passed on at a time.
DECODED_ROWS = 500
_SPACE_RUN, _BEFORE_SPACE = re.compile(r"\s "), re.compile(r"(?<=\S)(?= )")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def merge_one(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match: the pair of lowest rank, the leftmost of several, is merged until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    # Node k has the children 2k and 2k + 1; leaf size + i stands for the pair of the part at byte i and the next part.
    # A rank and its position are one number, so the smallest number is the leftmost pair of lowest rank.
    tree = [NO_PAIR << 32] * (2 * size)
    for i in range(n - 1):
        tree[size + i] = ranks.get(piece[i : i + 2], NO_PAIR) << 32 | i
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    # Live parts are linked: where each ends (the start of the next) and where the one before it starts.
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def update(i: int, rank: int) -> None:
        k = size + i
        tree[k] = rank << 32 | i
        while k > 1:
            k >>= 1
            left, right = tree[2 * k], tree[2 * k + 1]
            least = left if left < right else right
            if tree[k] == least:
                return
            tree[k] = least

    while tree[1] >> 32 < NO_PAIR:
        i = tree[1] & 0xFFFFFFFF
        gone = end[i]
        end[i] = after = end[gone]
        if after < n:
            before[after] = i
            update(gone, NO_PAIR)
            update(i, ranks.get(piece[i : end[after]], NO_PAIR))
        else:
            update(gone, NO_PAIR)
            update(i, NO_PAIR)
        if i:
            update(before[i], ranks.get(piece[before[i] : after], NO_PAIR))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Vocabulary:
    """Ranks of tokens, and of all pairs of tokens that make up a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values(), default=0) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or NO_PAIR."""
        wanted = left * self.size + right
        slot = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[slot] == wanted, self.merged[slot], NO_PAIR)


def merge_many(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Packed ids of short matches; each is a row of a table of trees of the same shape as in ``merge_one``."""
    n, length = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
    size = 1 << int(length.max() - 1).bit_length()
    rows, at = np.arange(n), np.arange(size)
    padded = np.frombuffer(b"".join(x.ljust(size, b"\0") for x in pieces), np.uint8).reshape(n, size)
    # The column after the last byte stands for the end of the match.
    ids, live = np.zeros((n, size + 1), np.int64), at < length[:, None]
    ids[:, :size] = vocabulary.bytes[padded]
    after, before = np.tile(np.arange(1, size + 2), (n, 1)), np.tile(np.arange(-1, size), (n, 1))
    tree = np.full((n, 2 * size), NO_PAIR << 6, np.int64)
    ranks = np.where(at[:-1] + 1 < length[:, None], vocabulary.pair_ranks(ids[:, : size - 1], ids[:, 1:size]), NO_PAIR)
    tree[:, size : 2 * size - 1] = ranks << 6 | at[:-1]
    for k in range(size - 1, 0, -1):
        np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
    while len(rows := rows[tree[rows, 1] >> 6 < NO_PAIR]):
        least = tree[rows, 1]
        i = least & 63
        gone = after[rows, i]
        end, first = after[rows, gone], before[rows, i]
        ids[rows, i], after[rows, i], before[rows, end], live[rows, gone] = least >> 6, end, i, False
        own = np.where(end < length[rows], vocabulary.pair_ranks(ids[rows, i], ids[rows, end]), NO_PAIR)
        start = np.maximum(first, 0)
        previous = np.where(first >= 0, vocabulary.pair_ranks(ids[rows, start], ids[rows, i]), own)
        start = np.where(first >= 0, start, i)
        three = np.concatenate([rows, rows, rows])
        node = size + np.concatenate([gone, i, start])
        tree[three, node] = np.concatenate([np.full(len(rows), NO_PAIR), own, previous]) << 6 | node - size
        for _ in range(size.bit_length() - 1):
            node >>= 1
            tree[three, node] = np.minimum(tree[three, 2 * node], tree[three, 2 * node + 1])
    packed = ids[:, :size][live].astype("<u4").tobytes()
    ends = (4 * np.cumsum(live.sum(1))).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit numbers)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.pattern = vocabulary, regex.compile(PATTERN)
        # The slower pattern is for the rare texts that need it.
        self.newer, newer = re.compile(f"[{NEWER_CHARACTERS}]"), f"[{NEWER_CHARACTERS}]"
        exact = PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|{newer})")
        for kind in (r"\p{L}+", r"\p{N}+"):
            exact = exact.replace(kind, f"(?:(?!{newer}){kind[:-1]})+")
        self.exact_pattern = regex.compile(exact)
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def _learn_pieces(self, pieces: Iterable[str]) -> None:
        """Remember the ids of matches."""
        by_size = defaultdict(list)
        for piece in pieces:
            by_size[min(7, (len(piece.encode()) - 1).bit_length())].append(piece)
        for size, some in by_size.items():
            raw = [x.encode() for x in some]
            if size == 7:
                ids = [np.array(merge_one(x, self.vocabulary.ranks), "<u4").tobytes() for x in raw]
            elif size == 0:
                ids = [self.vocabulary.bytes[x[0]].astype("<u4").tobytes() for x in raw]
            else:
                ids = merge_many(raw, self.vocabulary)
            self.pieces.update(zip(some, ids, strict=True))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts.

        No match continues from a non-space character into a space, so a text
        is cut before such spaces into stretches, mostly a single word, that
        can be looked up.
        """
        for memory in (self.pieces, self.stretches):
            if len(memory) > MEMORY_ENTRIES:
                memory.clear()
        cut = [_stretches(x) for x in texts]
        known = [list(map(self.stretches.get, stretches)) for stretches in cut]
        gaps = [[k for k, ids in enumerate(found) if ids is None] for found in known]
        new = {stretches[k] for stretches, missing in zip(cut, gaps, strict=True) for k in missing}
        matches = {x: (self.exact_pattern if not x.isascii() and self.newer.search(x) else self.pattern).findall(x) for x in new}
        self._learn_pieces({x for found in matches.values() for x in found if x not in self.pieces})
        learned = {x: b"".join(map(self.pieces.__getitem__, found)) for x, found in matches.items()}
        for stretches, found, missing in zip(cut, known, gaps, strict=True):
            for k in missing:
                found[k] = learned[stretches[k]]
        self.stretches.update(learned)
        return list(map(b"".join, known))


def _stretches(text: str) -> list[str]:
    """The text cut before every space that follows a non-space character."""
    if _SPACE_RUN.search(text):
        return _BEFORE_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + x for x in rest)]


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row: doc_id and ``tokens``, its ids packed as little-endian unsigned 32-bit numbers.

    Null and empty texts have no tokens. Special tokens are ordinary text.
    Other columns are ignored. ``rank_file`` is read once, here, and sent to
    the executors; its size is that of the vocabulary.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(rank_file)))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            texts = batch.column("text")
            for block in blocks(texts):
                tokens = encoder.encode_all(texts.slice(block.first, block.rows).fill_null("").to_pylist())
                ids = batch.column("doc_id").slice(block.first, block.rows)
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "tokens": pa.array(tokens, pa.binary())})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {id_type}, tokens binary")


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the ids in ``tokens`` stand for; null tokens give none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, tokens binary, decoded binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b""] * (max(ranks.value.values(), default=-1) + 1)
        for token, rank in ranks.value.items():
            table[rank] = token
        for batch in batches:
            for part in (batch.slice(k, DECODED_ROWS) for k in range(0, batch.num_rows, DECODED_ROWS)):
                ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column("tokens"))
                decoded = pa.array([b"".join(map(table.__getitem__, x)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "tokens": part.column("tokens"), "decoded": decoded})

    return encoded.select("doc_id", "tokens").mapInArrow(decode, schema)


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
