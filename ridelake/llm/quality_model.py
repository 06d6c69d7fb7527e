"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
encoded on its own; gated attention learns from the document labels which
passages decide, and the score is read off the attention-weighted sum. So one
passage of debris can mark a long document, however much prose surrounds it.

The model is trained on a bounded sample of labelled documents. Scoring is one
pass over the documents without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm import wordblocks as wb

PASSAGE_WORDS = 60
WORD_BUCKETS = 128
HIDDEN = 32
# Bounds of the training sample: documents, and passages of one document, spread evenly over a longer one.
TRAINING_ROWS = 4000
TRAINING_PASSAGES = 32
ACCEPT_SCORE = 0.7

# Kinds of characters; their neighbourhoods describe the look of a text in any language.
_KINDS = (
    b" ", b"\t\n\r\x0b\x0c", bytes(range(0x61, 0x7B)), bytes(range(0x41, 0x5B)), b"0123456789", bytes(range(0x80, 0x100)),
    b".", b",;:", b"!?", b"'\"`-", b"()[]{}", b"#*", b"$%&", b"|", b"<>/\\=_",
)
_KIND = np.full(256, len(_KINDS), np.int64)
for _number, _some in enumerate(_KINDS):
    _KIND[[*_some]] = _number
_N_KINDS = len(_KINDS) + 1
FEATURES = _N_KINDS**2 + WORD_BUCKETS + 2


def passages(block: wb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a block, and rows + 1 offsets of the texts into them; a text without words has none."""
    found = wb.words(block, wb.NON_SPACE)
    hashes, n_words = wb.word_hashes(block.data, found), np.diff(found.bounds)
    per_text = -(-n_words // PASSAGE_WORDS)
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    n = int(bounds[-1])
    if not n:
        return np.zeros((0, FEATURES), np.float32), bounds
    text = found.text_of()
    passage = bounds[text] + (np.arange(len(text)) - found.bounds[text]) // PASSAGE_WORDS
    length = np.bincount(passage, minlength=n)

    # Bytes of a passage run from its first word to its last.
    firsts = np.concatenate(([0], np.cumsum(length)))
    starts, ends = found.starts[firsts[:-1]], found.ends[firsts[1:] - 1]
    sizes = ends - starts
    of_byte = np.repeat(np.arange(n), sizes)
    at = np.arange(len(of_byte)) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    kinds = _KIND[block.data]
    following = np.append(kinds[1:], 0)
    following[block.bounds[1:][np.diff(block.bounds) > 0] - 1] = 0  # the end of a text is like a space
    shapes = np.bincount((of_byte * _N_KINDS + kinds[at]) * _N_KINDS + following[at], minlength=n * _N_KINDS**2)

    bucket = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    lexical = np.bincount(passage * WORD_BUCKETS + bucket, minlength=n * WORD_BUCKETS)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    out = np.empty((n, FEATURES), np.float32)
    out[:, : _N_KINDS**2] = np.sqrt(shapes.reshape(n, -1) / sizes[:, None])
    out[:, _N_KINDS**2 : -2] = np.sqrt(lexical.reshape(n, -1) / length[:, None]) / 4
    out[:, -2] = np.bincount(passage, same, n) / length
    out[:, -1] = sizes / length / 10
    return out, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows of each bag, whatever lies in others; zero for empty bags."""
    return _per_bag(np.add, values, bounds)


def _per_bag(function: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out, filled = np.zeros((len(bounds) - 1, *values.shape[1:])), np.diff(bounds) > 0
    if filled.any():
        out[filled] = function.reduceat(values, bounds[:-1][filled], axis=0)
    return out


@dataclass
class AttentionModel:
    """Weights: passage encoder, the two halves of the gate, attention and output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 7) -> "AttentionModel":
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, HIDDEN), "gate": (HIDDEN, HIDDEN), "signal": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "bias": ()}
        return cls({k: random.normal(0, 1, s) / np.sqrt(s[0] if s else 1) * (k != "bias") for k, s in shapes.items()})

    def _forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.weights, {}
        x["hidden"] = np.tanh(features @ w["encode"][:-1] + w["encode"][-1])
        x["signal"], x["gate"] = np.tanh(x["hidden"] @ w["signal"]), _sigmoid(x["hidden"] @ w["gate"])
        x["bag"] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        energy = (x["signal"] * x["gate"]) @ w["attend"]
        raw = np.exp(energy - _per_bag(np.maximum, energy, bounds)[x["bag"]])
        x["attention"] = raw / _sums(raw, bounds)[x["bag"]]
        x["document"] = _sums(x["attention"][:, None] * x["hidden"], bounds)
        x["score"] = _sigmoid(x["document"] @ w["out"] + w["bias"])
        return x

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return self._forward(features, bounds)["score"]

    def gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, x = self.weights, self._forward(features, bounds)
        error = (x["score"] - labels) / len(labels)
        by_document = error[:, None] * w["out"]
        pull = (x["hidden"] * by_document[x["bag"]]).sum(1)
        attended = _sums(x["attention"] * pull, bounds)
        energy = x["attention"] * (pull - attended[x["bag"]])
        signal = energy[:, None] * w["attend"] * x["gate"] * (1 - x["signal"] ** 2)
        gate = energy[:, None] * w["attend"] * x["signal"] * x["gate"] * (1 - x["gate"])
        hidden = x["attention"][:, None] * by_document[x["bag"]] + signal @ w["signal"].T + gate @ w["gate"].T
        hidden *= 1 - x["hidden"] ** 2
        return {
            "encode": np.vstack([features.T @ hidden, hidden.sum(0)]), "gate": x["hidden"].T @ gate, "signal": x["hidden"].T @ signal,
            "attend": (x["signal"] * x["gate"]).T @ energy, "out": x["document"].T @ error, "bias": error.sum(),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01) -> AttentionModel:
    """Train with Adam on random batches of bags; without bags every score is one half."""
    model = AttentionModel.new()
    if not bags:
        model.weights = {k: np.zeros_like(x) for k, x in model.weights.items()}
        return model
    random = np.random.default_rng(11)
    first, second = ({k: np.zeros_like(x) for k, x in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(bags), batch)
        some = [bags[k] for k in chosen]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in some])))
        slopes = model.gradients(np.concatenate(some).astype(np.float64), bounds, labels[chosen])
        for name, slope in slopes.items():
            slope = slope + 1e-4 * model.weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope**2
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            model.weights[name] = model.weights[name] - pace * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return model


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _spread(first: int, after: int) -> np.ndarray:
    """Passages ``first`` to ``after - 1``, or as many as training takes, at even distances."""
    n = after - first
    return first + np.arange(min(n, TRAINING_PASSAGES)) * n // max(1, min(n, TRAINING_PASSAGES))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel:
    """Fit the model on up to ``rows`` labelled documents that are not held out.

    They are drawn evenly by a hash of the id. Each gives up to
    ``TRAINING_PASSAGES`` of its passages, so the driver receives a bounded
    amount (100 MB) however long the texts are. Rows without a 0/1 label are
    ignored.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    drawn = usable.select("doc_id", F.col("quality").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in wb.blocks(batch.column("text")):
                features, bounds = passages(block)
                bags = [features[_spread(a, b)].astype(np.float16).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = {c: batch.column(c).slice(block.first, block.rows) for c in ("doc_id", "label")}
                yield pa.RecordBatch.from_pydict(columns | {"bag": pa.array(bags, pa.binary())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text")
    found = sample.mapInArrow(encode, f"doc_id {id_type}, label int, bag binary").collect()
    found = sorted((r for r in found if r.bag), key=lambda r: (r.doc_id, r.label, bytes(r.bag)))
    bags = [np.frombuffer(r.bag, np.float16).reshape(-1, FEATURES) for r in found]
    return fit(bags, np.array([r.label for r in found], float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Per row: doc_id and ``score``, the probability that the document is good.

    Null and empty texts are bags without passages and get the score of the
    output bias alone. Repeated rows score alike. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in wb.blocks(batch.column("text")):
                scores = model.scores(*passages(block))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(block.first, block.rows), "score": pa.array(scores)})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {id_type}, score double")
