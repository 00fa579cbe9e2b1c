"""A quality classifier on learned subword embeddings.

A text's features are its words and its runs of four characters, hashed into
buckets.  Each bucket has a vector; a text's vector is the average over its
features, and a softmax layer turns it into class probabilities.  Vectors and
layer are learned together by stochastic gradient descent on a bounded sample.

Averaging is linear, so for scoring every bucket's vector is multiplied by the
output layer once; a text's score then needs one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.samples import labelled_sample
from wordmill.llm.textbytes import Block, blocks, characters, words

BUCKET_BITS = 18
GRAM = 4
DIMENSIONS = 16
DOCS_PER_LABEL = 1500


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, then character runs: buckets, and where each text's features begin and end."""
    found = words(block)
    shift = np.uint64(64 - BUCKET_BITS)
    yield (found.hashes >> shift).astype(np.int64), found.offsets[:-1], found.offsets[1:]
    points, starts = characters(block)
    total = np.zeros(max(0, len(points) - GRAM + 1), np.uint64)
    for j in range(GRAM):
        total = (total + points[j:j + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
    yield (total >> shift).astype(np.int64), starts[:-1], np.maximum(starts[:-1], starts[1:] - GRAM + 1)


@dataclass
class Model:
    """``weights``: what each feature bucket adds to the log-odds of label 1, before averaging."""

    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        """The probability of label 1 for each text of a block."""
        total, count = np.zeros(len(block)), np.zeros(len(block), np.int64)
        for buckets, begin, end in features(block):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            total += sums[np.minimum(end, len(buckets))] - sums[np.minimum(begin, len(buckets))]
            count += end - begin
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def fit(texts: list[str | None], labels: list[int], epochs: int = 8, rate: float = 2.0, seed: int = 0) -> Model:
    """Learn from texts labelled 0 or 1; without both labels the score is a constant."""
    examples = []
    for block in blocks(pa.array(texts, pa.large_string())):
        parts = list(features(block))
        for i in range(len(block)):
            ids, counts = np.unique(np.concatenate([b[s[i]:e[i]] for b, s, e in parts]), return_counts=True)
            examples.append((ids, counts / max(1, counts.sum()), labels[block.first + i]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
    layer, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        ids, share, label = examples[order[step % len(examples)]]
        speed = rate * (1 - step / steps)
        rows = vectors[ids]
        hidden = share @ rows
        odds = layer @ hidden + bias
        wrong = np.exp(odds - odds.max())
        wrong /= wrong.sum()
        wrong[label] -= 1
        back = wrong @ layer
        layer -= speed * np.outer(wrong, hidden)
        bias -= 0.1 * speed * wrong
        # A feature's share of a text is small, so its vector takes a longer step.
        vectors[ids] = rows - speed * np.sqrt(share)[:, None] * back
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL) -> Model:
    """Fit on about ``docs_per_label`` documents of each label; ``labels`` has doc_id and label (0 or 1)."""
    chosen = labelled_sample(labels.select("doc_id", "label").where("label in (0, 1)"), "label", docs_per_label)
    # The sample is bounded by docs_per_label, so it is small enough to send to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["text"] or ""))
    return fit([r["text"] for r in rows], [int(r["label"]) for r in rows])


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(block) for block in blocks(batch.column("text"))]
            scores = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return score


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``.

    Whole texts are read.  A null or empty text has no features and gets the
    score that the model gives without evidence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scorer(model), f"doc_id {kind}, score double")
