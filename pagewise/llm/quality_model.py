"""Quality classifier: learned vectors of hashed words, word pairs and character runs, averaged per document.

The mean vector of a document feeds a softmax over the two classes. Vectors and output layer are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled documents. As the output layer is linear, each
feature's share of the final score is worked out once after training; scoring then only looks up and adds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagewise.llm.arrow_text import map_batches, map_texts, slices, utf8
from pagewise.llm.numeric_text import RunHashes, TextBlock, scramble

#: Labelled documents used for training at most, half of them of each class. This bounds the driver's work and memory.
MAX_TRAINING_ROWS = 2000
#: Length in bytes of the character runs.
CHAR_RUNS = (4,)


@dataclass(frozen=True)
class TrainingPlan:
    buckets: int = 1 << 17
    dimensions: int = 8
    steps: int = 12_000
    rate: float = 0.5
    seed: int = 7


def features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every feature of every text: words, word pairs, and character runs within words.

    A word that repeats the one before it makes one shared pair feature, whatever the word is.
    """
    block = TextBlock(texts)
    words = block.words()
    found, owners = [words.hashes], [words.text]
    pairs = np.flatnonzero(words.text[1:] == words.text[:-1])
    pair = RunHashes(words.hashes).of(pairs, pairs + 2)
    pair[words.hashes[pairs] == words.hashes[pairs + 1]] = 1
    found.append(pair)
    owners.append(words.text[pairs])
    for n in CHAR_RUNS:
        # runs start one byte before the word, so that word starts and ends show
        starts = np.maximum(words.starts - 1, 0)
        counts = np.maximum(np.minimum(words.ends + 1, len(block.bytes)) - starts - n + 1, 0)
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(starts, counts) + offsets
        found.append(block.runs.of(at, at + n) + np.uint64(n))
        owners.append(np.repeat(words.text, counts))
    shift = np.uint64(64 - (buckets - 1).bit_length())
    return (scramble(np.concatenate(found)) >> shift).astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """What each feature bucket adds to the log odds of class 1."""

    shares: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        bucket, owner = features(texts, len(self.shares))
        total = np.bincount(owner, self.shares[bucket], minlength=len(texts))
        odds = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, plan: TrainingPlan) -> QualityModel:
    """Train on (bucket, weight) vectors whose weights add up to 1. Without both classes every score is 0.5."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(plan.buckets))
    rng = np.random.default_rng(plan.seed)
    vectors = rng.uniform(-1, 1, (plan.buckets, plan.dimensions)) / plan.dimensions
    output = np.zeros((plan.dimensions, 2))
    rounds = -(-plan.steps // len(examples))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(rounds)])
    for done, i in enumerate(order.tolist()):
        bucket, weight = examples[i]
        rate = plan.rate * (1 - done / len(order))
        hidden = weight @ vectors[bucket]
        odds = hidden @ output
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = output @ error
        output -= rate * np.outer(hidden, error)
        vectors[bucket] -= rate * weight[:, None] * back * len(bucket) ** 0.5
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """doc_id, text and label of at most ``max_rows`` labelled documents, half of each class, chosen by a hash."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    picked = [known.where(F.col("label") == k).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_rows // 2) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                        plan: TrainingPlan = TrainingPlan()) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) which texts of ``docs`` are good.

    Features are worked out on the executors; the driver receives those of at most ``max_rows`` documents. Labels that
    are null are left out.
    """
    def summarise(part: pa.RecordBatch) -> dict:
        bucket, owner = features(utf8(part.column("text")), plan.buckets)
        keys, counts = np.unique(owner * plan.buckets + bucket, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(1, part.num_rows) * plan.buckets)
        return {"buckets": pa.array(np.split((keys % plan.buckets).astype(np.int32), cuts), pa.list_(pa.int32())),
                "counts": pa.array(np.split(counts.astype(np.int32), cuts), pa.list_(pa.int32()))}

    rows = map_texts(training_rows(docs, labels, max_rows), summarise, "buckets array<int>, counts array<int>",
                     keep=("doc_id", "label")).toArrow().sort_by([("doc_id", "ascending")])
    examples, classes = [], []
    for bucket, count, label in zip(rows["buckets"], rows["counts"], rows["label"].to_pylist()):
        counts = count.values.to_numpy().astype(float)
        if len(counts):
            examples.append((bucket.values.to_numpy(), counts / counts.sum()))
            classes.append(label)
    return fit(examples, np.array(classes, int), plan)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1; higher: better text) of each document. Null and empty texts score 0.5."""
    return map_texts(docs, lambda part: {"score": pa.array(model.score(utf8(part.column("text"))))}, "score double",
                     keep=("doc_id",))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    def judge(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.score(utf8(part.column("text"))) >= threshold))

    return map_batches(docs, judge, docs.schema)
