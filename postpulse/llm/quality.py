"""Document quality by a generalised additive model with pairwise interactions.

Each text gives a few numbers, such as its share of capitals or how well it compresses. The
model adds up one lookup table per number and a few tables over pairs of them, so
every part of a score can be read off. The tables are learned by boosting: in turn, each
gets a small step towards the remaining errors, given by a tree with at most four leaves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass, byte_texts, written

FEATURES = ("length", "words", "word_length", "longest_word", "distinct_words", "capitals", "digits", "stops",
            "marks", "symbols", "bars", "spaces", "beyond_ascii", "lines", "line_length", "distinct_lines",
            "compressed", "short_words", "capital_words", "closed_lines")
MAX_TRAINING_ROWS = 50_000  # labelled rows that a fit uses at most, taken evenly by a hash of the id
ROUNDS, PAIR_ROUNDS, PAIRS, STEP = 150, 60, 8, 0.15
BINS, PAIR_BINS = 32, 8

_CLASSES = np.zeros((256, 8), np.float64)
for _column, _bytes in enumerate((range(65, 91), range(48, 58), b".,;:", b"!?", b"#$%&*=+~^_@<>{}[]\\/", b"|",
                                  b" \t\r\x0b\x0c", range(128, 256))):
    _CLASSES[list(_bytes), _column] = 1


def text_features(text: bytes) -> list[float]:
    """The numbers named in FEATURES; all defined for empty texts too."""
    size = max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / size
    words = text.split()
    n = max(1, len(words))
    lengths = list(map(len, words))
    lines = [line for line in text.split(b"\n") if line]
    return [np.log1p(len(text)), np.log1p(len(words)), sum(lengths) / n, max(lengths, default=0),
            len(set(words)) / n, *shares, len(lines), len(text) / max(1, len(lines)),
            len(set(lines)) / max(1, len(lines)), len(zlib.compress(text, 1)) / size,
            sum(k < 4 for k in lengths) / n, sum(map(bytes.isupper, words)) / n,
            sum(line[-1:] in b".!?" for line in lines) / max(1, len(lines))]


def document_features(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, features) of every row, from the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(text) for text in byte_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float32()))],
                                             ["doc_id", "features"])

    return arrow_pass(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                      f"doc_id {documents.schema[id_col].dataType.simpleString()}, features array<float>")


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Steps for the bins of one feature: a tree that splits the ordered bins ``depth`` times over."""
    total, heavy = gradient.sum(), weight.sum() + 1.0
    if depth and len(gradient) > 1:
        left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1] + 1.0
        gain = left ** 2 / left_weight + (total - left) ** 2 / (heavy + 1.0 - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total ** 2 / heavy + 1e-9:
            return np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1),
                                   _leaves(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / heavy)


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Steps for the cells of two features: one split by the first, then one on each side by the second."""
    best, gain = None, -1.0
    for cut in range(1, len(gradient)):
        sides = [(_leaves(gradient[rows].sum(0), weight[rows].sum(0), 1), gradient[rows].sum(0))
                 for rows in (slice(0, cut), slice(cut, None))]
        now = sum(float(step @ total) for step, total in sides)
        if now > gain:
            gain = now
            best = np.vstack([np.tile(sides[0][0], (cut, 1)), np.tile(sides[1][0], (len(gradient) - cut, 1))])
    return best if best is not None else np.tile(_leaves(gradient.sum(0), weight.sum(0), 1), (len(gradient), 1))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` adds up the tables' values for a row's bins."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        out = np.full(len(values), self.base)
        if self.tables and len(values):
            for table, bins in zip(self.tables, self.bins(values, self.edges)):
                out += table[bins]
            coarse = self.bins(values, self.coarse)
            for (a, b), table in self.pairs.items():
                out += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learns the tables; without rows of both labels the model is a constant."""
    positive = float(labels.sum())
    model = AdditiveModel(base=float(np.log((positive + 1) / (len(labels) - positive + 1))))
    if not 0 < positive < len(labels):
        return model
    cuts = lambda n: [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in values.T]
    model.edges, model.coarse = cuts(BINS), cuts(PAIR_BINS)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins, coarse = model.bins(values, model.edges), model.bins(values, model.coarse)
    total = np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            gradient, weight = errors()
            step = STEP * _leaves(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)), 2)
            table += step
            total += step[own]

    def cells(pair: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
        shape = tuple(len(model.coarse[k]) + 1 for k in pair)
        return coarse[pair[0]] * shape[1] + coarse[pair[1]], shape

    def step_of(pair: tuple[int, int], gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        own, shape = cells(pair)
        sums = np.bincount(own, gradient, shape[0] * shape[1]).reshape(shape)
        step = _pair_leaves(sums, np.bincount(own, weight, shape[0] * shape[1]).reshape(shape))
        return step, float((step * sums).sum())

    gradient, weight = errors()
    gains = {pair: step_of(pair, gradient, weight)[1] for pair in combinations(range(len(bins)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(cells(pair)[1])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = STEP * step_of(pair, *errors())[0]
            table += step
            total += step.ravel()[cells(pair)[0]]
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row: how likely its text has label 1.

    Learns from labelled rows whose crc32 of the id, written as text, leaves no remainder 1 by 3;
    rows with remainder 1 are held out. A fit uses MAX_TRAINING_ROWS of them at most. Only the
    text counts for a score. Null texts count as empty; rows without an id are held out of training.
    Without labels of both kinds every score is the same.
    """
    features = written(document_features(documents, id_col, text_col), "quality-features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).filter(
        "label in (0, 1)").dropDuplicates(["doc_id"])
    sample = (features.filter(~held_out).join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(MAX_TRAINING_ROWS).select("features", "label").toPandas())
    values = np.array(sample["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    model = fit(values, sample["label"].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array(batch.column(1).to_pylist(), np.float32).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(own))], ["doc_id", "score"])

    scored = arrow_pass(features, run, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those that the model rejects; rows without an id stay."""
    poor = (quality_scores(documents, labels, id_col, text_col).filter("predicted = 0")
            .select(F.col("doc_id").alias("__poor")).distinct())
    return documents.join(poor, documents[id_col] == F.col("__poor"), "left_anti")
