"""Document quality by co-training a content view and a metadata view.

The content view sees which byte pairs a text holds.  The metadata view sees language,
source, recorded size and page layout: lines, and shares of letters, digits, spaces and
signs.  Each view has a logistic regression.  In every round both score all documents
without a label, and the most confident verdicts of one view join the training rows of
the other.  At the end each view is calibrated on labelled rows that neither learned
from, and a small regression on the same rows weighs the two.  The threshold is the score
that misjudges the least of both classes of those rows.

The texts are read once; later steps read about 500 bytes of features a document.  The
models are fitted on the driver, on at most ``MAX_LABELLED`` labelled rows and
``rounds * MAX_PSEUDO`` pseudo-labels for each view.  All documents are scored.

Defined results
---------------
* A null text counts as empty; null language, source and size are values of their own.
* Labels without a 0 or 1, or without their document, are ignored.  If the labels hold
  fewer than two classes, every document scores the share of good labels (1 without
  labels) and is kept.
* Rows that share an id are scored, and kept or dropped, one by one; those that share the
  text too are dropped together.
* An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored, text_digest, without_texts
from tablewright.llm.words import blocks
from tablewright.sources.scan import read_table

MAX_LABELLED = 20_000
MAX_PSEUDO = 1_000
# A rejected share of the good documents costs this many times as much as a kept share of the bad.
GOOD_WEIGHT = 10

_PAIR_BINS = 192
_PAIR_BIN = np.random.default_rng(5).integers(0, _PAIR_BINS, 65536).astype(np.int64)
_LANGS, _SOURCES = 16, 32
# Byte classes: other signs, upper case, lower case, digit, space, line feed, non-ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[0x41:0x5B], _CLASS[0x61:0x7B], _CLASS[0x30:0x3A] = 1, 2, 3
_CLASS[0x20], _CLASS[0x0A], _CLASS[0x80:] = 4, 5, 6


def _content(data: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in each text."""
    same = owner[1:] == owner[:-1]
    pair = _PAIR_BIN[data[:-1].astype(np.int64) << 8 | data[1:]]
    cells = owner[1:][same] * _PAIR_BINS + pair[same]
    counts = np.bincount(cells, minlength=texts * _PAIR_BINS).reshape(texts, -1)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _metadata(
    data: np.ndarray, owner: np.ndarray, lang: np.ndarray, source: np.ndarray, size: np.ndarray
) -> np.ndarray:
    texts = len(lang)
    classes = np.bincount(owner * 7 + _CLASS[data], minlength=texts * 7).reshape(texts, 7)
    length = classes.sum(1)
    shares = np.sqrt(classes / np.maximum(length, 1)[:, None])
    line = np.log1p(length / (classes[:, 5] + 1)) / 8
    sizes = np.column_stack([np.log1p(np.maximum(size, 0)), np.log1p(length)]) / 12
    return np.column_stack(
        [np.eye(_LANGS)[lang], np.eye(_SOURCES)[source], shares, line, sizes, size < 0]
    )


def view_features(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text, lang, source, n_chars``: both views as 16-bit floats, and
    the digest of the text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                part = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
                lengths = np.diff(block.edges)
                owner = np.repeat(np.arange(len(lengths)), lengths)
                lang, source, size = (part.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4))
                content = _content(block.data, owner, len(lengths))
                metadata = _metadata(block.data, owner, lang, source, size)
                columns = [part.column(0)]
                for view in (content, metadata):
                    rows = np.ascontiguousarray(view, np.float16)
                    columns.append(pa.array([r.tobytes() for r in rows], pa.binary()))
                columns.append(part.column(5))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "metadata", "digest"])

    def bucket(name: str, count: int):
        return F.pmod(F.hash(F.coalesce(F.col(name).cast("string"), F.lit("\u0000"))), F.lit(count))

    coded = docs.select(
        "doc_id",
        "text",
        bucket("lang", _LANGS).alias("lang"),
        bucket("source", _SOURCES).alias("source"),
        F.coalesce(F.col("n_chars").cast("bigint"), F.lit(-1)).alias("n_chars"),
        text_digest("text").alias("digest"),
    )
    return coded.mapInArrow(extract, "doc_id bigint, content binary, metadata binary, digest binary")


def _matrix(values) -> np.ndarray:
    """Rows of 16-bit floats, with a constant 1 in front."""
    rows = np.frombuffer(b"".join(values), np.float16).reshape(len(values), -1)
    return np.column_stack([np.ones(len(rows), np.float32), rows.astype(np.float32)])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class QualityModel:
    """Weights of both views, their calibration, and the combined threshold.

    ``combine`` weighs a constant and the two calibrated log-odds.  Without two classes of
    labels there are no weights, and ``base`` is every document's score.
    """

    views: dict[str, np.ndarray] | None
    calibration: dict[str, np.ndarray] | None
    combine: np.ndarray | None
    threshold: float
    base: float = 1.0

    def score(self, content, metadata) -> np.ndarray:
        """Probability of good quality."""
        if self.views is None:
            return np.full(len(content), self.base)
        odds = [np.ones(len(content))]
        for name, values in (("content", content), ("metadata", metadata)):
            a, b = self.calibration[name]
            odds.append(a + b * (_matrix(values) @ self.views[name]))
        return 1 / (1 + np.exp(-np.clip(np.column_stack(odds) @ self.combine, -30, 30)))


def _raw_scores(features: DataFrame, views: dict[str, np.ndarray]) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"doc_id": batch.column(0)}
            for i, name in enumerate(("content", "metadata"), 1):
                columns[name] = pa.array(_matrix(batch.column(i).to_pylist()) @ views[name])
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(columns)

    return features.mapInArrow(score, "doc_id bigint, content double, metadata double")


def _confident(scores: DataFrame, view: str, good: int, bad: int) -> DataFrame:
    """The documents that one view is surest of, good and bad."""
    best = scores.where(F.col(view) > 0).orderBy(F.desc(view), "doc_id").limit(good)
    worst = scores.where(F.col(view) < 0).orderBy(view, "doc_id").limit(bad)
    return best.select("doc_id", F.lit(1).alias("y")).unionByName(
        worst.select("doc_id", F.lit(0).alias("y"))
    )


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The score from which documents are kept, at the least cost of errors in both classes.

    One good label never weighs more than a quarter of all bad ones, so a single wrong label
    can't let the bad documents through.
    """
    good, bad = np.sort(scores[truth == 1]), np.sort(scores[truth == 0])
    weight = min(GOOD_WEIGHT, max(1, len(good) / 4))
    cuts = np.unique(scores)
    lost = np.searchsorted(good, cuts) / len(good)
    passed = 1 - np.searchsorted(bad, cuts) / len(bad)
    best = int((weight * lost + passed).argmin())
    return float(cuts[max(0, best - 1) : best + 1].mean())


def train_quality(features: DataFrame, labels: DataFrame, rounds: int = 2) -> QualityModel:
    """Co-train on ``labels`` (``doc_id``, ``quality``) and the unlabelled rows of ``features``."""
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    usable = usable.groupBy("doc_id").agg(F.max("quality").cast("int").alias("y"))
    # At most MAX_LABELLED rows of two numbers each, so the broadcast is bounded.
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    rows = features.join(F.broadcast(sample), "doc_id").toPandas()
    rows = rows.sort_values("doc_id", ignore_index=True)
    y = rows["y"].to_numpy(float)
    if len(np.unique(y)) < 2 or min(y.sum(), (1 - y).sum()) < 5:
        return QualityModel(None, None, None, 0.0, float(y.mean()) if len(y) else 1.0)
    names = ("content", "metadata")
    x = {name: _matrix(rows[name].tolist()) for name in names}
    # Every fifth row of each class calibrates and never trains.
    place = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0))
    held = place % 5 == 0
    train = {name: (x[name][~held], y[~held]) for name in names}
    views = {name: fit_logistic(*train[name]) for name in names}
    share = y.mean()
    for _ in range(rounds):
        open_ = _raw_scores(features, views).join(usable.select("doc_id"), "doc_id", "left_anti")
        open_ = stored(open_, "view-scores")
        for teacher, learner in (names, names[::-1]):
            good = max(1, int(MAX_PSEUDO * share))
            picked = _confident(open_, teacher, good, MAX_PSEUDO - good)
            taught = features.join(F.broadcast(picked), "doc_id").select(learner, "y").toPandas()
            if len(taught):
                more = _matrix(taught[learner].tolist()), taught["y"].to_numpy(float)
                train[learner] = tuple(np.concatenate(p) for p in zip(train[learner], more))
        views = {name: fit_logistic(*train[name]) for name in names}
    truth = y[held]
    calibration, odds = {}, [np.ones(len(truth))]
    for name in names:
        z = np.column_stack([np.ones(len(truth)), x[name][held] @ views[name]])
        calibration[name] = fit_logistic(z, truth, 0.01)
        odds.append(z @ calibration[name])
    combine = fit_logistic(np.column_stack(odds), truth, 0.1)
    model = QualityModel(views, calibration, combine, 0.5)
    scores = model.score(*(rows[name][held].tolist() for name in names))
    model.threshold = best_threshold(scores, truth)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, rounds: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Train on the labelled documents and score all of them.

    ``docs`` also has ``lang``, ``source`` and ``n_chars``.  Returns ``doc_id``, ``score``
    (probability of good quality) and ``kept``.
    """
    return _judged(docs, labels, rounds, id_col, text_col).drop("digest")


def _judged(docs: DataFrame, labels: DataFrame, rounds: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``score``, ``kept`` and the ``digest`` of the text, row by row."""
    chosen = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        "lang",
        "source",
        "n_chars",
    )
    features = stored(view_features(chosen), "quality-features")
    model = train_quality(features, labels, rounds)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(batch.column(1).to_pylist(), batch.column(2).to_pylist())
                columns = [batch.column(0), pa.array(score), pa.array(score >= model.threshold), batch.column(3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "kept", "digest"])

    return features.mapInArrow(judge, "doc_id bigint, score double, kept boolean, digest binary")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rounds: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that the classifier keeps, all columns kept."""
    judged = stored(_judged(docs, labels, rounds, id_col, text_col), "quality-judged")
    dropped = judged.where(~F.col("kept")).select("doc_id", "digest").distinct()
    return without_texts(docs, dropped, id_col, text_col)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, labels)
