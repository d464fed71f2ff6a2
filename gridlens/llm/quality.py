"""A quality classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Slots for character sequences, and the classes of ASCII characters among them.
SLOTS = 1024
#: Further features: repeated lines, words said again at once, distinct words, length, length of words, constant.
EXTRAS = 6
_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE, _STOP, _SIGN, _OTHER = range(8)
_CLASS = np.array(
    [_LINE if c == 10 else _SPACE if chr(c).isspace() else _DIGIT if chr(c).isdigit() else _CAPITAL if chr(c).isupper()
     else _LETTER if chr(c).isalpha() or c > 127 else _STOP if chr(c) in ".,;:'?-" else _SIGN if c > 32 else _OTHER
     for c in range(256)], np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, the last one constant, and the estimated share of good texts (``prior``)."""

    weights: np.ndarray
    prior: float


def text_features(text: bytes | None) -> np.ndarray:
    """Features of a whole text of any length.

    Half of the slots hold how often each sequence of four characters occurs, by the kinds of its characters, the
    other half how often sequences of three do; both in proportion to the text and as square roots.  Then come
    the ``EXTRAS``.
    """
    data = np.frombuffer(text or b"", np.uint8)
    found = np.zeros(SLOTS + EXTRAS, np.float32)
    if len(data) >= 4:
        kinds = _CLASS[data]
        shapes = ((kinds[:-3] * 8 + kinds[1:-2]) * 8 + kinds[2:-1]) * 8 + kinds[3:]
        half = SLOTS // 2
        found[:half] = np.bincount((shapes * np.uint32(0x9E3779B1)) >> np.uint32(23), minlength=half)
        letters = data.astype(np.uint32)
        triples = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
        found[half:SLOTS] = np.bincount((triples * np.uint32(0x85EBCA6B)) >> np.uint32(23), minlength=half)
        found[:SLOTS] = np.sqrt(found[:SLOTS] / len(data))
    lines = [x for x in (text or b"").split(b"\n") if x.strip()]
    words = (text or b"").split()
    if words:
        found[SLOTS:-1] = (
            1 - len(set(lines)) / len(lines),
            np.sqrt(sum(map(eq, words, words[1:])) / len(words)),
            len(set(words)) / len(words),
            np.log1p(len(data)) / 10,
            min(1, len(data) / len(words) / 20),
        )
    found[-1] = 1
    return found


def _features(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features of rows ``trusted, text``, computed where the texts are."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [text_features(x.as_py()).astype(np.float16).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"trusted": batch.column("trusted"), "x": pa.array(each, pa.binary())})

    found = rows.mapInArrow(read, "trusted boolean, x binary").collect()
    x = np.frombuffer(b"".join(r["x"] for r in found), np.float16).astype(np.float32).reshape(len(found), SLOTS + EXTRAS)
    return x, np.array([r["trusted"] for r in found], bool)


def train_quality_model(good: DataFrame, unlabelled: DataFrame, text_col: str = "text", most: int = 6000, prior: float | None = None) -> QualityModel:
    """Learn from texts known to be ``good`` and from ``unlabelled`` ones, good and bad.

    At most ``most`` distinct texts of each are used, chosen by a hash, so copies count once.  ``prior`` is the share of good
    texts among the unlabelled; without it, it is estimated (see :func:`class_prior`).  Null texts are ignored.  Without any text of
    either kind the model gives every text the score one half.
    """

    def sample(docs: DataFrame, trusted: bool) -> DataFrame:
        text = F.col(text_col).cast("binary")
        distinct = docs.where(text.isNotNull()).select(text.alias("text"), F.xxhash64(text).alias("h"))
        chosen = distinct.select("h").distinct().orderBy("h").limit(most)
        first = distinct.join(F.broadcast(chosen), "h", "left_semi").groupBy("h").agg(F.first("text").alias("text"))
        return first.select(F.lit(trusted).alias("trusted"), "text")

    x, trusted = _features(sample(good, True).unionByName(sample(unlabelled, False)))
    if trusted.all() or not trusted.any():
        return QualityModel(np.zeros(SLOTS + EXTRAS, np.float32), 0.5)
    if prior is None:
        prior = class_prior(x, trusted)
    return QualityModel(_fit(x[trusted], x[~trusted], prior), prior)


def class_prior(x: np.ndarray, trusted: np.ndarray, least: float = 0.1) -> float:
    """Share of good texts among the unlabelled.

    A model that tells trusted from unlabelled texts ranks bad ones last.  Whatever the threshold, the part of the
    unlabelled texts above it is at least the prior times that part of the trusted ones; the smallest such ratio
    is the estimate.  Half of the texts train the model, the others are counted; thresholds leave at least
    ``least`` of the trusted texts above.
    """
    half = np.arange(len(x)) % 2 == 0
    weights = _fit(x[trusted & half], x[~trusted & half], 0.5)
    scores = x[~half] @ weights
    good, other = np.sort(scores[trusted[~half]]), np.sort(scores[~trusted[~half]])
    if not len(good) or not len(other):
        return 0.5
    cuts = np.quantile(good, np.linspace(0, 1 - least, 50))
    above = 1 - np.searchsorted(good, cuts) / len(good)
    ratio = (1 - np.searchsorted(other, cuts) / len(other)) / above
    return float(np.clip(ratio.min(), 0.01, 0.99))


def _fit(good: np.ndarray, other: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1, ridge: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative unbiased risk of a logistic model.

    The risk of bad texts is that of all unlabelled ones less the good ones' part in it.  Where a model fits so
    closely that this difference falls below zero, steps go back until it is none.
    """
    weights, speed, size = np.zeros(good.shape[1], np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        p_good, p_other = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, other))
        bad_risk = -np.log1p(-np.minimum(p_other, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-7)).mean()
        bad = p_other @ other / len(other) - prior * (p_good @ good) / len(good)
        slope = prior * ((p_good - 1) @ good) / len(good) + bad if bad_risk >= 0 else -bad
        slope = slope + ridge * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        weights = weights - rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return weights.astype(np.float32)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is good.

    Null counts as empty.  Other columns are kept; a column ``score_col`` of the input is overwritten.
    """
    kept = docs.drop(score_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_features((t.as_py() or "").encode()) @ model.weights for t in batch.column(text_col)], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(x, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    return kept.mapInArrow(read, StructType([*kept.schema, StructField(score_col, DoubleType())]))
