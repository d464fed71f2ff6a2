"""Licence notices in documents: a paragraph classifier names the family, its templates confirm it."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.license_templates import NAMES, NOTICES, OTHER_NAMES, OTHERS, REFERENCES

#: Distinct documents whose lines teach the classifier what isn't a licence, lines taken at most, and characters of each.
SAMPLE_DOCUMENTS, SAMPLE_LINES, SAMPLE_CHARACTERS = 300, 3000, 2000
UNKNOWN = "unknown"
#: Share of n-grams that a notice has in common with a template.
MIN_SIMILARITY = 0.5
#: Keeps letters, digits and line ends; the rest of ASCII separates words.
_PLAIN = bytes(c if c > 127 or c == 10 or chr(c).isalnum() else 32 for c in range(256))


@dataclass
class LicenseModel:
    """``weights`` has a row for each n-gram of ``places`` and a last one for the bias, a column for each family."""

    families: list[str]
    telling: frozenset[bytes]
    places: dict[tuple[bytes, ...], int]
    weights: np.ndarray
    templates: dict[str, list[set[tuple[bytes, ...]]]]
    #: Phrases of each family that no other licence's wording has.
    own: dict[str, set[tuple[bytes, ...]]]


def lines_of(text: str | None) -> list[list[bytes]]:
    """Words of each line, without case and punctuation."""
    return [line.split() for line in (text or "").encode().lower().translate(_PLAIN).split(b"\n")]


def paragraphs(text: str | None) -> Iterator[tuple[int, list[list[bytes]]]]:
    """First line number and lines of each paragraph.

    A line goes on in the next one if that one's first word wouldn't have fitted within the longest line around,
    as in text wrapped at some column.  Lines without words, such as those of a comment sign alone, end a paragraph.
    """
    lines = lines_of(text)
    widths = [sum(map(len, words)) + len(words) for words in lines]
    start = 0
    while start < len(lines):
        if not lines[start]:
            start += 1
            continue
        stop = start
        while stop < len(lines) and lines[stop]:
            stop += 1
        longest, first = max(widths[start:stop]), start
        for i in range(start + 1, stop + 1):
            # Punctuation is gone, so that a wrapped line may seem a little shorter than it was.
            if i == stop or widths[i - 1] + len(lines[i][0]) < 0.85 * longest:
                yield first, lines[first:i]
                first = i
        start = stop


def _grams(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {*zip(words), *zip(words, words[1:]), *zip(words, words[1:], words[2:])}


_PLAIN_NAMES = [b" ".join(lines_of(name)[0]) for names in NAMES.values() for name in names]
#: N-grams that say nothing of a licence: those of sentences around names and of other legal sentences.
_EVERYDAY = set().union(*(_grams(lines_of(x.format(""))[0]) for x in REFERENCES + OTHERS))


def train_license_model(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Fit a logistic regression over word n-grams of templates, altered copies of them, and ordinary paragraphs.

    The latter are a bounded sample: up to ``SAMPLE_LINES`` lines, cut at ``SAMPLE_CHARACTERS``, from anywhere in
    ``SAMPLE_DOCUMENTS`` distinct texts.  Licences of other families teach the unknown class too.  Without documents, these and
    other legal sentences are all it learns from.  Sampled lines that match a template are notices: they neither count when the words that only
    notices know are told from common ones, nor serve as ordinary paragraphs, so a notice in most documents is
    found like a rare one.  Other lines with such a word are left out too, as they may be notices.  A quarter of the examples isn't fitted but sets the temperature at which
    probabilities, that of the unknown class included, are right.
    """
    ordinary = [words for line in _sampled_lines(docs, text_col) for words in lines_of(line) if words]
    chance = random.Random(7)
    examples: list[tuple[str, list[bytes]]] = []
    templates: dict[str, list[set[tuple[bytes, ...]]]] = {}
    for family, names in NAMES.items():
        wordings = [r.format(name) for name in names for r in REFERENCES] + NOTICES.get(family, [])
        templates[family] = [_grams(lines_of(x)[0]) for x in wordings]
        examples += [(family, _altered(lines_of(x)[0], chance)) for x in wordings for _ in range(6)]
    ordinary = [words for words in ordinary if not _matches_template(words, templates)]
    known = {w for _, words in examples for w in words}
    counts = {w: 0 for w in known}
    for words in ordinary:
        for w in known.intersection(words):
            counts[w] += 1
    telling = frozenset(w for w, n in counts.items() if 100 * n <= len(ordinary))
    others = OTHERS + [r.format(name) for name in OTHER_NAMES for r in REFERENCES]
    examples += [(UNKNOWN, _altered(lines_of(x)[0], chance)) for x in others for _ in range(6)]
    examples += [(UNKNOWN, words) for words in ordinary if telling.isdisjoint(words)]
    chance.shuffle(examples)
    families = [UNKNOWN, *NAMES]
    grams = sorted({g for f, words in examples if f != UNKNOWN for g in _grams(words) if not telling.isdisjoint(g)})
    model = LicenseModel(families, telling, {g: i for i, g in enumerate(grams)}, np.zeros((len(grams) + 1, len(families))), templates, _own_phrases(templates))
    features = np.stack([_features(words, model) for _, words in examples])
    labels = np.array([families.index(f) for f, _ in examples])
    fitted = np.arange(len(labels)) % 4 > 0
    model.weights = _fit(features[fitted], labels[fitted], len(families))
    logits, at = features[~fitted] @ model.weights, np.arange((~fitted).sum())
    heats = np.geomspace(0.25, 4, 33)
    model.weights /= heats[np.argmin([-np.log(_softmax(logits / t)[at, labels[~fitted]] + 1e-12).mean() for t in heats])]
    return model


def _sampled_lines(docs: DataFrame, text_col: str) -> list[str]:
    """Lines of the texts with the smallest hashes; only hashes are compared to choose them, and copies count once."""
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")).where("length(text) > 0")
    share = min(1.0, 20 * SAMPLE_DOCUMENTS / max(docs.count(), 1))  # enough to choose from, even among copies
    few = texts.where(F.col("hash") <= int((share - 0.5) * (2**64 - 2**12)))
    last = few.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).agg(F.max("hash")).first()[0]
    chosen = few.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text"))
    lines = chosen.select(F.explode(F.split("text", "\n")).alias("line")).select(F.substring("line", 1, SAMPLE_CHARACTERS).alias("line"))
    return [r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(SAMPLE_LINES).collect()]


def _matches_template(words: list[bytes], templates: dict[str, list[set[tuple[bytes, ...]]]]) -> bool:
    """Whether a line holds the name of a licence, or resembles a notice in more than everyday phrases."""
    line = b" %b " % b" ".join(words)
    if any(b" %b " % name in line for name in _PLAIN_NAMES):
        return True
    own = _grams(words)
    telling = own - _EVERYDAY
    return len(words) > 2 and any(
        not telling.isdisjoint(t) and _similarity(own, t) >= MIN_SIMILARITY for wordings in templates.values() for t in wordings
    )


def _similarity(a: set[tuple[bytes, ...]], b: set[tuple[bytes, ...]]) -> float:
    """Share of the n-grams of the shorter text that the other one has."""
    return len(a & b) / min(len(a), len(b))


def _phrases(grams: set[tuple[bytes, ...]]) -> set[tuple[bytes, ...]]:
    return {g for g in grams if len(g) > 1}


def _own_phrases(templates: dict[str, list[set[tuple[bytes, ...]]]]) -> dict[str, set[tuple[bytes, ...]]]:
    every = {family: _phrases(set().union(*wordings)) for family, wordings in templates.items()}
    foreign = _EVERYDAY.union(*(_grams(lines_of(r.format(name))[0]) for name in OTHER_NAMES for r in REFERENCES))
    return {f: own - foreign.union(*(x for g, x in every.items() if g != f)) for f, own in every.items()}


def _altered(words: list[bytes], chance: random.Random) -> list[bytes]:
    """A copy with a few words missing or repeated."""
    return [w for w in words for _ in range(chance.choices((0, 1, 2), (4, 94, 2))[0])] or words


def _features(words: list[bytes], model: LicenseModel) -> np.ndarray:
    found = np.zeros(len(model.places) + 1)
    places = [model.places[g] for g in _grams(words) if g in model.places]
    if places:
        found[places] = 1 / np.sqrt(len(places))
    found[-1] = 1
    return found


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _fit(features: np.ndarray, labels: np.ndarray, n: int, steps: int = 400, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Multinomial logistic regression by gradient descent with momentum."""
    weights, speed, wanted = np.zeros((features.shape[1], n)), 0.0, np.eye(n)[labels]
    for _ in range(steps):
        slope = features.T @ (_softmax(features @ weights) - wanted) / len(labels) + decay * weights
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return weights


def scan_licenses(docs: DataFrame, model: LicenseModel, text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Find licence notices: all columns of ``docs`` but the text, with an array ``licenses``.

    Its elements are paragraph (number of its first line, from 0), family, probability and similarity.  Every paragraph that
    uses a word which only notices know is classified; others have no feature but the bias, which means unknown.
    Its lines are tried one by one first, as lists of notices have one on each, and the whole if none is a notice.
    The likeliest family counts if the text has a phrase of that family alone, and one of the family's templates
    shares at least ``min_similarity`` of the phrases of the shorter of both.  Null and empty texts have no
    licences, an empty table gives an empty one, and repeated rows get equal results.  A
    column ``licenses`` of the input is overwritten.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("licenses")
    found = "array<struct<paragraph:int,family:string,probability:double,similarity:double>>"
    others = [c for c in kept.columns if c != text_col]
    schema = kept.select(others).withColumn("licenses", F.lit(None).cast(found)).schema
    kind = pa.list_(
        pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())])
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [list(_notices(text.as_py(), shared.value, min_similarity)) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(rows, kind)], [*others, "licenses"])

    return kept.mapInArrow(read, schema)


def _notices(text: str | None, model: LicenseModel, min_similarity: float) -> Iterator[dict]:
    for first, lines in paragraphs(text):
        if all(map(model.telling.isdisjoint, lines)):
            continue
        found = [(i, _notice(words, model, min_similarity)) for i, words in enumerate(lines, first)]
        if len(lines) > 1 and not any(notice for _, notice in found):
            found = [(first, _notice([w for words in lines for w in words], model, min_similarity))]
        yield from ({"paragraph": i, **notice} for i, notice in found if notice)


def _notice(words: list[bytes], model: LicenseModel, min_similarity: float) -> dict | None:
    """Family, probability and similarity of a notice; None for other text."""
    if model.telling.isdisjoint(words):
        return None
    chances = _softmax(_features(words, model) @ model.weights)
    best = int(chances.argmax())
    family, phrases = model.families[best], _phrases(_grams(words))
    if family == UNKNOWN or phrases.isdisjoint(model.own[family]):
        return None
    similar = max(_similarity(phrases, _phrases(t)) for t in model.templates[family])
    return {"family": family, "probability": float(chances[best]), "similarity": similar} if similar >= min_similarity else None
