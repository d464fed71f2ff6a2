"""A unigram language model that sums the probability of a text over all its segmentations into pieces."""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shared import stored
from gridlens.llm.words import words_of

#: Longest subword piece in bytes, and how often piece weights are re-estimated.
PIECE_BYTES, ROUNDS = 16, 4
#: Bytes of the longest words that are spelled together with others of their length.
TOGETHER_BYTES = 64
#: Count taken from each distinct word and given to spellings in pieces.
DISCOUNT = 0.75
#: Most frequent words, whose scores every task holds; those of all others are joined.
FREQUENT_WORDS = 200_000
#: Distinct words that one task counts before it passes them on.
WORDS_AT_ONCE = 1_000_000
_BASE = np.uint64(0x100000001B3)
#: Slots of the filter that most strings which are no piece fail.
_SLOT_BITS = 20


@dataclass
class Pieces:
    """Subword pieces: per length the sorted hashes and where they start in ``weights``, and natural-log weights.

    ``filled`` has the slots (:func:`_slots`) that some piece's hash falls on.
    """

    hashes: list[np.ndarray]
    starts: list[int]
    weights: np.ndarray
    filled: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


def read_pieces(path: str) -> Pieces:
    """Pieces of an existing vocabulary, a line each: base64 bytes and a rank.  All single bytes must be among them."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    # A space starts a word; pieces of several words or of other white space can't occur.
    pieces = {p for p in pieces if len(p) <= PIECE_BYTES and len((b"x" + p[1:]).split()) == 1 and p[1:] == p[1:].strip()}
    hashes, starts, n = [], [], 0
    for size in range(1, PIECE_BYTES + 1):
        part = [np.frombuffer(p, np.uint8) for p in pieces if len(p) == size]
        rolled = _rolled(np.stack(part))[:, -1] if part else np.empty(0, np.uint64)
        hashes.append(np.sort(rolled))
        starts.append(n)
        n += len(part)
    filled = np.zeros(1 << _SLOT_BITS, bool)
    filled[_slots(np.concatenate(hashes))] = True
    return Pieces(hashes, starts, np.zeros(n), filled)


def _rolled(letters: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each row, the empty one first; a column's hashes lie together in memory."""
    found = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
    for j, column in enumerate(np.ascontiguousarray(letters.T)):
        found[j + 1] = found[j] * _BASE + column + np.uint64(1)
    return found.T


def _known(hashes: np.ndarray, size: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are pieces of ``size`` bytes, and these pieces."""
    known = pieces.hashes[size - 1]
    rows = np.flatnonzero(pieces.filled[_slots(hashes)]) if len(known) else np.empty(0, np.int64)
    if not len(rows):
        return rows, rows
    wanted = hashes[rows]
    spot = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    same = known[spot] == wanted
    return rows[same], spot[same] + pieces.starts[size - 1]


def _arcs(words: list[bytes], pieces: Pieces) -> Iterator[tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]]:
    """Words of equal length together, but for long ones: their places, and arcs (start, end, words that have a piece there, the pieces).

    Arcs are in order of their ends; those of single bytes, which all words have, come first for each end.
    """
    sizes = np.array([len(w) for w in words])
    powers = np.cumprod(np.append(np.uint64(1), np.full(PIECE_BYTES, _BASE)), dtype=np.uint64)
    for size in np.unique(sizes[sizes <= TOGETHER_BYTES]):
        at = np.flatnonzero(sizes == size)
        letters = np.frombuffer(b"".join(b" " + words[i] for i in at), np.uint8).reshape(len(at), size + 1)
        rolled, arcs = _rolled(letters), []
        for end in range(1, size + 2):
            for start in range(end - 1, max(0, end - PIECE_BYTES) - 1, -1):
                rows, found = _known(rolled[:, end] - rolled[:, start] * powers[end - start], end - start, pieces)
                if len(rows):
                    arcs.append((start, end, rows, found))
        yield at, arcs


def _forward(arcs: list[tuple[int, int, np.ndarray, np.ndarray]], weights: np.ndarray, size: int, n: int) -> np.ndarray:
    """Log probability of each word's first letters, over all segmentations of them.

    Sums are taken relative to the way over the last single byte.  A piece has few bytes, so it is
    at most e to the power of a few hundred times likelier, which a double can hold.
    """
    reached = np.zeros((size + 1, n))
    for end, here in groupby(arcs, itemgetter(1)):
        total = np.zeros(n)
        for start, _, rows, piece in here:
            through = reached[start][rows] + weights[piece]
            if start == end - 1:
                least = through
            total[rows] += np.exp(through - least[rows])
        reached[end] = least + np.log(total)
    return reached


def _arcs_of_one(word: bytes, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and pieces of all arcs of a long word, found for all its letters at once."""
    letters = np.frombuffer(b" " + word, np.uint8)
    hashes, found = np.zeros(len(letters) + 1, np.uint64), []
    for size in range(1, min(PIECE_BYTES, len(letters)) + 1):
        hashes = hashes[:-1] * _BASE + letters[size - 1 :] + np.uint64(1)
        starts, piece = _known(hashes, size, pieces)
        found.append((starts, starts + size, piece))
    starts, ends, piece = map(np.concatenate, zip(*found, strict=True))
    return starts, ends, piece


def _forward_of_one(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """As :func:`_forward`, for the arcs of one word in any order."""
    order = np.lexsort((-starts, ends))
    reached, at, least, total = [0.0] * (int(ends.max()) + 1), 0, 0.0, 1.0
    for start, end, weight in zip(starts[order].tolist(), ends[order].tolist(), weights[order].tolist(), strict=True):
        if end == at:
            total += math.exp(reached[start] + weight - least)
        else:
            reached[at] = least + math.log(total)
            at, least, total = end, reached[start] + weight, 1.0
    reached[at] = least + math.log(total)
    return np.array(reached)


def marginal(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Natural-log probability of each word, summed over all its segmentations."""
    found = np.empty(len(words))
    for at, arcs in _arcs(words, pieces):
        found[at] = _forward(arcs, pieces.weights, arcs[-1][1], len(at))[-1]
    for i, word in enumerate(words):
        if len(word) > TOGETHER_BYTES:
            starts, ends, piece = _arcs_of_one(word, pieces)
            found[i] = _forward_of_one(starts, ends, pieces.weights[piece])[-1]
    return found


def expected_counts(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is used, on average over the segmentations of each word."""
    places, amounts = [np.empty(0, np.int64)], [np.empty(0)]
    for at, arcs in _arcs(words, pieces):
        size = arcs[-1][1]
        reached = _forward(arcs, pieces.weights, size, len(at))
        left = np.zeros(reached.shape)
        for start, here in groupby(sorted(arcs, key=lambda arc: (-arc[0], arc[1])), itemgetter(0)):
            total = np.zeros(len(at))
            for _, end, rows, piece in here:
                through = pieces.weights[piece] + left[end][rows]
                if end == start + 1:
                    least = through
                    share = np.exp(reached[start] + least - reached[-1])
                ratio = np.exp(through - least[rows])
                total[rows] += ratio
                places.append(piece)
                amounts.append(ratio * share[rows])
            left[start] = least + np.log(total)
    for word in words:
        if len(word) > TOGETHER_BYTES:
            starts, ends, piece = _arcs_of_one(word, pieces)
            weights, size = pieces.weights[piece], len(word) + 1
            reached = _forward_of_one(starts, ends, weights)
            left = _forward_of_one(size - ends, size - starts, weights)[::-1]
            places.append(piece)
            amounts.append(np.exp(reached[starts] + weights + left[ends] - reached[-1]))
    return np.bincount(np.concatenate(places), np.concatenate(amounts), len(pieces.weights))


def score_documents(
    docs: DataFrame, train: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of each whole text under a model of the rows for which ``train`` (SQL) holds.

    Texts are words (split at ASCII white space, A-Z in lower case) and one end.  A word's probability is
    the sum over its segmentations: a known word as a whole, and all ways to spell it with the pieces
    of the file ``vocabulary``, found by recursion over its letters.  As pieces never cross words, the
    words' probabilities multiply to that of the text.  Weights come from the training rows: each
    distinct word gives ``DISCOUNT`` of its count to the spellings, whose pieces are weighted by their
    expected use in the distinct words.  The probabilities of all words and the end add up to 1.

    Columns: id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    word frequencies, unknown words sharing one slot) and ``score``.  Null and empty texts are an end
    alone.  A null condition means no training.  Repeated rows and null ids are scored like others;
    other columns matter to ``train`` only.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    learning = F.coalesce(F.expr(train), F.lit(False))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), learning.alias("train"))
    counted = docs.select("text", "train").mapInArrow(_counted, "word binary, n bigint")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    ends = docs.where("train").count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)

    pieces = read_pieces(vocabulary)
    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(pieces)
        expected = words.where("n > 0").select("word").mapInArrow(lambda b, s=shared: _expected(b, s.value), "piece int, n double")
        rows = expected.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()  # one row per piece
        used = np.full(len(pieces.weights), 0.01)
        used[rows["piece"]] += rows["n"]
        pieces.weights = np.log(used / used.sum())
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    # Besides what training texts hold, an end and a spelled word count once, so that none is impossible.
    mass = total + 2
    spelled = (DISCOUNT * (distinct - (ends > 0)) + 1) / mass

    scored = stored(
        words.mapInArrow(lambda b: _scored(b, shared.value, mass, spelled), "word binary, n bigint, score double"), "word-scores"
    )
    sizes = scored.where("n > 0").groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()
    least = sizes["n"][sizes["words"].cumsum() <= FREQUENT_WORDS].min()  # NaN, and so no word, if even the first are too many
    frequent = scored.where(F.col("n") >= float(least)).where("n > 0").toPandas() if least == least else scored.limit(0).toPandas()
    unseen = np.log10(1 / (total + distinct + 1))
    table = (
        {w: i for i, w in enumerate(map(bytes, frequent["word"]))},
        np.log10((frequent["n"].to_numpy(float) + 1)) + unseen,
        frequent["score"].to_numpy(float),
    )
    head = docs.sparkSession.sparkContext.broadcast(table)
    end = (ends > 0, np.log10(ends + 1) + unseen, np.log10((ends + 1) / mass))
    # A row for each text with the sums over its frequent words, and one for each of its other words.
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        lambda b: _parts(b, head.value, end),
        f"row bigint, id {kind}, word binary, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    known = scored.select("word", F.col("n").alias("times"), F.col("score").alias("word_score"))
    rare = F.col("times").isNotNull()
    return (
        parts.join(known, "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(rare, (F.col("times") > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum(F.when(rare, F.log10(F.col("times") + 1.0) + float(unseen)).otherwise(F.col("base_score"))).alias("base_score"),
            F.sum(F.when(rare, F.col("word_score")).otherwise(F.col("score"))).alias("score"),
        )
        .drop("row")
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in training texts; words of other texts count 0."""
    found: Counter[bytes] = Counter()
    table = lambda: pa.RecordBatch.from_arrays(
        [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"]
    )
    for batch in batches:
        for text, train in zip(batch.column("text"), batch.column("train").to_pylist(), strict=True):
            words = words_of(text.as_py())
            found.update(words if train else dict.fromkeys(words, 0))
            if len(found) >= WORDS_AT_ONCE:
                yield table()
                found.clear()
    yield table()


def _expected(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    used = np.zeros(len(pieces.weights))
    for batch in batches:
        used += expected_counts(batch.column("word").to_pylist(), pieces)
    at = np.flatnonzero(used)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(used[at])], ["piece", "n"])


def _scored(
    batches: Iterator[pa.RecordBatch], pieces: Pieces, mass: float, spelled: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.column("n").to_numpy()
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(n - DISCOUNT, 0) / mass)
        pieced = marginal(batch.column("word").to_pylist(), pieces) + np.log(spelled)
        score = np.logaddexp(whole, pieced) / np.log(10)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], ["word", "n", "score"])


def _parts(batches: Iterator[pa.RecordBatch], table: tuple, end: tuple) -> Iterator[pa.RecordBatch]:
    places, base, score = table
    for batch in batches:
        rows, ids = batch.column("row"), batch.column("id")
        words: list[bytes] = []
        texts: list[int] = []
        sums = []
        for i, text in enumerate(batch.column("text")):
            own = words_of(text.as_py())
            at = np.fromiter(map(places.get, own, repeat(-1)), np.int64, len(own))
            other = np.flatnonzero(at < 0)
            words += [own[j] for j in other]
            texts += [i] * len(other)
            at = at[at >= 0]
            # No word holds a space, so this row joins nothing; its own key spreads the texts.
            sums.append((b" %d" % rows[i].as_py(), len(at) + 1, len(at) + end[0], base[at].sum() + end[1], score[at].sum() + end[2]))
        take, n = pa.array([*range(len(sums)), *texts], pa.int64()), len(words)
        key, tokens, known, low, high = zip(*sums, strict=True) if sums else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [
                rows.take(take),
                ids.take(take),
                pa.array([*key, *words], pa.binary()),
                pa.array([*tokens, *[1] * n], pa.int64()),
                pa.array([*known, *[0] * n], pa.int64()),
                pa.array([*low, *[0.0] * n], pa.float64()),
                pa.array([*high, *[0.0] * n], pa.float64()),
            ],
            ["row", "id", "word", "n_tokens", "n_known", "base_score", "score"],
        )
