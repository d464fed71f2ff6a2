"""Spelling variants: words one edit apart, of which a far more frequent one is taken for the right form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shared import stored
from gridlens.llm.words import mixed

#: Letters that words are made of: a-z, and the Latin letters from À to ÿ with the two signs among them.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
#: Bits of a filter for each word, while all filters together stay below ``FILTER_BYTES``.
WORD_BITS, FILTER_BYTES = 24, 128 << 20


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 7, most: int = 500_000) -> DataFrame:
    """Occurrences of the words of whole texts: columns ``word`` and ``n``.

    Words are maximal runs of letters from A to Z and À to ÿ with at least ``least_length`` of them; only A to Z are
    lower-cased.  Each task counts what it reads and passes counts on after ``most`` distinct words.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes leaves other letters alone.
                counts.update(run.findall((text.as_py() or b"").lower().decode()))
                if len(counts) >= most:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(read, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(counts: DataFrame, least: int = 2, factor: int = 10) -> DataFrame:
    """Find the usual form of each word that occurs at least ``least`` times.

    ``counts`` has ``word`` and ``n``, as :func:`count_words` returns them.  Two words are near if one inserted, deleted
    or replaced letter turns one into the other.  A word's ``form`` is its most frequent near word (the
    first in alphabetical order among equals) if that occurs at least ``factor`` times as often.  Returns ``word``,
    ``form``, ``root`` (the last form of form of ...; the word itself if it has none), ``n``, ``n_near`` and ``form_n``.

    1. Every word is entered in the Bloom filter of its length.  A filter has blocks of 64 bits, and a word's
       bits lie in one of them.
    2. All edits of a word are looked up in the filters, which every task holds.  Their size is bounded: with more
       words than they are made for, more lookups succeed by chance.
    3. Only edits that were found are shuffled, to the words themselves, where chance finds drop out.
    """
    words = stored(counts.where((F.col("n") >= least) & (F.length("word") > 0)).select("word", F.col("n").cast("long").alias("n")), "words")
    filters = words.sparkSession.sparkContext.broadcast(_filters(words))
    edits = words.mapInArrow(lambda batches: _known_edits(batches, filters.value), "edit string, word string, n bigint")
    found = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    # Each pair was looked up from one side.
    both = F.explode(F.array(
        F.struct(F.col("word"), F.struct((-F.col("edit_n")).alias("n"), F.col("edit").alias("word")).alias("near")),
        F.struct(F.col("edit").alias("word"), F.struct((-F.col("n")).alias("n"), F.col("word")).alias("near")),
    ))
    near = found.select(both.alias("pair")).select("pair.*").distinct()
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    chosen = (-F.col("best.n")) >= factor * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, -F.col("best.n")).alias("form_n"),
    ), "word-forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow links from word to word until none goes on; each round doubles the steps taken.

    Counts grow with each step, so there are few rounds.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        if links.where("further is not null").isEmpty():
            return links.drop("further")
        links = links.drop("further")


def _places(n: int) -> np.ndarray:
    """An odd number for each place in a word."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def _probe(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash."""
    x = mixed(hashes)
    bits = np.uint64(1) << (x & np.uint64(63))
    for i in (6, 12, 18, 24):
        bits |= np.uint64(1) << (x >> np.uint64(i) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words with the same length, and their letters as a matrix; long words come in small groups."""
    letters = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in words.to_pylist()]
    lengths = np.array([len(x) for x in letters])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, 20_000 // int(length))
        for i in range(0, len(rows), step):
            yield rows[i : i + step], np.stack([letters[r] for r in rows[i : i + step]]).astype(np.uint64)


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each length of words; ranges of its blocks are filled by tasks of their own."""
    sizes = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    bits = min(WORD_BITS, FILTER_BYTES * 8 / max(1, sum(sizes.values())))
    blocks = {length: int(n * bits / 64) + 1 for length, n in sizes.items()}
    span = 1 << 17

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                block, mask = _probe((letters * _places(length)).sum(axis=1, dtype=np.uint64), blocks[length])
                yield pa.RecordBatch.from_pydict({
                    "length": np.full(len(block), length, np.int32), "range": (block // np.uint64(span)).astype(np.int32),
                    "block": (block % np.uint64(span)).astype(np.int32), "bits": mask.view(np.int64),
                })

    def packed(rows: pa.Table) -> pa.Table:
        data = np.zeros(span, np.int64)
        data[rows["block"].to_numpy()] = rows["bits"].to_numpy()
        return rows.slice(0, 1).select(["length", "range"]).append_column("data", [[data.tobytes()]])

    each = words.select("word").mapInArrow(placed, "length int, range int, block int, bits bigint")
    merged = each.groupBy("length", "range", "block").agg(F.bit_or("bits").alias("bits"))
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for row in merged.groupBy("length", "range").applyInArrow(packed, "length int, range int, data binary").toLocalIterator():
        target = filters[row["length"]][row["range"] * span :][:span]
        target |= np.frombuffer(row["data"], np.uint64)[: len(target)]
    return filters


def _known_edits(batches: Iterator[pa.RecordBatch], filters: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Edits that the filters seem to know: each shorter word, and each word with a later letter in one place."""
    for batch in batches:
        words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        for rows, letters in _by_length(batch.column("word")):
            length = letters.shape[1]
            places = _places(length)
            parts = letters * places
            whole = parts.sum(axis=1, dtype=np.uint64)
            edits, sources = [], []
            if length - 1 in filters:
                before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
                shifted = letters[:, 1:] * places[:-1]
                behind = np.cumsum(shifted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
                shorter = before + np.concatenate([behind, np.zeros((len(rows), 1), np.uint64)], axis=1)
                for r, i in zip(*_found(shorter, filters[length - 1]), strict=True):
                    word = words[rows[r]]
                    edits.append(word[:i] + word[i + 1 :])
                    sources.append(rows[r])
            for letter in LETTERS:
                changed = whole[:, None] + (letter - letters) * places
                hit = _found(changed, filters[length], letters < letter)
                for r, i in zip(*hit, strict=True):
                    word = words[rows[r]]
                    edits.append(word[:i] + chr(letter) + word[i + 1 :])
                    sources.append(rows[r])
            yield pa.RecordBatch.from_pydict({
                "edit": pa.array(edits, pa.string()), "word": pa.array([words[i] for i in sources], pa.string()),
                "n": pa.array(counts[np.array(sources, int)], pa.int64()),
            })


def _found(hashes: np.ndarray, known: np.ndarray, asked: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Places of ``hashes`` (only those ``asked``) that the filter seems to hold."""
    block, bits = _probe(hashes, len(known))
    held = known[block] & bits == bits
    return np.nonzero(held if asked is None else held & asked)
