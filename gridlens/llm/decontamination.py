"""Benchmark decontamination: shared word n-grams find suspicious passages, local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.shared import stored
from gridlens.llm.words import WordHashes, shingle_hashes, words_of

#: Words in a seed, and different items that may share one.
SEED_WORDS, FEW_ITEMS = 3, 3
#: Bits of the filter that spares most words of the corpus the join with the seeds.
FILTER_BITS = 24


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    min_score: float = 0.5,
) -> DataFrame:
    """Find benchmark items that documents contain, copied, edited or paraphrased.

    Returns one row per document and item: the ids, ``score`` (1 for a full copy) and
    ``matched_words`` of the best passage.

    The seeds of an item are its rare n-grams: those that at most ``FEW_ITEMS`` different items hold, or twice as
    many as its rarest one if that is more.  An edited copy is found by any ``SEED_WORDS`` words of these in a row
    that it keeps, whatever other documents hold, while a phrase that many items and documents share makes
    no pairs.  Seeds join the documents' n-grams; around each hit,
    a passage as long as the longest item on either side is aligned with the item (Smith-Waterman over
    words: 2 for a match, -1 for a changed, added or missing word).  The score is the best alignment's
    share of a perfect one.  Passages with too few of the item's words to reach ``min_score`` are spared
    the alignment, which keeps common phrases cheap.

    Case of A-Z, white space and other columns don't matter.  Null and short texts match nothing, nor do
    items of fewer than ``SEED_WORDS`` words.  Repeated rows give one row; ids may be null.
    """
    id_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").cast("binary").alias("text"))
    seeds = items.mapInArrow(_item_grams, f"item {item_kind}, words binary, gram bigint").distinct()
    seeds = stored(_rare(seeds), "seeds")
    longest = seeds.agg(F.max(F.length("words"))).first()[0] or 0
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(seeds))
    passages = docs.mapInArrow(
        lambda b: _passages(b, wanted.value, longest // 8), f"id {id_kind}, start int, passage binary, grams array<bigint>"
    )
    pairs = (
        passages.withColumn("gram", F.explode("grams"))
        .join(seeds, "gram")
        .select("id", "start", "passage", "item", "words")
        .dropDuplicates(["id", "start", "passage", "item", "words"])
    )
    scored = pairs.mapInArrow(lambda b: _aligned(b, min_score), f"id {id_kind}, item {item_kind}, score double, matched_words int")
    best = scored.where(F.col("score") >= min_score).groupBy("id", "item").agg(F.max(F.struct("score", "matched_words")).alias("b"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "b.score", "b.matched_words")


def _rare(grams: DataFrame) -> DataFrame:
    """The n-grams of each item that few different items hold; equal items count once."""
    held = grams.select("words", "gram").distinct().groupBy("gram").agg(F.count("*").alias("held"))
    placed = grams.join(held, "gram").withColumn("least", F.min("held").over(Window.partitionBy("words")))
    return placed.where(F.col("held") <= F.greatest(F.lit(FEW_ITEMS), 2 * F.col("least"))).select(grams.columns)


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for item, text in zip(batch.column("item"), batch.column("text"), strict=True):
            words = hashes.of(words_of(text.as_py()))
            if len(words) >= SEED_WORDS:
                grams = shingle_hashes(words, SEED_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([item.as_py()] * len(grams), item.type),
                        pa.array([words.tobytes()] * len(grams), pa.binary()),
                        pa.array(grams.view(np.int64)),
                    ],
                    ["item", "words", "gram"],
                )


def _filter(grams: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of each gram set."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    words = (
        grams.select(bit.alias("bit"))
        .groupBy(F.expr("cast(bit div 64 as int)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("mask"))
    )
    rows = words.toPandas()  # at most one row per 64 bits of the filter
    found = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64).view(np.uint64)
    return np.unpackbits(found.view(np.uint8), bitorder="little").view(bool)


def _hits(text: bytes | None, hashes: WordHashes, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, its n-grams, and the places of those that the filter knows."""
    words = hashes.of(words_of(text))
    if len(words) < SEED_WORDS:
        return words, words[:0], np.empty(0, np.int64)
    grams = shingle_hashes(words, SEED_WORDS)
    return words, grams, np.flatnonzero(wanted[grams >> np.uint64(64 - FILTER_BITS)])


def _passages(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    """Passages around hits, as word hashes; hits that are within reach of each other share one."""
    hashes = WordHashes()
    for batch in batches:
        rows: list[tuple] = []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            words, grams, at = _hits(text.as_py(), hashes, wanted)
            for hits in np.split(at, np.flatnonzero(np.diff(at) > reach) + 1) if len(at) else []:
                start = max(0, int(hits[0]) - reach)
                passage = words[start : int(hits[-1]) + SEED_WORDS + reach]
                rows.append((key, start, passage.tobytes(), np.unique(grams[hits]).view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [batch.schema.field("id").type, pa.int32(), pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "start", "passage", "grams"]
        )


def _aligned(batches: Iterator[pa.RecordBatch], min_score: float) -> Iterator[pa.RecordBatch]:
    """Scores of the pairs that may reach ``min_score``: no score exceeds the share of the item's words in the passage."""
    for batch in batches:
        kept, scores, matches = [], [], []
        for i, (passage, item) in enumerate(zip(batch.column("passage"), batch.column("words"), strict=True)):
            text, words = (np.frombuffer(x.as_py(), np.uint64) for x in (passage, item))
            matched = int(np.isin(words, text).sum())
            if matched / len(words) >= min_score:
                kept.append(i)
                scores.append(local_alignment(text, words) / (2 * len(words)))
                matches.append(matched)
        rows = batch.select(["id", "item"]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(scores, pa.float64()), pa.array(matches, pa.int32())], ["id", "item", "score", "matched_words"]
        )


def local_alignment(text: np.ndarray, item: np.ndarray) -> int:
    """Smith-Waterman score over two sequences of words: 2 for a match, -1 for a mismatch or gap."""
    places = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 2, -1))
        row = np.maximum.accumulate(new + places) - places  # gaps along the text
        best = max(best, int(row.max()))
    return best
