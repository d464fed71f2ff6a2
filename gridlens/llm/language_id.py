"""Language identification with Bloom filters whose slots hold one bit for each language."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gridlens.llm.shared import stored
from gridlens.llm.words import mixed

#: Slots of the filters and slots read for each n-gram.
SLOT_BITS, PROBES = 20, 3
#: Different labelled texts to learn from, per language.
TRAINING_ROWS = 3000
#: Code points handled at once, so that a long text needs little memory.
SLICE = 1 << 18

_LETTER = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
_LOWER = np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(sys.maxunicode + 1)], np.uint32)


@dataclass
class LanguageFilters:
    """``slots[j // 64, i]`` has bit j % 64 set if slot i belongs to an n-gram of ``languages[j]``."""

    languages: list[str]
    slots: np.ndarray

    @property
    def false_hits(self) -> np.ndarray:
        """Chance per language that an n-gram it lacks is reported all the same."""
        full = [(self.slots[j // 64] >> np.uint64(j % 64) & np.uint64(1)).mean() for j in range(len(self.languages))]
        return np.array(full) ** PROBES


def train_language_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn which three-letter sequences each language uses.

    Fits on about ``TRAINING_ROWS`` different texts per language, chosen by a hash of the text, so the
    choice doesn't depend on the layout of the table; rarer languages give all their texts.  Copies
    of a text count once.
    A sequence belongs to a language if it is at least an eighth as frequent there as in the
    language that uses it most, which keeps quoted foreign passages out.  Rows without text or
    language are ignored; without any labelled row, the filters know no language.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(counts)
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    if not languages:
        return LanguageFilters(languages, slots)
    numbered = docs.join(
        F.broadcast(
            docs.sparkSession.createDataFrame(
                [(x, i, TRAINING_ROWS / counts[x]) for i, x in enumerate(languages)], "lang string, bit int, share double"
            )
        ),
        "lang",
    )
    sample = numbered.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    grams = sample.select("bit", "text").distinct().mapInArrow(_gram_counts, "bit int, gram bigint, n bigint")
    grams = stored(grams.groupBy("bit", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = grams.groupBy("bit").agg(F.sum("n").alias("total"))  # one row per language
    share = grams.join(F.broadcast(totals), "bit").withColumn("share", F.col("n") / F.col("total"))
    kept = share.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).where("8 * share >= most")
    probes = F.explode(F.array(*[_slot_column(F.col("gram"), i) for i in range(PROBES)]))
    filled = (
        kept.select("bit", probes.alias("slot"))
        .groupBy(F.expr("bit div 64").alias("word"), "slot")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("mask"))
        .toPandas()  # at most one row per slot and 64 languages
    )
    slots[filled["word"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters(languages, slots)


def identify_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Predict the language of each text: all columns of ``docs`` with ``lang_pred``, ``score`` and ``known_share``.

    Each n-gram is looked up once and yields all languages that contain it.  A language's hits,
    less those its filter reports falsely, estimate the share of the text's n-grams that it knows.
    The largest share decides, ties going to the first name in alphabetical order; the score is
    that share's part of all shares, and ``known_share`` the share itself: near 0, the text is in none of
    the languages, whatever the score.  Texts that are null or have no letters are ``und``, score 0, and
    so are all texts if the filters know no language.  Columns of these names in the input are overwritten.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = docs.drop("lang_pred", "score", "known_share")
    found = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("known_share", DoubleType())]
    schema = StructType([*kept.schema, *found])
    return kept.mapInArrow(lambda batches: _predictions(batches, shared.value, text_col), schema)


def _slot_column(gram, probe: int):
    """The same slot as :func:`_slots` gives; grams fit into 63 bits."""
    return F.shiftrightunsigned(gram, 2 + probe * SLOT_BITS).bitwiseAND((1 << SLOT_BITS) - 1)


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    return (grams >> np.uint64(2 + probe * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of each letter with its two neighbours, slice by slice; what isn't a letter counts as a space."""
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for i in range(0, len(points) - 2, SLICE):
        part = points[i : i + SLICE + 2]
        letter = _LETTER[part]
        part = np.where(letter, _LOWER[part], np.uint32(32)).astype(np.uint64)
        codes = (part[:-2] << np.uint64(42)) | (part[1:-1] << np.uint64(21)) | part[2:]
        yield mixed(codes[letter[1:-1]])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits, texts = batch.column("bit").to_numpy(), batch.column("text")
        for bit in np.unique(bits):
            found = [g for i in np.flatnonzero(bits == bit) for g in _grams(texts[int(i)].as_py())]
            grams, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(grams), bit, np.int32)), pa.array(grams.view(np.int64)), pa.array(n)],
                ["bit", "gram", "n"],
            )


def _predictions(
    batches: Iterator[pa.RecordBatch], filters: LanguageFilters, text_col: str
) -> Iterator[pa.RecordBatch]:
    false, names = filters.false_hits, filters.languages
    bits = [[np.uint64(1 << j) for j in range(min(64, len(names) - i))] for i in range(0, len(names), 64)]
    for batch in batches:
        best, scores, shares = [], [], []
        for text in batch.column(text_col):
            hits, n = np.zeros(len(names)), 0
            for grams in _grams(text.as_py()) if names else ():
                places, found = [_slots(grams, probe) for probe in range(PROBES)], []
                for slots, own in zip(filters.slots, bits, strict=True):
                    masks = slots[places[0]]
                    for place in places[1:]:
                        masks &= slots[place]
                    found += [np.count_nonzero(masks & bit) for bit in own]
                hits += found
                n += len(grams)
            known = np.clip((hits / max(n, 1) - false) / np.maximum(1 - false, 1e-9), 0, 1)
            best.append(names[int(known.argmax())] if n else "und")
            scores.append(float(known.max() / known.sum()) if n and known.sum() else 0.0)
            shares.append(float(known.max()) if n else 0.0)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.float64())],
            [*batch.schema.names, "lang_pred", "score", "known_share"],
        )
