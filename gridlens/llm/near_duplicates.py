"""Near-duplicate documents: MinHash bands propose groups, odd sketches and exact sets confirm links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.graph import components
from gridlens.llm.shared import stored
from gridlens.llm.words import WordHashes, mixed, shingle_hashes, words_of

#: MinHash values per text, bits of its odd sketch, and members and shingles in a block that a task compares.
HASHES, SKETCH_BITS, BLOCK, BLOCK_SHINGLES = 252, 1024, 1000, 4_000_000
#: Blocks of 64 bits in the filter that spares most texts the way to their groups.
FILTER_BLOCKS = 1 << 18
#: Accepted chance that no band of a pair at the threshold agrees.
MISSED = 3e-6


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (the row's id is its component's).

    1. Rows with equal shingle sets collapse into a class, so copies are never compared.
    2. Classes that agree in a MinHash band are tied to the smallest id of that bucket; what hangs
       together is a group.  Only ties are made, no pairs, however many texts share a bucket.
    3. In each group, texts are compared in blocks.  MinHash values folded into a parity bitmap
       (odd sketch) give the size of the difference of two samples from the bits in which the
       bitmaps differ; pairs that may reach the threshold are confirmed on the full sets.
    4. A group over one block compares all members with its first block.  Members outside its
       largest component are then compared with the whole group, so no link is lost.

    Null and empty texts have no shingles and link with nothing.  A text shorter than a shingle is
    one shingle.  Rows without an id take no part and are kept.  Rows that repeat an id count as
    one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(
        docs.mapInArrow(
            lambda batches: _signatures(batches, shingle, similarity),
            f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, digest binary, bands array<bigint>",
        ),
        "signatures",
    )
    classes = stored(
        signed.where("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("rep")), "classes"
    )
    groups = _groups(signed, classes)
    sizes = signed.select(F.col("id").alias("rep"), "n_shingles").dropDuplicates(["rep"])
    sets = _sets(docs, stored(groups.join(sizes, "rep"), "groups"), shingle)
    links = _links(spark, sets, similarity)
    joined = components(links).select(F.col("node").alias("rep"), "component")
    classes = classes.join(joined, "rep", "left").select("digest", F.coalesce("component", "rep").alias("component"))
    found = signed.join(classes, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def _bands(similarity: float) -> int:
    """The most rows per band at which a pair at the threshold still shares one."""
    for rows in range(12, 1, -1):
        if (1 - similarity**rows) ** (HASHES // rows) <= MISSED:
            return rows
    return 1


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, similarity: float) -> Iterator[pa.RecordBatch]:
    hashes, rows = WordHashes(), _bands(similarity)
    count = HASHES // rows
    for batch in batches:
        sizes, digests, bands = [], [], []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            found = np.unique(shingle_hashes(hashes.of(words_of(text.as_py())), shingle))
            sizes.append(len(found))
            digests.append(xxhash.xxh128_digest(found.tobytes() if len(found) else f"no words {key}"))
            if len(found):
                parts = mixed(_minima(found)[: count * rows].astype(np.uint64).reshape(count, rows))
                keys = np.arange(count, dtype=np.uint64)
                for i in range(rows):
                    keys = mixed(keys * np.uint64(31) + parts[:, i])
                bands.append(keys.view(np.int64))
            else:
                bands.append(np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "bands"],
        )


_FACTORS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]


def _minima(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashes, in slices so that a long text needs little memory."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(least, (_FACTORS * short[i : i + 4096]).min(axis=1), out=least)
    return least


def _groups(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes that hang together over shared buckets: columns rep, group."""
    members = signed.join(classes.withColumnRenamed("rep", "id"), ["id", "digest"]).dropDuplicates(["id", "digest"])
    buckets = stored(members.select("id", F.explode("bands").alias("bucket")), "buckets")
    first = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = buckets.join(first, "bucket").select(F.col("id").alias("a"), "b").where("a != b").distinct()
    return components(ties).select(F.col("node").alias("rep"), F.col("component").alias("group"))


def _sets(docs: DataFrame, groups: DataFrame, shingle: int) -> DataFrame:
    """Full shingle set of each grouped class, its number within the group's blocks, and whether the group has more."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [
                np.unique(shingle_hashes(hashes.of(words_of(x.as_py())), shingle)).tobytes() for x in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("rep", "group", "blocks")] + [pa.array(found, pa.binary())],
                ["rep", "group", "blocks", "items"],
            )

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = groups.groupBy("group").agg(blocks.alias("blocks"))
    kind = docs.schema["id"].dataType.simpleString()
    texts = _likely(docs.withColumnRenamed("id", "rep"), groups).join(groups.select("rep", "group").join(sizes, "group"), "rep")
    sets = texts.mapInArrow(read, f"rep {kind}, `group` {kind}, blocks int, items binary")
    return stored(sets.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int")), "sets")


def _likely(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents whose ``rep`` may occur in ``groups``, by a Bloom filter.

    The filter is a table of at most ``FILTER_BLOCKS`` rows, whatever the number of groups, so it can be broadcast.
    """
    hashed = F.xxhash64("rep")
    block = F.pmod(hashed, F.lit(FILTER_BLOCKS)).cast("int").alias("place")
    bit = lambda shift: F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
    bits = F.expr("shiftleft(1L, one) | shiftleft(1L, two)")
    held = groups.select(block, bit(40).alias("one"), bit(50).alias("two")).groupBy("place").agg(F.bit_or(bits).alias("held"))
    asked = docs.withColumn("place", block).withColumn("one", bit(40)).withColumn("two", bit(50)).withColumn("bits", bits)
    return asked.join(F.broadcast(held), "place").where(F.col("held").bitwiseAND(F.col("bits")) == F.col("bits")).select(docs.columns)


def _links(spark: SparkSession, sets: DataFrame, similarity: float) -> DataFrame:
    """Enough of the links of every group to connect whatever its links connect."""
    first = _compared(sets.where("block = 0"), sets, similarity)
    links = stored(first, "first-links")
    large = sets.where("blocks > 1")
    placed = large.join(components(links), F.col("rep") == F.col("node"), "left").select(
        *large.columns, F.coalesce("component", "rep").alias("component")
    )
    largest = (
        placed.groupBy("group", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("group")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    outside = placed.join(largest, "group").where("component != largest").select(*large.columns)
    return links.unionByName(stored(_compared(outside, large, similarity), "other-links"))


def _compared(left: DataFrame, right: DataFrame, similarity: float) -> DataFrame:
    """Links found by comparing, group by group, each block of ``left`` with each block of ``right``."""
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = left.withColumn("asks", F.lit(True)).withColumnRenamed("block", "one").withColumn("two", every)
    right = right.withColumn("asks", F.lit(False)).withColumnRenamed("block", "two")
    # Right rows go only to blocks of the left side that exist.
    right = right.join(left.select("group", "one", "two").distinct(), ["group", "two"])
    columns = ["group", "one", "two", "asks", "rep", "items"]
    kind = left.schema["rep"].dataType.simpleString()
    return (
        left.select(columns)
        .unionByName(right.select(columns))
        .groupBy("group", "one", "two")
        .applyInPandas(lambda rows: _confirmed(rows, similarity), f"a {kind}, b {kind}")
    )


def _odd_sketch(items: np.ndarray) -> np.ndarray:
    """Parity of the number of MinHash values that fall on each bit."""
    places = mixed(_minima(items).astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32)))
    return np.packbits(np.bincount(places % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1).view(np.uint64)


def _sketch_bits(similarity: float) -> float:
    """Most bits in which the sketches of two texts at the threshold differ, with five deviations to spare."""
    apart = HASHES * (1 - similarity) + 5 * np.sqrt(HASHES * similarity * (1 - similarity))
    bits = SKETCH_BITS / 2 * (1 - np.exp(-4 * apart / SKETCH_BITS))
    return bits + 5 * np.sqrt(bits / 4)


def _confirmed(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between asking rows and all rows; texts that are already connected are not compared again."""
    rows = rows.sort_values("asks", ascending=False, kind="stable").drop_duplicates("rep").reset_index(drop=True)
    sets = [np.frombuffer(x, np.uint64) for x in rows["items"]]
    n = len(rows)
    sizes = np.array([len(x) for x in sets])
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sketches, most = np.stack([_odd_sketch(x) for x in sets]), _sketch_bits(similarity)
    percent = round(similarity * 100)
    label, present = np.arange(n), np.zeros(items.max() + 1, np.int32)
    found: list[tuple[int, int]] = []
    for i in np.flatnonzero(rows["asks"]):
        others = np.flatnonzero(label != label[i])
        others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1) <= most]
        if len(others):
            own = items[starts[i] : starts[i + 1]]
            present[own] = 1
            both = np.add.reduceat(present[items], starts[:-1])[others]
            present[own] = 0
            others = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
            joined, at = np.unique(label[others], return_index=True)
            found += [(i, j) for j in others[at]]
            label[np.isin(label, joined)] = label[i]
    reps = rows["rep"].to_numpy()
    return pd.DataFrame({"a": [reps[i] for i, _ in found], "b": [reps[j] for _, j in found]}, columns=["a", "b"])
