"""Exact search for the largest inner products with metric trees (M-trees)."""

from __future__ import annotations

import heapq
import pickle
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.shared import filesystem, new_folder, one_per_task, stored

#: Vectors in a tree, entries in a page, and the queries and trees of one task at most.
TREE_VECTORS, PAGE, QUERIES, TREES = 20_000, 512, 5_000, 16


@dataclass
class Page:
    """Entries of one node: centres of the pages below or, in a leaf, vectors.

    ``parent`` has each entry's distance to the centre of this page, ``radius`` the distance from an entry to
    the farthest vector below it (0 in a leaf).
    """

    centres: np.ndarray
    parent: np.ndarray
    radius: np.ndarray
    below: list[Page] | None
    rows: np.ndarray


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each row of ``queries``, itself excepted.

    Both tables hold an id and an array of whole numbers.  Returns query_id, rank (from 1), the id found
    and score; ties go to the smaller id.  Vectors that are null, empty or hold nulls take no part;
    rows without an id neither.  Vectors and queries must have one length.  Repeated ids count once.

    One more component gives all vectors the same length, so that the largest product is the smallest
    distance.  Vectors are dealt by a hash of their id to trees of bounded size.  Each tree is built once and
    kept as a file in the shared folder, and so is each block of queries; a task takes one block through several
    trees, and what it has found in one lets it pass over more of the next.
    """
    spark = vectors.sparkSession
    valid = f"{id_col} is not null and size({vector_col}) > 0 and not exists({vector_col}, x -> x is null)"
    columns = [F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")]
    vectors = stored(vectors.where(valid).select(columns).dropDuplicates(["id"]), "vectors")
    queries = stored(queries.where(valid).select(columns).dropDuplicates(["id"]), "queries")
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    trees = -(-n // TREE_VECTORS) or 1
    runs = -(-trees // TREES)
    # Few queries still give every core some.
    blocks = max(-(-queries.count() // QUERIES), -(-2 * spark.sparkContext.defaultParallelism // runs))
    planted = _files(vectors, trees, new_folder(spark, "trees"), lambda ids, exact: (_planted(exact, longest), exact, ids))
    asked = _files(queries, blocks, new_folder(spark, "query-blocks"), lambda ids, exact: (ids, exact))
    tasks = (
        planted.groupBy(F.floor(F.col("part") / TREES).alias("run"))
        .agg(F.sort_array(F.collect_list("file")).alias("trees"))  # at most TREES
        .select("trees", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"))
        .join(asked, "part")
        .select("trees", "file")
    )
    found = one_per_task(tasks).mapInPandas(lambda b: _searched(b, k), "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _files(rows: DataFrame, parts: int, folder: str, content: Callable[[np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """Deal ``rows`` to ``parts`` files, each with ``content`` of its ids and vectors, and list these.

    A repeated task writes a file of its own, and only one is listed.
    """

    def write(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        file = f"{folder}/{uuid.uuid4().hex}.pickle"
        system, path = filesystem(file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out:
            out.write(pickle.dumps(content(part["id"].to_numpy(), np.stack(part["vector"].to_list()))))
        return pd.DataFrame({"part": part["part"].iloc[:1], "file": [file]})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return stored(dealt.repartition(parts, "part").groupBy("part").applyInPandas(write, "part int, file string"), "file-list")


def _read(file: str) -> tuple:
    system, path = filesystem(file)
    with system.open_input_stream(path) as source:
        return pickle.loads(source.read())


def _planted(exact: np.ndarray, longest: int) -> Page:
    points = exact.astype(float)
    points = np.column_stack([points, np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))])
    return build(points, np.arange(len(points)), points.mean(axis=0))


def _searched(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for trees, file in zip(batch["trees"], batch["file"], strict=True):
            keys, asking = _read(file)
            best: list[list[tuple[int, int]]] = [[] for _ in keys]
            for tree in trees:
                root, exact, ids = _read(tree)
                for key, vector, found in zip(keys.tolist(), asking, best, strict=True):
                    search(root, exact, ids, key, vector, k, found)
            rows = [(key, -other, score) for key, found in zip(keys.tolist(), best, strict=True) for score, other in found]
            yield pd.DataFrame(rows, columns=["query_id", "id", "score"])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def build(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Page:
    """A tree over ``points[rows]`` whose root page has the given centre."""
    if len(rows) <= PAGE:
        return Page(points[rows], _distances(points[rows], centre), np.zeros(len(rows)), None, rows)
    fan = min(PAGE, -(-len(rows) // (PAGE // 2)))
    centres = points[rows[np.linspace(0, len(rows) - 1, fan).astype(int)]]
    own = points[rows]
    square = (own**2).sum(axis=1)[:, None] - 2 * own @ centres.T + (centres**2).sum(axis=1)
    nearest = square.argmin(axis=1)
    groups = [rows[nearest == i] for i in range(fan)]
    if max(map(len, groups)) == len(rows):  # equal vectors: any split will do
        groups = np.array_split(rows, fan)
    kept = [(c, g) for c, g in zip(centres, groups, strict=True) if len(g)]
    centres = np.stack([c for c, _ in kept])
    radius = np.array([_distances(points[g], c).max() for c, g in kept])
    return Page(centres, _distances(centres, centre), radius, [build(points, g, c) for c, g in kept], rows[:0])


def search(
    root: Page, exact: np.ndarray, ids: np.ndarray, key: int, vector: np.ndarray, k: int, best: list[tuple[int, int]]
) -> None:
    """Bring ``best`` up to date with a tree, pages with the smallest possible distance first.

    ``best`` is a heap of the query's ``k`` best (score, -id) so far, the worst first.  An entry's distance is
    computed only if the stored distances leave it a chance: by the triangle inequality it is at least the
    difference between the query's and the entry's distance to the centre of their page, less the entry's radius.
    """
    target = np.append(vector, 0).astype(float)
    length = np.sqrt((root.centres[0] ** 2).sum())  # about that of all vectors
    slack = 1e-7 * (1 + np.sqrt(target @ target) + np.sqrt((root.centres**2).sum(axis=1).max()))

    def farthest() -> float:
        """Distance beyond which no vector is among the best."""
        return np.sqrt(max(target @ target + length**2 - 2 * best[0][0], 0)) + slack if len(best) == k else np.inf

    limit = farthest()
    # Distance to the mean is unknown for the root: no entry of it is passed over.
    pages: list[tuple[float, int, float | None, Page]] = [(0.0, 0, None, root)]
    order = 0
    while pages and pages[0][0] <= limit:
        _, _, distance, page = heapq.heappop(pages)
        chance = np.arange(len(page.centres))
        if distance is not None:
            chance = chance[np.abs(distance - page.parent) - page.radius <= limit]
        if page.below is None:
            rows = page.rows[chance]
            scores = exact[rows] @ vector
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for score, other in zip(scores.tolist(), ids[rows].tolist(), strict=True):
                if other != key and (len(best) < k or (score, -other) > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -other))
            limit = farthest()
            continue
        near = _distances(page.centres[chance], target)
        for i, away in zip(chance.tolist(), near.tolist(), strict=True):
            least = max(away - page.radius[i], 0.0)
            if least <= limit:
                order += 1
                heapq.heappush(pages, (least, order, away, page.below[i]))
