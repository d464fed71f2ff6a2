"""Files of token ids: frequent ids take one byte, rarer ones two to four.

A file holds a table of ids in descending order of frequency and then blocks of whole documents.
A block has four counts (documents, ids, control bytes, data bytes), the keys of its documents, their
numbers of ids, the control bytes and the data bytes.  Each id is written as its place in the
table, in as few little-endian bytes as that needs; a control byte holds the sizes of four ids.
All other numbers are little-endian integers of 64 bits.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.bpe import WordTable, frequent_words, load_tokenizer, text_groups
from gridlens.llm.shared import filesystem, new_folder, one_per_task, stored

#: Ids after which a block ends, with the document that reaches it.
BLOCK_IDS = 1 << 20
_NO_KEY = np.iinfo(np.int64).min
#: For each control byte, which of the four bytes of each of its four ids are present.
_PRESENT = np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]


def pack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of an array of unsigned 32-bit integers."""
    places = places.astype("<u4")
    sizes = np.zeros(-(-len(places) // 4) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        sizes[: len(places)] += places > limit
    control = (sizes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, places.view(np.uint8).reshape(-1, 4)[_PRESENT[control].reshape(-1, 4)[: len(places)]]


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`pack` has written."""
    found = np.zeros((n, 4), np.uint8)
    found[_PRESENT[control].reshape(-1, 4)[:n]] = data
    return found.view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and write them in ascending order of their ids, in a new shared folder.

    Returns the list of files: ``part`` (their order), ``file`` and ``n_ids``.  ``end_id`` ends each
    document.  Texts are read once for their frequent words and encoded once; their ids are kept in the shared folder, in two bytes each if
    the vocabulary allows, while their frequencies are counted.  Null and empty texts hold the end alone.  Ids of documents are
    integers and may repeat; null comes first.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    highest = max(end_id, *load_tokenizer(tokenizer).get_vocab().values())
    width = "<u2" if highest < 1 << 16 else "<u4"
    words = docs.sparkSession.sparkContext.broadcast(frequent_words(docs.select("text"), tokenizer, " "))
    coded = docs.mapInArrow(lambda b: _encoded(b, tokenizer, words.value, end_id, width), "id bigint, ids binary")
    coded = stored(coded, "token-ids", compression="zstd")
    used = coded.select("ids").mapInArrow(lambda b: _usage(b, highest, width), "token int, n bigint")
    used = used.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").toPandas()  # one row per token
    order = docs.sparkSession.sparkContext.broadcast(used["token"].to_numpy(np.int64))
    folder = new_folder(docs.sparkSession, "token-files")
    files = (
        coded.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(lambda b: _written(b, folder, order.value, width), "part int, file string, n_ids bigint")
    )
    return stored(files, "token-file-list")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents of the listed files: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    schema = f"{id_col} bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return one_per_task(files).mapInArrow(lambda b: _read(b, id_col), schema)


def read_documents(file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and token ids of each document in a file, block by block."""
    system, path = filesystem(file)
    with system.open_input_stream(path) as source:
        take = lambda n, kind="<i8": np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind)
        order = take(int(take(1)[0]))
        while len(counts := take(4)):
            n_docs, n_ids, n_control, n_data = counts.tolist()
            keys, sizes = take(n_docs), take(n_docs)
            ids = order[unpack(take(n_control, "u1"), take(n_data, "u1"), n_ids)]
            for key, part in zip(keys.tolist(), np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
                yield None if key == _NO_KEY else key, part


def _encoded(
    batches: Iterator[pa.RecordBatch], tokenizer: str, words: pa.Table, end_id: int, width: str
) -> Iterator[pa.RecordBatch]:
    table, end = WordTable(load_tokenizer(tokenizer), " ", words), np.array([end_id], width).tobytes()
    for batch in batches:
        found: list[bytes] = []
        for texts in text_groups(batch.column("text")):
            ids, ends = table.encode(texts)
            ids = ids.astype(width)
            found += [ids[a:b].tobytes() + end for a, b in zip([0, *ends[:-1]], ends, strict=True)] if texts else []
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "ids"])


def _usage(batches: Iterator[pa.RecordBatch], highest: int, width: str) -> Iterator[pa.RecordBatch]:
    n = np.zeros(highest + 1, np.int64)
    for batch in batches:
        if len(batch):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), width)
            n += np.bincount(ids, minlength=len(n))
    tokens = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(tokens.astype(np.int32)), pa.array(n[tokens])], ["token", "n"])


def _written(batches: Iterator[pa.RecordBatch], folder: str, order: np.ndarray, width: str) -> Iterator[pa.RecordBatch]:
    """Write one task's documents; a repeated task writes a file of its own and only one is listed."""
    part = TaskContext.get().partitionId()
    place = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    place[order] = np.arange(len(order))
    first = next(batches, None)
    if first is None:
        return
    file, total = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.ids", 0
    system, path = filesystem(file)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(np.array([len(order), *order], "<i8").tobytes())
        keys: list[int] = []
        parts: list[np.ndarray] = []

        def end_block() -> None:
            control, data = pack(place[np.concatenate(parts)])
            sizes = [len(x) for x in parts]
            out.write(np.array([len(keys), sum(sizes), len(control), len(data), *keys, *sizes], "<i8").tobytes())
            out.write(control.tobytes())
            out.write(data.tobytes())
            keys.clear()
            parts.clear()

        waiting = 0
        for batch in chain([first], batches):
            for key, ids in zip(batch.column("id"), batch.column("ids"), strict=True):
                keys.append(_NO_KEY if key.as_py() is None else key.as_py())
                parts.append(np.frombuffer(ids.as_py(), width))
                waiting += len(parts[-1])
                total += len(parts[-1])
                if waiting >= BLOCK_IDS:
                    end_block()
                    waiting = 0
        if keys:
            end_block()
    yield pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([file]), pa.array([total], pa.int64())], ["part", "file", "n_ids"]
    )


def _read(batches: Iterator[pa.RecordBatch], id_col: str) -> Iterator[pa.RecordBatch]:
    names = [id_col, "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for file, start in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist(), strict=True):
            rows = []
            for key, ids in read_documents(file):
                rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
                if len(rows) == 10_000:
                    yield _table(rows, names)
                    rows = []
            yield _table(rows, names)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
