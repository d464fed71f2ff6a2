"""Byte-pair encoding of documents by way of a table of their distinct words, and decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from gridlens.llm.shared import stored

#: A space that is alone between two other characters.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Stands between words that are encoded together.
_MARK = "\x01"
#: Words in the table that every task gets, and bytes of the longest one.
FREQUENT_WORDS, LONGEST_WORD = 1_000_000, 64


@lru_cache(2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a JSON file, kept for the worker's next task; it cuts and pads nothing."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """Token ids of words: those of a table of frequent words, and of others as texts bring them.

    Each word has ``before`` in front: a space, or nothing for tokenizers that drop white space.
    """

    def __init__(self, tokenizer: Tokenizer, before: str = "", frequent: pa.Table | None = None):
        self.tokenizer, self.before = tokenizer, before
        pieces = {i: piece for piece, i in tokenizer.get_vocab().items()}
        #: Which ids hold a space in front, written as Ġ in byte-level vocabularies.
        self.spaced = np.array([pieces.get(i, "").startswith("Ġ") for i in range(max(pieces, default=-1) + 1)])
        self.mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
        frequent = frequent if frequent is not None else pa.table({"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())})
        self.words, self.ids = frequent["word"].combine_chunks(), _id_lists(frequent["ids"].combine_chunks())

    def encode_column(self, words: pa.Array) -> pa.Array:
        """:meth:`encode_words` for a column.  Few words are encoded at once, as the tokenizer notes much about each."""
        parts = (words.slice(i, 10_000).to_pylist() for i in range(0, len(words), 10_000))
        return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(self.encode_words(part), pa.binary()) for part in parts)])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as bytes of unsigned 32-bit integers."""
        found: dict[str, bytes] = {}
        if self.before or len(self.mark) == 1:
            apart = " " if self.before else _MARK
            plain = [w for w in words if w and apart not in w]
            found.update(zip(plain, self._together(plain), strict=True))
        others = [w for w in words if w not in found]
        coded = self.tokenizer.encode_batch_fast([self.before + w for w in others], add_special_tokens=False)
        found.update((w, np.array(x.ids, np.uint32).tobytes()) for w, x in zip(others, coded, strict=True))
        return [found[w] for w in words]

    def _together(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from texts of many words: a piece with a space starts a word, or a mark ends it."""
        groups = [words[i : i + 100] for i in range(0, len(words), 100)]
        texts = [" ".join(["", *g]) if self.before else f" {_MARK} ".join([*g, ""]) for g in groups]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)
        if self.before:
            starts = np.flatnonzero(self.spaced[ids]) * 4
            ends = np.append(starts[1:], len(ids) * 4)[: len(starts)]
        else:
            ends = np.flatnonzero(ids == self.mark[0]) * 4
            starts = np.append(0, ends + 4)[: len(ends)]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, laid end to end, and where each text's ids end."""
        if not texts:
            return np.array([], np.uint32), np.array([], np.int64)
        lists = split_words(texts, self.before)
        coded, bounds = lists.values.dictionary_encode(), lists.offsets.to_numpy()
        at = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(at.is_null())
        known = [self.ids, _id_lists(self.encode_column(new))]
        place = at.fill_null(-1).to_numpy().astype(np.int32)
        place[place < 0] = len(self.words) + np.arange(len(new))
        place = place[coded.indices.to_numpy()]
        if self.before:  # nothing stands in front of a text's first word
            first = self.tokenizer.encode_batch_fast(lists.values.take(lists.offsets[:-1]).to_pylist(), add_special_tokens=False)
            place[bounds[:-1]] = len(self.words) + len(new) + np.arange(len(texts))
            known.append(_id_lists(pa.array([np.array(x.ids, np.uint32).tobytes() for x in first], pa.binary())))
        ids = pa.concat_arrays(known).take(pa.array(place))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[bounds[1:]].astype(np.int64)


def _id_lists(ids: pa.Array) -> pa.Array:
    """Lists of ids from their bytes."""
    _, offsets, data = ids.buffers()
    offsets = np.frombuffer(offsets or b"\0" * 4, np.int32)[ids.offset : ids.offset + len(ids) + 1]
    values = np.frombuffer(data or b"", np.uint32, offsets[-1] // 4)
    return pa.ListArray.from_arrays(pa.array(offsets // 4), pa.array(values))


def split_words(texts: list[str], before: str = "") -> pa.ListArray:
    """Words of each text: split at ASCII white space or, if ``before`` is a space, at spaces that stand alone."""
    if not before:
        return pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
    sizes = pc.binary_length(pc.utf8_trim_whitespace(lists.values)).to_numpy()
    beside = np.flatnonzero((sizes == 0) | (sizes < pc.binary_length(lists.values).to_numpy()))
    odd = np.unique(np.searchsorted(lists.offsets.to_numpy(), beside, "right") - 1)  # texts with a space beside another
    if not len(odd):
        return lists
    order = np.arange(len(texts))
    order[odd] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([lists, pa.array([_LONE_SPACE.split(texts[i]) for i in odd], lists.type)]).take(pa.array(order))


def text_groups(column: pa.Array, most: int = 1 << 23) -> Iterator[list[str]]:
    """The texts of a column (null: empty), in groups that end with the text that reaches ``most`` characters."""
    group, size = [], 0
    for value in column:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    yield group


def frequent_words(texts: DataFrame, tokenizer: str, before: str = "", most: int = FREQUENT_WORDS) -> pa.Table:
    """The most frequent words of a column of texts, at most ``most``, with their token ids.

    Words are counted over all texts and each is encoded once, by whichever task holds it.  Those that occur once
    in some megabytes of text, or are longer than ``LONGEST_WORD`` bytes, don't count there, so the table
    has a fixed largest size and can be sent to every task.
    """
    column = texts.columns[0]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in filter(None, text_groups(batch.column(column))):
                coded = split_words(group, before).values.dictionary_encode()
                n = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                kept = pa.array((n > 1) & (pc.binary_length(coded.dictionary).to_numpy() <= LONGEST_WORD))
                yield pa.RecordBatch.from_arrays([coded.dictionary.filter(kept), pa.array(n).filter(kept)], ["word", "n"])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(load_tokenizer(tokenizer), before)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), table.encode_column(batch.column("word"))], ["word", "ids"])

    words = stored(texts.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    sizes = Window.orderBy(F.desc("n"))  # one row per frequency
    enough = words.groupBy("n").count().withColumn("words", F.sum("count").over(sizes)).where(F.col("words") <= most)
    least = enough.agg(F.min("n")).first()[0]
    found = words.where(F.col("n") >= F.lit(least)).select("word").mapInArrow(coded, "word string, ids binary").toArrow()
    return found.combine_chunks()  # so that tasks need not copy it


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace whole texts by their token ids (``ids_col``, array of int), for tokenizers that drop white space.

    Texts are split at ASCII white space.  The corpus's frequent words are encoded once, see
    :func:`frequent_words`, and their ids join the words of each text by position; other words are encoded
    with the texts that hold them.  ``docs`` is read twice.  ``tokenizer`` is the path of a JSON definition.  No
    special tokens are added.  Null and empty texts give no ids, repeated rows equal ones.  Other columns
    are kept; a column ``ids_col`` of the input is overwritten.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs.select(text_col), tokenizer))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(load_tokenizer(tokenizer), frequent=shared.value)
        for batch in batches:
            others, done = [c for c in batch.schema.names if c != text_col], 0
            for texts in text_groups(batch.column(text_col), 1 << 22):
                found, ends = table.encode(texts)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(found.view(np.int32)))
                rows = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*map(rows.column, others), ids], [*others, ids_col])

    rows = docs.drop(ids_col) if ids_col != text_col else docs
    schema = StructType([*rows.drop(text_col).schema, StructField(ids_col, ArrayType(IntegerType()))])
    return rows.mapInArrow(read, schema)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's ids, special tokens included: every id's piece, joined by spaces.

    This is what tokenizers without a decoder return.  Null ids give an empty text; a column
    ``text_col`` of the input is overwritten.
    """
    kept = encoded.drop(text_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(tokenizer)
        pieces = pa.array([model.id_to_token(i) for i in range(model.get_vocab_size())])
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = rows.column(ids_col)
                ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(), dtype=np.int32)
                words = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pieces.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pc.binary_join(words, " ")], [*rows.schema.names, text_col])

    return kept.mapInArrow(read, StructType([*kept.schema, StructField(text_col, StringType())]))
