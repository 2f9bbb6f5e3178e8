"""Pack tokenised documents into training sequences with bounded-space best fit.

Documents longer than a sequence are cut: whole sequences are cut off at the
end and the first piece takes the rest. Pieces that fill a sequence are done.
The others arrive one by one at a fixed number of open sequences, and each goes
where it leaves the least room. The open sequences are found through a bitset
over their free space. When none fits and all are taken, the fullest closes.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.bpe import WORD, Codec, Vocabulary
from vintager.llm.common import map_rows, stored

END_ID = 2
LENGTH = 1024
OPEN = 512  # sequences open at a time in a task
PIECES_PER_TASK = 100_000


class Tokenizer:
    """Byte-level BPE by a compiled library, whose ids are the ranks of its tokens."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {token: i for i, token in enumerate(vocabulary.tokens) if i not in vocabulary.special.values()}
        self.fast = tiktoken.Encoding("bpe", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)
        self.vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its word pattern gives up on about a million blanks in a row
            return Codec(self.vocabulary).encode([text]).flatten().to_numpy()


def _pieces(vocabulary, length: int, with_ids: bool, batches):
    tokenizer, end = Tokenizer(vocabulary.value), np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        out = {c: [] for c in ("id", "piece", "start", "length", "ids_crc32", *["input_ids"] * with_ids)}
        for doc, text in zip(batch["id"], batch["text"]):
            ids = memoryview(tokenizer.encode(text or "").astype("<u4", copy=False).tobytes() + end)
            n = len(ids) // 4
            cuts = [0, *range(n % length or length, n + 1, length)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                out["id"].append(doc)
                out["piece"].append(piece)
                out["start"].append(a)
                out["length"].append(b - a)
                out["ids_crc32"].append(zlib.crc32(ids[4 * a : 4 * b]))
                if with_ids:
                    out["input_ids"].append(np.frombuffer(ids[4 * a : 4 * b], "<u4").astype(np.int32))
        yield out


class OpenSequences:
    """A bounded number of open sequences, and a bitset of the free spaces among them."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free = 0  # bit s is set while a sequence with s free tokens is open
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.opened = self.now_open = 0
        self.closed: list[int] = []  # sequences that take no more pieces, until the caller clears the list

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.now_open == self.most:
                self.closed.append(self._take((self.free & -self.free).bit_length() - 1))
            space, sequence = self.length, self.opened
            self.opened += 1
        if space > size:
            self.by_free[space - size].append(sequence)
            self.free |= 1 << (space - size)
            self.now_open += 1
        else:
            self.closed.append(sequence)
        return sequence, self.length - space

    def _take(self, space: int) -> int:
        sequence = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free &= ~(1 << space)
        self.now_open -= 1
        return sequence


def _pack(length: int, most: int, batches):
    """Pack the pieces of this task; a sequence is numbered within the task."""
    from pyspark import TaskContext

    sequences, task = OpenSequences(length, most), TaskContext.get().partitionId()
    for batch in batches:
        places = [sequences.place(size) for size in batch["length"]]
        sequences.closed.clear()
        yield batch | {"sequence_id": [(task << 40) | s for s, _ in places], "offset": [o for _, o in places]}


def _fill(length: int, most: int, batches):
    """Pack the pieces of this task likewise, and write each sequence with its tokens as soon as it closes."""
    from pyspark import TaskContext

    sequences, task, held = OpenSequences(length, most), TaskContext.get().partitionId(), {}

    def written(numbers):
        parts = [list(zip(*held.pop(s))) for s in numbers]
        return {
            "sequence_id": [(task << 40) | s for s in numbers],
            "doc_ids": [ids for ids, _, _ in parts],
            "offsets": [offsets for _, offsets, _ in parts],
            "input_ids": [np.concatenate(tokens) for _, _, tokens in parts],
        }

    for batch in batches:
        for doc, size, tokens in zip(batch["id"], batch["length"], batch["input_ids"]):
            sequence, offset = sequences.place(size)
            held.setdefault(sequence, []).append((doc, offset, np.array(tokens.values)))  # a copy: the batch can go
        yield written(sequences.closed)
        sequences.closed.clear()
    yield written(list(held))


def _split(documents: DataFrame, vocabulary, id_col: str, text_col: str, length: int, with_ids: bool) -> tuple[DataFrame, DataFrame, str]:
    """Pieces that fill a sequence, with its number, the other pieces as they are packed, and the columns of a piece."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # one tokenizer file
    id_type = documents.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", input_ids array<int>" * with_ids
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(map_rows(rows, columns, functools.partial(_pieces, shared, length, with_ids)), "pieces")
    whole = pieces.where(F.col("length") == length).select(
        "*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < length)
    tasks = max(1, rest.count() // PIECES_PER_TASK)
    order = [F.xxhash64("id", "piece"), "id", "piece", "ids_crc32"]  # chance order: every size keeps arriving
    return whole, rest.repartition(tasks, F.xxhash64("id", "piece")).sortWithinPartitions(*order), columns


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it starts in the document, and its place in a sequence.

    Returns `id_col`, piece, start, length, ids_crc32, sequence_id, offset, and
    with `with_ids` the token ids as input_ids. Every document ends with
    `END_ID`, so null and empty texts give a piece of one token. Rows that repeat
    an id are packed one by one. Sequence ids are unique but not without gaps.
    """
    whole, rest, columns = _split(documents, vocabulary, id_col, text_col, length, with_ids)
    packed = map_rows(rest, columns + ", sequence_id long, offset long", functools.partial(_pack, length, OPEN), ("input_ids",))
    return whole.union(packed).withColumnRenamed("id", id_col)


def packed_sequences(
    documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """The sequences that `pack` makes, with their tokens: sequence_id, doc_ids, offsets of the pieces, input_ids.

    A task writes the sequences that it packs, so tokens are shuffled once, and
    those of pieces that fill a sequence not at all.
    """
    whole, rest, columns = _split(documents, vocabulary, id_col, text_col, length, True)
    id_type = documents.schema[id_col].dataType.simpleString()
    layout = f"sequence_id long, doc_ids array<{id_type}>, offsets array<long>, input_ids array<int>"
    filled = map_rows(rest.select("id", "length", "input_ids"), layout, functools.partial(_fill, length, OPEN), ("input_ids",))
    return whole.select("sequence_id", F.array("id").alias("doc_ids"), F.array("offset").alias("offsets"), "input_ids").union(filled)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences from stored pieces with ids: sequence_id, doc_ids, offsets of the pieces, input_ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(pieces.columns[0]).alias("id"), "input_ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(  # at most `length` tokens each
        "sequence_id",
        F.col("parts.id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.flatten("parts.input_ids").alias("input_ids"),
    )
