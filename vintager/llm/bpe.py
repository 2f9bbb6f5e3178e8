"""Byte-level BPE: encode texts as token ids, and decode ids as text.

Merging word by word looks up the same pairs again and again. Here all new words
of a partition's batch are merged together. An index lists every position of each
pair of neighbouring tokens. The pair of the lowest rank is merged at all of its
positions, which takes positions from the lists of the pairs around it and adds
some to others, and so on up the ranks. A merge can only create pairs of higher
ranks, so one pass over the ranks in use gives every word the tokens that it
would get by itself.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import map_rows

# How byte-level BPE splits a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_WORDS = 300_000  # whose tokens a task keeps at a time
REMEMBERED_LENGTH = 100  # characters; longer words are merged anew in every batch
NONE = -1  # stands between words, and where a token was merged into the one before it
BETWEEN = b"\xff"  # a byte that UTF-8 doesn't use


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, merges by rank as (left, right, merged) ids, and texts that always are one token."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer's JSON file; by default the 50k byte-level BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        file = json.load(f)
    ids, letters = file["model"]["vocab"], byte_letters()
    special = {x["content"]: x["id"] for x in file["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in file["model"]["merges"]]
    made = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    if len(made) < len(merges) or any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(merges)):
        raise ValueError("every token needs one merge, ranked before the merges that use it")
    return Vocabulary(tokens, merges, special)


class Pool:
    """Many short arrays, kept as one."""

    def __init__(self, parts: list[np.ndarray]):
        self.values, self.ends = np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def __len__(self) -> int:
        return len(self.ends) - 1

    def add(self, parts: list[np.ndarray]) -> None:
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, parts)])])
        self.values = np.concatenate([self.values, *parts])

    def lists(self, numbers: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Lists that join the arrays `numbers`; the n-th list takes those from ends[n] up to ends[n + 1]."""
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        behind = np.concatenate([[0], np.cumsum(sizes)])
        values = self.values[np.repeat(starts - behind[:-1], sizes) + np.arange(behind[-1])]
        return pa.ListArray.from_arrays(pa.array(behind[ends], pa.int32()), pa.array(values))


class Codec:
    """Encodes and decodes texts, remembering the tokens of words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, self.merges, self.special = vocabulary.tokens, vocabulary.merges, vocabulary.special
        self.size = len(tokens) + 1  # a pair of ids is looked up as one number, left * size + right
        self.ranks = {left * self.size + right: rank for rank, (left, right, _) in enumerate(self.merges)}
        single = {token[0]: i for i, token in reversed([*enumerate(tokens)]) if len(token) == 1}
        self.byte_ids = np.array([single.get(b, NONE) for b in range(256)])
        self.token_bytes = Pool([np.frombuffer(token, np.uint8) for token in tokens])
        self.special_text = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        """Start over with the special texts as the only known words."""
        self.numbers = {text: n for n, text in enumerate(self.special)}
        self.words = Pool([np.array([i], np.int32) for i in self.special.values()] or [np.empty(0, np.int32)])

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The tokens of each word, all words merged together."""
        raw = np.frombuffer(BETWEEN + b"".join(word.encode("utf-8", "surrogatepass") + BETWEEN for word in words), np.uint8)
        ends = np.flatnonzero(raw == BETWEEN[0])
        ids = np.where(raw == BETWEEN[0], NONE, self.byte_ids[raw])
        # The index: positions by the rank of the pair that begins there.
        pairs, which = np.unique(np.where((ids[:-1] < 0) | (ids[1:] < 0), NONE, ids[:-1] * self.size + ids[1:]), return_inverse=True)
        sorted_places = np.split(np.argsort(which, kind="stable"), np.cumsum(np.bincount(which))[:-1])
        places = {rank: found.tolist() for pair, found in zip(pairs.tolist(), sorted_places) if (rank := self.ranks.get(pair)) is not None}
        active = list(places)
        heapq.heapify(active)

        at, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks, size = self.ranks, self.size
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            found = places.pop(rank)
            for place in sorted(found) if left == right else found:  # such occurrences can overlap: from the left
                next_one = after[place]
                if at[place] != left or at[next_one] != right:
                    continue  # a merge since then took one of the two
                at[place], at[next_one] = merged, NONE
                behind, ahead = before[place], after[next_one]
                after[place], before[ahead] = ahead, place
                # Boundaries are negative, so pairs with them have no rank.
                if (new := ranks.get(at[behind] * size + merged)) is not None:
                    if new in places:
                        places[new].append(behind)
                    else:
                        places[new] = [behind]
                        heapq.heappush(active, new)
                if (new := ranks.get(merged * size + at[ahead])) is not None:
                    if new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heapq.heappush(active, new)
        merged_ids = np.array(at, np.int32)
        left_over = merged_ids != NONE
        behind = np.concatenate([[0], np.cumsum(left_over)])[ends]
        return np.split(merged_ids[left_over], behind[1:-1])

    def _parts(self, text: str) -> Iterable[str]:
        """The words of a text, with special texts between them."""
        done = 0
        for special in self.special_text.finditer(text):
            yield from WORD.findall(text[done : special.start()])
            yield special[0]
            done = special.end()
        yield from WORD.findall(text[done:] if done else text)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text; null counts as empty."""
        split = [list(self._parts(text)) if text else [] for text in texts]
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        new = list(set().union(*split).difference(self.numbers))
        if new:
            self.numbers.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.words.add(self.merge(new))
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        return self.words.lists(words, np.cumsum([0, *map(len, split)]))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        found = self.token_bytes.lists(ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]))
        raw, ends = memoryview(found.values.to_numpy()), found.offsets.to_pylist()
        return [str(raw[start:end], "utf-8", "replace") for start, end in zip(ends, ends[1:])]


def _encode(vocabulary, batches):
    codec = Codec(vocabulary.value)
    for batch in batches:
        yield {"id": batch["id"], "input_ids": codec.encode(batch["text"])}


def encode(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and input_ids, the token ids of the whole text, for every row.

    Null and empty texts have no tokens. Rows that repeat an id are encoded one
    by one. Where a special token's text occurs it becomes that token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # one tokenizer file
    id_type = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, f"id {id_type}, input_ids array<int>", functools.partial(_encode, shared)).withColumnRenamed("id", id_col)


def _decode(vocabulary, ids_col, batches):
    codec = Codec(vocabulary.value)
    for batch in batches:
        yield batch | {ids_col: codec.decode(batch[ids_col])}


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "input_ids", text_col: str = "text") -> DataFrame:
    """All other columns, and the text of the token ids in place of the ids. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    columns = ", ".join(f"`{f.name}` {'string' if f.name == ids_col else f.dataType.simpleString()}" for f in encoded.schema)
    return map_rows(encoded, columns, functools.partial(_decode, shared, ids_col), (ids_col,)).withColumnRenamed(ids_col, text_col)
