"""SentencePiece-style encoding: the most likely division of a text into vocabulary pieces, and back.

The pieces lie in a double-array trie. Every batch of texts is reduced to its
distinct words, the trie is walked from all of their characters at once, and
the Viterbi recurrence picks each word's best division. Characters that no
piece covers become byte pieces. A space is written as a marker in front of the
next word, so decoding gives back every character. Several spaces in a row stay
with the next word, since there are pieces for runs of them.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import map_rows

MARK = "▁"  # stands for a space
LONG_WORD = 48  # characters; the recurrence of longer words runs word by word
REMEMBERED_WORDS = 300_000
WORD_BREAK = re.compile(r" (?<=[^ ] )")  # the first space of a run; none at the start, behind the text's own marker


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with log scores, and the double-array trie over their characters.

    A node's child for character code c is base[node] + c, if check there is the
    node. `piece` holds the piece that ends at a node, or -1.
    """

    scores: np.ndarray
    pieces: list[bytes]  # what each piece decodes to
    byte_ids: np.ndarray
    codes: dict[str, int]
    table: np.ndarray  # the code of each Unicode character: the marker's for a space, none for the marker itself
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    longest: int
    unknown: float  # score of a character that no piece covers


def build_trie(words: dict[str, int]) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """The character codes and the arrays base, check and piece for {piece: id}."""
    codes = {c: i + 1 for i, c in enumerate(sorted({c for w in words for c in w}))}
    children: list[dict[int, int]] = [{}]
    ends = {}
    for word, number in words.items():
        node = 0
        for c in word:
            code = codes[c]
            if code not in children[node]:
                children[node][code] = len(children)
                children.append({})
            node = children[node][code]
        ends[node] = number
    size = 8 * len(children) + 2 * len(codes) + 2
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used, place, free, tried = bytearray(size), {0: 0}, 1, 1
    used[0] = 1
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):  # the widest first, while there is room
        if not children[node]:
            continue
        wanted = sorted(children[node])
        while used[free]:
            free += 1
        # An only child takes the first free cell; siblings go on where the last ones found room.
        start = at = max((free if len(wanted) == 1 else max(free, tried)) - wanted[0], 0)
        while any(used[start + c] for c in wanted):
            start += 1
        if start - at > 16:
            tried = start + wanted[0]
        for c in wanted:
            used[start + c] = 1
            place[children[node][c]] = start + c
        base[node] = start  # by node for now
    final = np.zeros(size, np.int32)
    for node, kids in enumerate(children):
        final[place[node]] = base[node]
        piece[place[node]] = ends.get(node, -1)
        for child in kids.values():
            check[place[child]] = place[node]
    return codes, final, check, piece


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model with byte pieces.

    Scores are used as they are, except those of a merge-based model, which are
    ranks: these become log probabilities by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)}
    scores = np.array([model.get_score(i) for i in ids])
    plain = [i for i in ids if i not in special]
    if (scores[plain] == np.round(scores[plain])).all():
        scores[plain] = -np.log(2.7 - scores[plain])
    texts = [model.id_to_piece(i) for i in ids]
    byte_ids = np.zeros(256, np.int32)
    pieces = [b"" if i in special else texts[i].replace(MARK, " ").encode() for i in ids]
    for i in ids:
        if model.is_byte(i):
            byte_ids[int(texts[i][3:5], 16)] = i
            pieces[i] = bytes([int(texts[i][3:5], 16)])
    # Words are cut in front of runs of markers, so pieces with one behind another character never apply.
    words = {texts[i]: i for i in plain if MARK not in texts[i].lstrip(MARK)}
    codes, base, check, piece = build_trie(words)
    table = np.zeros(0x110000, np.int32)
    for character, code in codes.items():
        table[ord(character)] = code
    table[ord(" ")], table[ord(MARK)] = codes.get(MARK, 0), 0
    return Vocabulary(scores, pieces, byte_ids, codes, table, base, check, piece, max(map(len, words)), scores[plain].min() - 10)


def _walk(v: Vocabulary, codes: np.ndarray, count: int) -> list[np.ndarray]:
    """Walk the trie from every character at once; match[d][i] is the piece of d + 1 characters that starts at i."""
    alive, state, match = np.arange(count), np.zeros(count, np.int32), []
    for depth in range(v.longest):
        code = codes[alive + depth]
        following = v.base[state] + code
        ok = (code > 0) & (v.check[following] == state)
        alive, state = alive[ok], following[ok]
        if not len(alive):
            break
        match.append(np.full(count, -1, np.int32))
        match[-1][alive] = v.piece[state]
    return match


def segment(v: Vocabulary, words: list[str]) -> list[bytes]:
    """The best division of each word behind its marker, as 32-bit ids.

    Further spaces in front of a word are markers too. Marker characters in the text are plain characters.
    """
    if not words:
        return []
    text = np.frombuffer(("\0" + "\0\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.append(v.table[text], np.zeros(v.longest, np.int32))
    sizes = np.array([len(word) for word in words]) + 1  # the marker comes first and a stop last
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes[starts] = v.codes.get(MARK, 0)
    codes[starts + sizes] = 0
    match = _walk(v, codes, len(text))

    # best[i]: score of the best division up to i, with the length and number of its last piece.
    best = np.zeros(len(text) + 1)
    length, piece = np.ones(len(text) + 1, np.int32), np.full(len(text) + 1, -1, np.int32)
    order = np.argsort(-sizes, kind="stable")
    begin, falling = starts[order], -sizes[order]
    for end in range(1, min(LONG_WORD, -int(falling[0])) + 1):
        here = begin[: np.searchsorted(falling, -end, side="right")] + end
        top, taken, which = best[here - 1] + v.unknown, np.ones(len(here), np.int32), np.full(len(here), -1, np.int32)
        for depth in range(min(end, len(match))):
            number = match[depth][here - depth - 1]
            score = np.where(number >= 0, best[here - depth - 1] + v.scores[number], -np.inf)
            better = score > top
            top[better], taken[better], which[better] = score[better], depth + 1, number[better]
        best[here], length[here], piece[here] = top, taken, which
    for at in np.flatnonzero(falling < -LONG_WORD):
        columns = [m[begin[at] : begin[at] - falling[at]].tolist() for m in match]
        for here in range(LONG_WORD + 1, 1 - falling[at]):
            end = begin[at] + here
            options = [(best[end - 1] + v.unknown, -1, -1)]
            for depth, column in enumerate(columns):
                if (number := column[here - depth - 1]) >= 0:
                    options.append((best[end - depth - 1] + v.scores[number], -depth - 1, number))
            best[end], taken, piece[end] = max(options)
            length[end] = -taken

    # Follow the last pieces back to the start, for all words together.
    at, word, found = starts + sizes, np.arange(len(words)), []
    while len(at):
        found.append((word, at, piece[at]))
        at = at - length[at]
        left = at > starts[word]
        at, word = at[left], word[left]
    word, at, ids = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at)  # the words lie one behind the other
    word, at, ids = word[order], at[order], ids[order]
    ends = np.searchsorted(word, np.arange(len(words)), side="right").tolist()
    raw, out, start = ids.tobytes(), [], 0
    for end in ends:
        out.append(raw[4 * start : 4 * end])
        start = end
    for i in np.unique(word[ids < 0]).tolist():  # words with characters that no piece covers
        part, spelled = slice(ends[i - 1] if i else 0, ends[i]), []
        for place, number in zip((at[part] - starts[i] - 1).tolist(), ids[part].tolist()):
            character = " " if place == 0 else words[i][place - 1]
            spelled += [number] if number >= 0 else [v.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")]
        out[i] = np.array(spelled, np.int32).tobytes()
    return out


class Codec:
    """Encode and decode texts, remembering the ids of words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids per text. Every text begins with a marker, as if a space stood before it; the empty text has none."""
        parts = [WORD_BREAK.split(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({w for words in parts for w in words} - self.known.keys())
        self.known.update(zip(new, segment(self.vocabulary, new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in parts]

    def decode(self, ids) -> str:
        return b"".join(map(self.vocabulary.pieces.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def _encode(vocabulary, batches):
    codec = Codec(vocabulary.value)
    for batch in batches:
        for at in range(0, len(batch["id"]), 1000):
            ids = codec.encode([text or "" for text in batch["text"][at : at + 1000]])
            yield {"id": batch["id"][at : at + 1000], "n_pieces": [len(x) for x in ids], "ids": ids}


def _decode(vocabulary, ids_col, batches):
    codec = Codec(vocabulary.value)
    for batch in batches:
        yield batch | {"text": [codec.decode(ids or ()) for ids in batch[ids_col].to_pylist()]}


def encode(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, n_pieces and ids (array<int>) for every row; null and empty texts have no pieces."""
    return _run(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), vocabulary, id_col, _encode, "n_pieces long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Every row of ids with its `text`, next to all other columns; null and empty ids give the empty text."""
    shared, rows = encoded.sparkSession.sparkContext.broadcast(vocabulary), encoded.drop("text")
    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "text string"])
    return map_rows(rows, columns, functools.partial(_decode, shared, ids_col), tuple(rows.columns))


def _run(rows: DataFrame, vocabulary: Vocabulary, id_col: str, task, columns: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    id_type = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, f"id {id_type}, {columns}", functools.partial(task, shared)).withColumnRenamed("id", id_col)
