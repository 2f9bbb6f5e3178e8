"""Personal data: exact patterns for four kinds, and a semi-Markov model for the spans that patterns miss.

`base_spans` finds e-mail addresses, IP addresses, card numbers and phone
numbers by fixed rules. Rules fail where two entities touch, such as a phone
number followed by a card number, or where one is written in another way. A
semi-Markov conditional random field reads the words around digits and at
signs, scores whole candidate spans of up to `MAX_WORDS` words with features of
the span as a unit, and finds the best division into spans and kinds by dynamic
programming. It learns from spans that the rules find and from other ways to
write them. What it adds never replaces a span of the rules.
"""

from __future__ import annotations

import functools
import hashlib
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import drawn, map_rows

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 5
MAX_ZONES = 3_000  # stretches of text that the model learns from, about

# A run of digits is tried from its start only: a match from within would have matched there.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _local_start(text: str, at: int, floor: int) -> int:
    """Where the local part that ends at `at` begins, not before `floor`."""
    while at > floor and text[at - 1] in LOCAL:
        at -= 1
    return at


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every span that the fixed rules find, by kind and then by place."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = _local_start(text, at, done)
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# --- the semi-Markov model -------------------------------------------------

WORD = re.compile(r"[^\s,;<>\"'=|]+")
SEED = re.compile(r"[0-9@]")


def zones(text: str) -> list[list[tuple[int, int]]]:
    """Stretches of neighbouring words that hold a digit or an at sign, as (start, end) of each word.

    Full stops and the like at a word's end don't count as part of it. Words further
    than a space apart are in different stretches.
    """
    out: list[list[tuple[int, int]]] = []
    seed = SEED.search(text)
    while seed:
        left = seed.start()
        while left and WORD.match(text[left - 1]):
            left -= 1
        word = WORD.match(text, left)
        end = left + len(word[0].rstrip(".:!?"))
        if out and left - out[-1][-1][1] <= 1:
            out[-1].append((left, end))
        else:
            out.append([(left, end)])
        seed = SEED.search(text, word.end())
    return [[w for w in zone if w[1] > w[0]] for zone in out]


def span_features(span: str, words: int) -> list[float]:
    """What a candidate span looks like as a whole."""
    digits = NOT_DIGIT.sub("", span)
    n = len(digits)
    letters = sum(c.isalpha() for c in span)
    parts = span.split(".")
    left, at, right = span.partition("@")
    odd = sum(not (c.isalnum() or c in " ().+-@_%") for c in span)
    return [
        1.0,
        float(words - 1),
        float(letters == 0 and n in (10, 11, 12)),
        float(letters == 0 and 13 <= n <= 19 and luhn(digits)),
        float(letters == 0 and len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)),
        float(bool(at and left and "." in right.strip(".") and "@" not in right)),
        float(n < 9),
        float(n > 19),
        float(letters > 0),
        float(letters > 0 and not at),
        float(odd > 0),
        float("+" in span[1:] or span.count("(") != span.count(")")),
        float(span[:1] == "+"),
        float("(" in span),
        float(" " in span and at != ""),
        float(letters == 0 and n >= 9 and "." in span),
    ]


N_FEATURES = len(span_features("", 1))


@dataclass(frozen=True)
class SpanModel:
    """A weight per kind (the first row: no entity, one word) and feature."""

    weights: np.ndarray

    def decode(self, text: str, zone: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The best division of a zone into entities and other words."""
        best, back = [0.0], []
        for end in range(1, len(zone) + 1):
            options = []
            for words in range(1, min(MAX_WORDS, end) + 1):
                start = end - words
                scores = self.weights @ span_features(text[zone[start][0] : zone[end - 1][1]], words)
                for kind in range(0 if words == 1 else 1, len(scores)):
                    options.append((best[start] + float(scores[kind]), -words, kind))
            score, words, kind = max(options)
            best.append(score)
            back.append((-words, kind))
        found, end = [], len(zone)
        while end:
            words, kind = back[end - 1]
            if kind:
                found.append((KINDS[kind - 1], zone[end - words][0], zone[end - 1][1]))
            end -= words
        return found[::-1]


def respelled(kind: str, span: str) -> list[str]:
    """Other ways to write an entity that the fixed rules would miss."""
    digits = NOT_DIGIT.sub("", span)
    if kind == "phone" and len(digits) > 10:
        area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}"]
    if kind == "card":
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    return []


def examples(text: str) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Training zones of a text: their words, and the entities as (first word, words, kind)."""
    spans, out = {(s, e): kind for kind, s, e in base_spans(text)}, []
    for zone in zones(text):
        inside = [(s, e, k) for (s, e), k in spans.items() if s < zone[-1][1] and e > zone[0][0]]
        starts, ends = {w[0]: i for i, w in enumerate(zone)}, {w[1]: i for i, w in enumerate(zone)}
        marks = [(starts[s], ends[e] - starts[s] + 1, KINDS.index(k) + 1) for s, e, k in inside if s in starts and e in ends]
        words = [text[s:e] for s, e in zone]
        digits = len(NOT_DIGIT.sub("", " ".join(words)))
        if len(zone) > 12 or len(marks) < len(inside) or any(m[1] > MAX_WORDS for m in marks) or (not marks and digits > 8 and not any(c.isalpha() for c in "".join(words))):
            continue  # too long, cut through words, or perhaps entities that the rules missed
        out.append((words, marks))
        if len(marks) == 1 and marks[0][1] == len(words):
            for other in respelled(KINDS[marks[0][2] - 1], " ".join(words)):
                out.append((parts := other.split(), [(0, len(parts), marks[0][2])]))
    return out


def _examples(batches):
    for batch in batches:
        found = [x for text in batch["text"] for x in examples(text)]
        yield {"words": [w for w, _ in found], "marks": [[list(m) for m in marks] for _, marks in found]}


def fit(found: list[tuple[list[str], list]], steps: int = 150) -> SpanModel:
    """Maximise the likelihood of the marked divisions, over all divisions of each zone."""
    longest, kinds = max(len(words) for words, _ in found), len(KINDS) + 1
    n = len(found)
    x = np.zeros((n, longest + 1, MAX_WORDS + 1, N_FEATURES))  # by the end and the length of a span
    exists = np.zeros((n, longest + 1, MAX_WORDS + 1), dtype=bool)
    seen = np.zeros((kinds, N_FEATURES))
    size = np.array([len(words) for words, _ in found])
    for i, (words, marks) in enumerate(found):
        for end in range(1, len(words) + 1):
            for length in range(1, min(MAX_WORDS, end) + 1):
                x[i, end, length] = span_features(" ".join(words[end - length : end]), length)
                exists[i, end, length] = True
        covered = set()
        for first, length, kind in marks:
            seen[kind] += x[i, first + length, length]
            covered.update(range(first, first + length))
        for other in set(range(len(words))) - covered:
            seen[0] += x[i, other + 1, 1]
    allowed = np.repeat(exists[..., None], kinds, axis=3)
    allowed[:, :, 2:, 0] = False  # what is no entity goes word by word
    w, mean, square = np.zeros((kinds, N_FEATURES)), 0.0, 0.0
    for step in range(1, steps + 1):
        scores = np.where(allowed, x @ w.T, -np.inf)
        total = np.logaddexp.reduce(scores, axis=3)
        ahead, behind = np.full((n, longest + 1), -np.inf), np.full((n, longest + 1), -np.inf)
        ahead[:, 0], behind[np.arange(n), size] = 0, 0
        for end in range(1, longest + 1):
            for length in range(1, min(MAX_WORDS, end) + 1):
                ahead[:, end] = np.logaddexp(ahead[:, end], ahead[:, end - length] + total[:, end, length])
        for start in range(longest - 1, -1, -1):
            for length in range(1, min(MAX_WORDS, longest - start) + 1):
                more = behind[:, start + length] + total[:, start + length, length]
                behind[:, start] = np.logaddexp(behind[:, start], more)
        chance = np.zeros_like(scores)
        for end in range(1, longest + 1):
            for length in range(1, min(MAX_WORDS, end) + 1):
                around = ahead[:, end - length] + behind[:, end] - behind[:, 0]
                chance[:, end, length] = np.exp(scores[:, end, length] + around[:, None])
        grad = (np.einsum("ntlk,ntlf->kf", chance, x) - seen) / n + 1e-3 * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        w = w - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SpanModel(w)


def train(documents: DataFrame, text_col: str = "text", max_zones: int = MAX_ZONES) -> SpanModel | None:
    """Fit the model on a sample of about `max_zones` stretches of text; None when no text has an entity."""
    texts = documents.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))
    taken = texts.where(drawn(F.xxhash64("text"), max_zones / max(1, texts.count())))
    found = map_rows(taken, "words array<string>, marks array<array<int>>", _examples)
    found = found.orderBy(F.xxhash64("words", "marks"), "words").limit(2 * max_zones)  # the same ones however the rows are stored
    found = sorted((row["words"], row["marks"]) for row in found.collect())
    return fit(found) if any(marks for _, marks in found) else None


def all_spans(text: str, model: SpanModel | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans of the rules, and these with the spans that the model adds, in the same order."""
    base = base_spans(text)
    taken = sorted((s, e) for _, s, e in base)
    added = []
    for zone in zones(text) if model else ():
        inside = [(s, e) for s, e in taken if s < zone[-1][1] and e > zone[0][0]]
        if len(inside) == 1 and inside[0][0] <= zone[0][0] and inside[0][1] >= zone[-1][1]:
            continue  # a rule explains the whole zone
        added += [x for x in model.decode(text, zone) if not any(s < x[2] and e > x[1] for s, e in inside)]
    return base, sorted(base + added, key=lambda x: (KINDS.index(x[0]), x[1])) if added else base


def _find(model, batches):
    listed = lambda spans: ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
    for batch in batches:
        found = [all_spans(text or "", model.value) for text in batch["text"]]
        out = {"id": batch["id"]}
        for kind in KINDS:
            out[f"n_{kind}"] = [sum(k == kind for k, _, _ in base) for base, _ in found]
        out["base_sha256"] = [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found]
        yield out | {"spans": [listed(spans) for _, spans in found]}


def find_spans(documents: DataFrame, model: SpanModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: spans of the rules by kind, their digest, and all spans as kind:start:end.

    Places are code points, the end exclusive. Null and empty texts have no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    id_type = documents.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_rows(rows, f"id {id_type}, {counts}, base_sha256 string, spans string", functools.partial(_find, shared))
    return found.withColumnRenamed("id", id_col)


def mask(text: str | None, model: SpanModel | None) -> str | None:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end in sorted(all_spans(text, model)[1], key=lambda x: (x[1], -x[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _mask(model, text_col, batches):
    for batch in batches:
        yield batch | {text_col: [mask(text, model.value) for text in batch[text_col]]}


def mask_documents(documents: DataFrame, model: SpanModel | None, text_col: str = "text") -> DataFrame:
    """All rows and columns, with the personal data in the text replaced by [EMAIL], [IP], [CARD] or [PHONE]."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_rows(documents, documents.schema, functools.partial(_mask, shared, text_col))
