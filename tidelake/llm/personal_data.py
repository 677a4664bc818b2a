"""Personal data: fixed patterns, and a conditional random field for what has no fixed form.

E-mail and IP addresses, card and phone numbers are found by pattern and check. A linear-chain
conditional random field (CRF) adds secrets and account numbers: it scores each word by its
shape and by the words before it, and the Viterbi algorithm picks the best labels of each sentence,
for all sentences of a block of texts at once. The field is trained from a small labelled table in a
second or two, the same way each time. Where it overlaps a pattern's span, the pattern's stays.

Null texts have no spans. Positions count characters; ends are exclusive.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.spans import replace_spans, with_text
from tidelake.llm.stages import stored
from tidelake.llm.words import ALPHANUMERIC, Words, byte_mask, split_words, text_blocks

PATTERN_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("secret", "account")
LABELS = ("", *FIELD_KINDS)

#: The labelled table: made-up sentences, personal data marked as {kind:words}.
EXAMPLES = tuple(line.strip() for line in """
    token = "{secret:9f86d081884c7d659a2feaa0c55ad015a3bf4f1b}" was in the file
    the api key is {secret:AKx93jfQ02mZpL7vTq1s} for now
    password: {secret:hunter2tiger99} please change it
    export SECRET={secret:b1946ac92492d2347c6235b4d2611184}
    Authorization: Bearer {secret:eyJhbGciOiJIUzI1NiJ9x0a8}
    and then token = "{secret:0beec7b5ea3f0fdbc95d0dd47f3c5bc275da8a33}" the text goes on
    key {secret:sk4f9a8b7c6d5e4f3a2b1c0d9e}
    de la token = "{secret:62cdb7020ff920e5aa642c3d4066950dd1f01f4d}" para todos
    und die token = "{secret:bbe960a25ea311d21d40669e93df2003ba9b90a2}" nicht
    my password is {secret:qwe78rty12uio} and yours
    account {account:4473920184} was closed
    the number {account:8392017465546372} is on the form
    it is {account:5500182736451928} the way of things
    passport {account:938201746} expired
    IBAN number {account:1029384756473829} at the bank
    of the {account:7745019283746510} in this
    Konto {account:6620194837} ist leer
    le compte {account:3091847562} est vide
    la cuenta {account:9182736450} no tiene nada
    The river runs past the old mill and the town
    It was the best of times in London and Paris
    Licensed under the Apache License Version 2 0
    Licensed under CC BY NC 4 0
    GNU General Public License version 3
    The name of the rose is a book
    the key to the house was under the mat
    a token of thanks for the people of the town
    In 2019 there were 350 people and 12000 trees
    It cost 1999 in May 1987 and 250000 later
    Room 12b is on floor 3 of block A4
    The And Of This Was That With From By
    Ist das nicht ein Haus in der Stadt und die Leute
    La maison est dans la ville et les gens aussi
    El perro y la casa de los amigos en la ciudad
    THE AND WAS THAT WITH FROM THIS
    Thention erandthe thhaingnd atndhe ofthtion thereanthat
    Enlichkeitungverber geschereinenauf Ciondoueciones
    password reset is on the next page
    his account was full and the number was high
    The version 1a2b and the part b12 and mp3 player
    on 20240131 the 1234567 people of the town came
    Was Thethe Ofand Inging Onthe Atnd And Ereth
    my password is easy and the key is on the table
    the secret is out and the token is lost
    this is of the town and that is for the people
    key to key and token by token the number is even
    my name is on the account and on the form
    it is it was and here is one of them
    | house | tree | river | the | and | of |
""".strip().splitlines())

#: An example's marked words, as the labelled table writes them.
_MARK = re.compile(r"\{(\w+):([^}]*)\}")
CAUTION = 2.0  # what a label needs to score above none

_DIGITS, _CAPITALS = byte_mask((0x30, 0x39)), byte_mask((0x41, 0x5A))
_CHAR_STARTS = ~byte_mask((0x80, 0xBF))
_STOPS = byte_mask(*((ord(c), ord(c)) for c in ".!?"))
SHAPES, WITH_DIGITS = 5 * 4, 3 * 4


def shapes_of(words: Words) -> np.ndarray:
    """A number for each word's letter case, digits and length."""
    def within(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask[words.data], dtype=np.int32)])
        return total[words.end] - total[words.start]

    size, digits, capitals = words.end - words.start, within(_DIGITS), within(_CAPITALS)
    form = np.where(_CAPITALS[words.data[words.start]], 1, 0)
    form = np.where((capitals == size) & (size > 1), 2, form)
    form = np.where(digits > 0, np.where(digits == size, 3, 4), form)
    return form * 4 + np.digitize(size, (4, 9, 16))


def sentences_of(words: Words) -> np.ndarray:
    """The words that begin a sentence: after a line end, a full stop with a blank, or a text's start."""
    begins = np.zeros(len(words.keys), bool)
    begins[words.bounds[:-1][words.counts > 0]] = True
    lines = np.concatenate([[0], np.cumsum(words.data == 0x0A, dtype=np.int32)])
    stop = _STOPS[words.data[np.minimum(words.end[:-1], len(words.data) - 1)]] & (words.start[1:] - words.end[:-1] > 1)
    begins[1:] |= stop | (lines[words.start[1:]] > lines[words.end[:-1]])
    return np.flatnonzero(begins)


class Field:
    """A linear-chain CRF: label scores of shapes, of a word and the two before it, and of neighbours."""

    def __init__(self, cues: np.ndarray):
        self.cues = cues  # sorted hashes of the words that the table knows
        sizes = [SHAPES, *[len(cues) + 1] * 3]
        self.starts = np.cumsum([0, *sizes])
        self.weights = np.zeros((self.starts[-1], len(LABELS)))
        self.steps = np.zeros((len(LABELS), len(LABELS)))

    def features(self, keys: np.ndarray, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Four feature numbers for each word; words before a sentence's first do not count."""
        at = np.minimum(np.searchsorted(self.cues, keys), len(self.cues) - 1)
        cue = np.where(self.cues[at] == keys, at + 1, 0)
        place = np.arange(len(cue)) - np.repeat(first, np.diff(np.append(first, len(cue))))
        before = [np.where(place >= back, np.roll(cue, back), 0) for back in (1, 2)]
        return np.stack([shapes, cue, *before], axis=1) + self.starts[:-1]

    def decode(self, words: Words) -> np.ndarray:
        """The best label of each word. Only words with digits have labels, so other sentences have none."""
        labels = np.zeros(len(words.keys), np.int64)
        shapes = shapes_of(words)
        numbered = shapes >= WITH_DIGITS
        if not numbered.any():
            return labels
        first = sentences_of(words)
        sizes = np.diff(np.append(first, len(labels)))
        tried = np.logical_or.reduceat(numbered, first)
        own, sizes = np.repeat(tried, sizes), sizes[tried]
        first = np.cumsum(sizes) - sizes
        features = self.features(words.keys[own], shapes[own], first)
        scores = self.weights[features].sum(axis=1)
        scores[:, 0] += CAUTION
        scores[~numbered[own], 1:] = -np.inf
        labels[own] = self.best_paths(scores, first, sizes)
        return labels

    def best_paths(self, scores: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The Viterbi labels of sentences, word by word in all of them at once, longest first."""
        labels = np.zeros(len(scores), np.int64)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        best = scores[first]
        came = np.zeros((len(labels), len(LABELS)), np.int8)
        ended = np.zeros(len(first), np.int64)
        length = 1
        alive = len(first)
        while alive:
            going = int(np.searchsorted(-sizes, -length))
            ended[going:alive] = best[going:alive].argmax(axis=1)
            alive = going
            if alive:
                paths = best[:alive, :, None] + self.steps
                came[first[:alive] + length] = paths.argmax(axis=1)
                best[:alive] = paths.max(axis=1) + scores[first[:alive] + length]
            length += 1
        place, label = first + sizes - 1, ended
        while len(place):
            labels[place] = label
            label = came[place, label].astype(np.int64)
            going = place > first
            first, place, label = first[going], place[going] - 1, label[going]
        return labels


@lru_cache(maxsize=4)
def train(examples: tuple[str, ...] = EXAMPLES, turns: int = 300) -> Field:
    """Fit a field to labelled sentences by gradient ascent on their likelihood."""
    plain, gold = [], []
    for example in examples:
        text, marks, done = "", [], 0
        for mark in _MARK.finditer(example):
            text += example[done:mark.start()]
            marks.append((len(text.encode()), len((text + mark[2]).encode()), LABELS.index(mark[1])))
            text, done = text + mark[2], mark.end()
        plain.append(text + example[done:])
        gold.append(marks)
    (_, _, data, offsets), = text_blocks(pa.array(plain))
    words = split_words(data, offsets, ALPHANUMERIC, fold=True)
    start = words.start - offsets[words.text]
    truth = np.array([next((label for low, high, label in gold[text] if low <= at < high), 0) for text, at in zip(words.text, start)])
    field = Field(np.unique(words.keys[truth == 0]))
    first = words.bounds[:-1]
    features = field.features(words.keys, shapes_of(words), first)
    inner = np.ones(len(truth), bool)
    inner[first] = False
    inner = np.flatnonzero(inner)
    observed, moves = np.eye(len(LABELS))[truth], np.zeros_like(field.steps)
    np.add.at(moves, (truth[inner - 1], truth[inner]), 1)
    rates = [np.zeros_like(field.weights), np.zeros_like(field.steps)]
    for _ in range(turns):
        scores = field.weights[features].sum(axis=1)
        chance, pairs = np.zeros_like(scores), np.zeros_like(field.steps)
        for low, high in zip(words.bounds, words.bounds[1:]):
            ahead, back = scores[low:high].copy(), np.zeros((high - low, len(LABELS)))
            for i in range(1, high - low):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + field.steps, axis=0)
            for i in range(high - low - 2, -1, -1):
                back[i] = np.logaddexp.reduce(field.steps + scores[low + i + 1] + back[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            chance[low:high] = np.exp(ahead + back - total)
            pairs += np.exp(ahead[:-1, :, None] + field.steps + (scores[low + 1:high] + back[1:])[:, None, :] - total).sum(axis=0)
        slopes = [-0.02 * field.weights, moves - pairs - 0.02 * field.steps]
        np.add.at(slopes[0], features.ravel(), np.repeat(observed - chance, features.shape[1], axis=0))
        for values, slope, rate in zip((field.weights, field.steps), slopes, rates):
            rate += slope ** 2
            values += 0.5 * slope / np.sqrt(rate + 1e-8)
    return field


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAYBE = re.compile(r"[0-9@]")


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each address and number that passes its check, in order."""
    if not _MAYBE.search(text):
        return []
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = "".join(c for c in match[0] if "0" <= c <= "9")
            if least <= len(digits) <= most and (kind == 3 or _passes_luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def field_spans(texts: pa.Array, field: Field) -> dict[int, list[tuple[int, int, int]]]:
    """(start, number of the kind, end) of each stretch of equally labelled words, by text."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for row, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, ALPHANUMERIC, fold=True)
        labels = field.decode(words)
        marked = np.flatnonzero(labels)
        if not len(marked):
            continue
        joined = (np.diff(marked) == 1) & (np.diff(labels[marked]) == 0) & (np.diff(words.text[marked]) == 0)
        opens, closes = marked[np.append(True, ~joined)], marked[np.append(~joined, True)]
        chars = np.concatenate([[0], np.cumsum(_CHAR_STARTS[data])])
        text = words.text[opens]
        first = chars[offsets[text]]
        for own, *span in zip((text + row).tolist(), (chars[words.start[opens]] - first).tolist(),
                              (labels[opens] + len(PATTERN_KINDS) - 1).tolist(), (chars[words.end[closes]] - first).tolist()):
            found.setdefault(own, []).append(tuple(span))
    return found


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]), False)


def find_personal_data(documents: DataFrame, field: Field | None = None, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the spans (kind, start, end) of personal data in each text, in order of their starts.

    A column that already has the name of `spans` is replaced.
    """
    field = field or train()
    kinds = pa.array([*PATTERN_KINDS, *FIELD_KINDS])

    def find(texts: pa.Array) -> pa.Array:
        added, found, ends = field_spans(texts, field), [], [0]
        for row, text in enumerate(texts):
            own = pattern_spans(text.as_py() or "")
            more = [span for span in added.get(row, ()) if not any(start < span[2] and span[0] < end for start, _, end in own)]
            found += sorted(own + more) if more else own
            ends.append(len(found))
        start, kind, end = np.array(found, np.int64).reshape(-1, 3).T
        values = pa.StructArray.from_arrays(
            [kinds.take(pa.array(kind)), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return documents.withColumn(spans, F.arrow_udf(find, SPANS)(F.col(text)))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in [EMAIL].

    What is found is stored first: searching and replacing in one task would take two Python workers.
    """
    found = stored(find_personal_data(documents.select(F.struct("*").alias("doc")), text="doc.text"), "personal-data-spans")
    fills = F.transform("spans", lambda span: span.withField("fill", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
    return with_text(found, replace_spans(F.col("doc.text"), fills))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of addresses and numbers found by pattern, a digest of those, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(of_kinds(*PATTERN_KINDS)).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
