"""Byte-level BPE: whole texts to token ids and back, by replaying merges over a vocabulary of pieces.

A text is cut into pieces by the tokenizer's split pattern. The distinct pieces of a block of texts
form a small corpus, and all of them are merged together: an index maps each rank to the places
where two neighbouring tokens would make that token, ranks are taken in order, and each merge
updates only the two pairs beside it. Merges never cross a piece, so the blocks of a large corpus
can be replayed apart from each other; the ids are those of one replay over everything, without a
shuffle, and a lost task only repeats its own part. Encodings are remembered from block to block.

Null texts encode to no tokens; null id lists decode to no bytes.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.words import BYTE_KEYS, span_keys, text_blocks

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_BYTES = 6 << 20  # text encoded at once
REMEMBERED_IDS = 1_000_000  # ids of known pieces beyond which a task starts to learn them anew


class Ranks:
    """A rank file's tokens, and the rank that each mergeable pair of tokens makes."""

    def __init__(self, file: bytes):
        lines = (line.split() for line in file.splitlines() if line)
        self.by_bytes = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.single = np.array([self.by_bytes[bytes([value])] for value in range(256)])
        tokens: list[bytes | None] = [None] * (max(self.by_bytes.values()) + 1)
        for token, rank in self.by_bytes.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        get = self.by_bytes.get
        pairs = np.array(sorted(
            ((left << 32) | right, rank)
            for token, rank in self.by_bytes.items() for cut in range(1, len(token))
            if (left := get(token[:cut])) is not None and (right := get(token[cut:])) is not None
        ), np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_ranks = pairs[:, 0].copy(), pairs[:, 1].copy()
        parts = np.concatenate([self.pair_keys >> 32, self.pair_keys & 0xFFFFFFFF])
        #: Tokens that can go on into a token of lower rank; their merges are done one at a time.
        self.backward = set(parts[np.tile(self.pair_ranks, 2) < parts].tolist())

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair makes, or -1."""
        if not len(self.pair_keys):
            return np.full(len(left), -1)
        keys = (left << 32) | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], -1)


@lru_cache(maxsize=2)
def read_ranks(file: bytes) -> Ranks:
    return Ranks(file)


def replay_merges(pieces: list[bytes], ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pieces in a row, and each piece's count.

    Lowest ranks merge first, and leftmost first within a piece.
    """
    # All pieces in a row, with a stop before and after each that pairs with nothing.
    stop = -1 << 24
    values = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    piece = np.repeat(np.arange(len(pieces)), sizes)
    tokens = np.full(len(values) + len(pieces) + 1, stop)
    tokens[np.arange(len(values)) + piece + 1] = ranks.single[values]
    owner = np.cumsum(tokens == stop)
    after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
    makes = np.append(ranks.of_pairs(tokens[:-1], tokens[1:]), -1)

    places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
    queue: list[int] = []

    def note(where: np.ndarray) -> None:
        """Enter the pairs at these places into the index."""
        where = where[makes[where] >= 0]
        if not len(where):
            return
        rank = makes[where]
        order = np.argsort(rank, kind="stable")
        where, rank = where[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank)) + 1
        for value, group in zip(rank[np.append(0, cuts)].tolist(), np.split(where, cuts)):
            if value not in places:
                heappush(queue, value)
            places[value].append(group)

    note(np.arange(len(tokens)))
    while queue:
        rank = heappop(queue)
        here = np.sort(np.concatenate(places.pop(rank)))
        # The others lost a token to a neighbour's merge, or were entered twice.
        here = here[(makes[here] == rank) & np.append(True, here[1:] != here[:-1])]
        if not len(here):
            continue
        if rank in ranks.backward:
            first = np.append(True, np.diff(owner[here]) > 0)
            if not first.all():
                heappush(queue, rank)
                places[rank].append(here[~first])
        else:  # of pairs that share a token, every second one
            follows = np.append(False, after[here[:-1]] == here[1:])
            run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(here))))
            first = (np.arange(len(here)) - run) % 2 == 0
        here = here[first]
        gone = after[here]
        right = after[gone]
        tokens[here], makes[gone] = rank, -1
        after[here], before[right] = right, here
        left = before[here]
        makes[here] = ranks.of_pairs(tokens[here], tokens[after[here]])
        makes[left] = ranks.of_pairs(tokens[left], tokens[here])
        note(np.concatenate([here, left]))
        tokens[gone] = -1
    left = tokens[tokens != -1]
    counts = np.diff(np.flatnonzero(left == stop)) - 1
    return left[left != stop], counts


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Of every code point: 0 space, 1 letter, 2 number, 3 other, as the split pattern tells them apart."""
    classes = np.full(0x110000, 3, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # surrogates never occur in UTF-8
        chars = "".join(map(chr, range(low, high)))
        for number, kind in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
            for run in regex.finditer(kind, chars):
                classes[low + run.start():low + run.end()] = number
    return classes


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where PATTERN's pieces begin and end in the texts data[offsets[i]:offsets[i + 1]]."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte where each character begins
    kind = char_classes()[codes]
    heads = np.zeros(len(codes) + 1, bool)  # first characters of texts, and the end
    heads[np.searchsorted(at, offsets)] = True
    begins = heads[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last blank before a word leaves its run; a space joins the word, other blanks stand alone.
    word = np.flatnonzero(begins & ~heads[:-1] & (kind != 0))
    word = word[kind[word - 1] == 0]
    begins[word - 1] = True
    begins[word[codes[word - 1] == 0x20]] = False
    # Endings such as 's and 're are pieces, if a piece begins with their apostrophe.
    quote = np.flatnonzero(begins & (codes == ord("'")))
    quote = quote[~heads[quote + 1]]
    third = np.where(heads[np.minimum(quote + 2, len(codes))], 0, codes[np.minimum(quote + 2, len(codes) - 1)])
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        fits = codes[quote + 1] == ord(ending[0])
        if len(ending) == 2:
            fits &= third == ord(ending[1])
        begins[quote[fits] + 1] = False
        rest = quote[fits] + 1 + len(ending)
        begins[rest[rest < len(codes)]] = True
    start = at[begins]
    return start, np.append(start[1:], len(data))[:len(start)]


class Numbers(dict):
    """Numbers keys in the order in which they first occur."""

    def __missing__(self, key: int) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts, remembering the pieces that it has met."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.ends = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, new: list[bytes]) -> None:
        """Encode the pieces that were numbered last."""
        whole = np.fromiter((self.ranks.by_bytes.get(piece, -1) for piece in new), np.int64, len(new))
        merged, counts = replay_merges([piece for piece, rank in zip(new, whole.tolist()) if rank < 0], self.ranks)
        sizes = np.ones(len(new), np.int64)
        sizes[whole < 0] = counts
        ids = np.repeat(whole, sizes)
        ids[ids < 0] = merged
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for a null text."""
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        pieces, ends, new = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], []
        for _, _, data, offsets in text_blocks(texts):
            start, end = split_pieces(data, offsets)
            distinct, first, place = np.unique(span_keys(BYTE_KEYS[data], start, end), return_index=True, return_inverse=True)
            known = len(self.numbers)
            numbers = np.fromiter(map(self.numbers.__getitem__, distinct.tolist()), np.int64, len(distinct))
            first = first[numbers >= known]
            text = data.tobytes()
            new += [text[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
            pieces.append(numbers[place])
            ends.append(ends[-1][-1] + np.searchsorted(start, offsets[1:]))
        self.learn(new)
        coded = pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(np.concatenate(pieces)))
        return pa.ListArray.from_arrays(pa.array(coded.offsets.to_numpy()[np.concatenate(ends)], pa.int32()), coded.values)


@lru_cache(maxsize=1)
def _encoder(file: bytes) -> Encoder:
    return Encoder(read_ranks(file))


def decoded_bytes(ids: pa.ListArray, ranks: Ranks) -> pa.Array:
    """The bytes that each list of ids stands for; none for a null list."""
    ids = ids.fill_null([]) if ids.null_count else ids
    taken = ranks.tokens.take(ids.flatten())
    if taken.null_count:
        raise ValueError("an id has no token in the rank file")
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
    bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    offsets = pa.py_buffer(np.ascontiguousarray(ends[bounds]) if len(taken) else np.zeros(len(ids) + 1, np.int64))
    data = taken.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, data]).cast(pa.binary())


def encode(documents: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, an empty list where it is null or empty.

    A column that already has the name of `ids` is replaced; all others stay.
    """
    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(rank_file)
        parts = [encoder.encode(texts.slice(row, end - row)) for row, end, _, _ in text_blocks(texts, PART_BYTES)]
        return pa.concat_arrays(parts) if parts else encoder.encode(texts)

    return documents.withColumn(ids, token_ids(F.col(text)))


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; valid UTF-8 if it came from a whole text."""
    @F.arrow_udf(T.BinaryType())
    def token_bytes(lists: pa.Array) -> pa.Array:
        ranks = read_ranks(rank_file)
        return pa.concat_arrays([decoded_bytes(lists.slice(row, 500), ranks) for row in range(0, len(lists) or 1, 500)])

    return encoded.withColumn(decoded, token_bytes(F.col(ids)))


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file's content: by default the multilingual one of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: token count, and digests of the ids and of the bytes."""
    ranks = read_rank_file()
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
