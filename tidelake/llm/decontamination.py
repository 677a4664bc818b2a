"""Benchmark decontamination: find test passages in training documents and cut them out.

Every benchmark item becomes its windows of ten words (a shorter item is one window). Each task
indexes its own shard of documents: the words that occur in the benchmark at all, in runs long
enough to hold a window, go into an FM-index, which is searched for all windows at once. Matches
are merged into spans. Nothing is shuffled; a lost task indexes its shard again.

A large benchmark is searched in parts of bounded size, one after the other; what a part found is
stored before the next one is read, so the driver and the tasks hold one part only. Words
are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z read as a-z. Null
texts have no words. Repeated items are one item; items with a null id are found but not listed.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.fm_index import FMIndex
from tidelake.llm.spans import replace_spans, with_text
from tidelake.llm.stages import stored
from tidelake.llm.words import ALPHANUMERIC, split_words, text_blocks

WINDOW = 10
BENCHMARK_BYTES = 4 << 20  # benchmark text sent to the tasks at once

_CHAR_STARTS = np.ones(256, bool)
_CHAR_STARTS[0x80:0xC0] = False

_HIT_FIELDS = ("first_word", "end_word", "start", "end")
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType(), False)),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in _HIT_FIELDS]), False)),
])


class Windows:
    """The distinct windows of some benchmark items, as numbers of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        self.items = sorted({item for item, _ in items if item is not None})
        number = {item: i for i, item in enumerate(self.items)}
        texts = pa.array([text for _, text in items], pa.string())
        keys, bounds = [np.zeros(0, np.uint64)], [0]
        for _, _, data, offsets in text_blocks(texts):
            words = split_words(data, offsets, ALPHANUMERIC, fold=True)
            keys.append(words.keys)
            bounds.extend((words.bounds[1:] + bounds[-1]).tolist())
        self.vocabulary, symbols = np.unique(np.concatenate(keys), return_inverse=True)
        rows, owners = [np.zeros((0, size), np.int64)], []
        for (item, _), (start, end) in zip(items, pairwise(bounds)):
            if end == start:
                continue
            own = symbols[start:end] + 1
            if len(own) < size:
                own = np.pad(own, (0, size - len(own)))
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
            owners += [-1 if item is None else number[item]] * len(rows[-1])
        self.rows, of = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        pairs = np.unique(np.stack([of.ravel(), np.array(owners, np.int64)], axis=1), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        self.owner = pairs[:, 1]
        self.owner_start = np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))
        self.near = np.zeros(1 << 16, bool)  # first bits of known words, which rule most others out
        self.near[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True

    def symbols_of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        symbols = np.zeros(len(keys), np.int64)
        maybe = np.flatnonzero(self.near[(keys >> np.uint64(48)).astype(np.int64)])
        if not len(maybe):
            return symbols
        at = np.minimum(np.searchsorted(self.vocabulary, keys[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == keys[maybe]
        symbols[maybe[known]] = at[known] + 1
        return symbols


def known_runs(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word counts, and the words that could be in a match: runs of benchmark words with room for a window.

    Of each such word: its number, text, place in the text, character range, and whether a run begins with it.
    """
    counts, parts = [np.zeros(0, np.int64)], []
    shortest = int(windows.lengths.min(initial=np.iinfo(np.int64).max))
    for row, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, ALPHANUMERIC, fold=True)
        counts.append(words.counts)
        symbols = windows.symbols_of(words.keys)
        known = np.flatnonzero(symbols)
        of_text = words.text[known]
        begins = np.ones(len(known), bool)
        begins[1:] = (np.diff(known) > 1) | (np.diff(of_text) > 0)
        run = np.cumsum(begins) - 1
        fits = np.bincount(run, minlength=1)[run] >= shortest
        known, of_text, begins = known[fits], of_text[fits], begins[fits]
        chars = np.concatenate([[0], np.cumsum(_CHAR_STARTS[data])])
        first = chars[offsets[of_text]]
        parts.append([symbols[known], of_text + row, known - words.bounds[of_text], chars[words.start[known]] - first, chars[words.end[known]] - first, begins])
    columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * 6
    return np.concatenate(counts), columns


def grouped(values: pa.Array, rows: np.ndarray, count: int) -> pa.ListArray:
    """One list per row, of values that are in order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


def find_windows(texts: pa.Array, windows: Windows) -> pa.StructArray:
    """For a shard of texts: word counts, the items found in each, and the merged spans of their windows."""
    count = len(texts)
    counts, columns = known_runs(texts, windows)
    symbols, row, number, start, end, begins = columns
    covered = np.zeros(len(symbols), bool)
    owned = np.zeros((0, 2), np.int64)
    if len(symbols):
        at = np.arange(len(symbols)) + np.cumsum(begins)
        sequence, word = np.zeros(at[-1] + 1, np.int64), np.zeros(at[-1] + 1, np.int64)
        sequence[at], word[at] = symbols, np.arange(len(symbols))
        index = FMIndex(sequence)
        phrase, place = index.locate(*index.search(windows.rows, windows.lengths))
        first = word[place]
        depth = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(depth, first, 1)
        np.add.at(depth, first + windows.lengths[phrase], -1)
        covered = np.cumsum(depth[:-1]) > 0
        pairs = np.unique(row[first] * len(windows.rows) + phrase)
        phrase = pairs % len(windows.rows)
        sizes = windows.owner_start[phrase + 1] - windows.owner_start[phrase]
        each = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(windows.owner_start[phrase], sizes)
        owned = np.unique(np.stack([np.repeat(pairs // len(windows.rows), sizes), windows.owner[each]], axis=1), axis=0)
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1] | begins[1:]
    closes[:-1] &= ~covered[1:] | begins[1:]
    spans = [number[opens], number[closes] + 1, start[opens], end[closes]]
    spans = pa.StructArray.from_arrays([pa.array(column, pa.int32()) for column in spans], _HIT_FIELDS)
    items = pa.array(windows.items, pa.string()).take(pa.array(owned[:, 1]))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), grouped(items, owned[:, 0], count), grouped(spans, row[opens], count)],
        [field.name for field in FOUND])


def benchmark_parts(benchmark: DataFrame, item: str, text: str) -> list[DataFrame]:
    """The benchmark's (item, text) in parts of about BENCHMARK_BYTES of text, one at least."""
    benchmark = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / BENCHMARK_BYTES))
    of_part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [benchmark.where(of_part == part) for part in range(parts)]


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add `n_words`, `n_hit` (words inside windows), `items` (ids as strings, sorted) and `hits`.

    A hit is a stretch of matched words: first_word and end_word (exclusive) count words from 0,
    start and end characters. Hits of different parts of a large benchmark may overlap.
    Columns that already have one of these names are replaced.
    """
    items = benchmark_parts(benchmark, item, item_text)
    parts = [f"_part{i}" for i in range(len(items))]
    for name, part in zip(parts, items):
        windows = Windows([tuple(row) for row in part.collect()])  # BENCHMARK_BYTES
        found = F.arrow_udf(lambda texts, windows=windows: find_windows(texts, windows), FOUND)
        documents = documents.withColumn(name, found(F.col(text)))
        if len(items) > 1:
            documents = stored(documents, "benchmark-hits")
    hits = F.array_sort(F.concat(*(F.col(part)["hits"] for part in parts)))
    documents = documents.withColumns({
        "n_words": F.col(parts[0])["n_words"],
        "items": F.array_sort(F.array_distinct(F.concat(*(F.col(part)["items"] for part in parts)))),
        "hits": hits,
    }).drop(*parts)
    return documents.withColumn("n_hit", F.expr("""
        aggregate(hits, named_struct('total', 0L, 'reach', 0), (done, hit) -> named_struct(
            'total', done.total + greatest(0, hit.end_word - greatest(hit.first_word, done.reach)),
            'reach', greatest(done.reach, hit.end_word)), done -> done.total)"""))


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with every benchmark passage cut out of their texts, in their own columns.

    What is found is stored first: searching and cutting in one task would take two Python workers.
    """
    found = find_passages(documents.select(F.struct("*").alias("doc")), benchmark, "doc.text")
    found = stored(found.select("doc", "hits"), "passages")
    return with_text(found, replace_spans(F.col("doc.text"), F.col("hits")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's matches with the benchmark: words inside matches, and the items found."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "hits",
    )
