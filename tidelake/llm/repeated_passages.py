"""Repeated passages: find every stretch of twenty or more words that occurred before, and cut it out.

Seed and extend: each text is thinned to anchors, runs of eight words chosen so that any twenty equal
words in two texts have an equal anchor. Texts are joined on anchors that occur more than once.
From there a match is extended to both sides: all windows of twenty words around such an anchor are
compared, and overlapping windows that came before form one maximal repeat. Each window is compared
with its first occurrence only, so a passage in a million texts costs a million rows, not pairs.

"Before" means in a document with a smaller id, or earlier in the same document; the first
occurrence stays. Words stand between spaces, tabs and line ends; a null text has none. Rows that
repeat an id and its text count as one document and give equal results; if an id has several texts,
each is cut at the places found in any of them. Documents without an id are returned whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.stages import stored
from tidelake.llm.words import UNSPACED, Words, mixed, span_keys, split_words, text_blocks

PASSAGE = 20  # words
ANCHOR = 8  # words
CHOICES = PASSAGE - ANCHOR + 1  # anchors inside a window, of which the one with the least hash is taken


def anchors_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each chosen anchor, and the windows that chose it: the first one's word, and their number."""
    first, _ = words.windows(PASSAGE)
    if not len(first):
        return np.zeros(0, np.uint64), first, first
    keys = span_keys(words.keys, np.arange(len(words.keys) - ANCHOR + 1), np.arange(ANCHOR, len(words.keys) + 1))
    nearest = np.lib.stride_tricks.sliding_window_view(keys, CHOICES).argmin(axis=1)
    chosen = first + nearest[first]
    begins = np.flatnonzero(np.append(True, (np.diff(chosen) > 0) | (np.diff(first) > 1)))
    return keys[chosen[begins]], first[begins], np.diff(np.append(begins, len(first)))


def anchors(documents: DataFrame) -> DataFrame:
    """(anchor, doc, start, windows) of documents (doc, text)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch["text"]):
                words = split_words(data, offsets, UNSPACED)
                keys, first, windows = anchors_of(words)
                text = words.text[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), batch["doc"].take(pa.array(text + row)),
                    pa.array(first - words.bounds[text], pa.int32()), pa.array(windows, pa.int32()),
                ], ["anchor", "doc", "start", "windows"])

    key = documents.schema["doc"].dataType.simpleString()
    return documents.mapInArrow(find, f"anchor long, doc {key}, start int, windows int")


def windows_around(documents: DataFrame) -> DataFrame:
    """(window, more, doc, start): 96 bits of hash for each window in `around`, of documents (doc, text, around)."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = batch["around"]
            listed, ends = around.flatten(), around.offsets.to_numpy() - around.offsets[0].as_py()
            starts, sizes = (listed.field(name).to_numpy().astype(np.int64) for name in ("start", "windows"))
            for row, end, data, offsets in text_blocks(batch["text"]):
                words = split_words(data, offsets, UNSPACED)
                own = slice(ends[row], ends[end])
                text = np.repeat(np.arange(end - row), np.diff(ends[row:end + 1]))
                step = np.arange(sizes[own].sum()) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
                start, text = np.repeat(starts[own], sizes[own]) + step, np.repeat(text, sizes[own])
                inside = start + PASSAGE <= words.counts[text]
                start, text = start[inside], text[inside]
                first = start + words.bounds[text]
                more = span_keys(mixed(words.keys + np.uint64(1)), first, first + PASSAGE) >> np.uint64(33)
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_keys(words.keys, first, first + PASSAGE).view(np.int64)), pa.array(more.astype(np.int32)),
                    batch["doc"].take(pa.array(text + row)), pa.array(start, pa.int32()),
                ], ["window", "more", "doc", "start"])

    key = documents.schema["doc"].dataType.simpleString()
    return documents.select("doc", "text", "around").mapInArrow(extend, f"window long, more int, doc {key}, start int")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc, starts) for documents (doc, text): the windows of twenty words that occurred before."""
    documents = documents.where("doc is not null")
    found = anchors(documents)
    often = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    around = found.join(often, "anchor").groupBy("doc").agg(F.collect_set(F.struct("start", "windows")).alias("around"))
    windows = stored(windows_around(documents.join(stored(around, "anchor-places"), "doc")), "windows")
    place = F.struct("doc", "start")
    first = windows.groupBy("window", "more").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(stored(first, "first-windows"), ["window", "more"]).where(place != F.col("first"))
    return stored(later.groupBy("doc").agg(F.collect_set("start").alias("starts")), "later-windows")


KEPT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])


def cut_windows(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Each text's word count, number of words inside the given windows, and other words joined by spaces."""
    columns = []
    listed, ends = starts.fill_null([]).flatten().to_numpy(), np.append(0, np.cumsum(starts.value_lengths().fill_null(0).to_numpy()))
    for row, end, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, UNSPACED)
        text = np.repeat(np.arange(end - row), np.diff(ends[row:end + 1]))
        start = listed[ends[row]:ends[end]]
        inside = start + PASSAGE <= words.counts[text]
        first = start[inside] + words.bounds[text[inside]]
        depth = np.bincount(first, minlength=len(words.keys) + 1) - np.bincount(first + PASSAGE, minlength=len(words.keys) + 1)
        kept = np.flatnonzero(np.cumsum(depth)[:len(words.keys)] == 0)
        # The bytes of kept words, and one byte after each that another one follows.
        follows = np.append(words.text[kept[1:]] == words.text[kept[:-1]], False)[:len(kept)]
        edges = np.zeros(len(data) + 2, np.int8)
        edges[words.start[kept]] += 1
        edges[words.end[kept] + follows] -= 1
        stays = np.cumsum(edges[:len(data)], dtype=np.int8).astype(bool)
        joined = np.where(UNSPACED[data], data, 0x20).astype(np.uint8)[stays]
        sizes = np.concatenate([[0], np.cumsum(stays)])[offsets]
        columns.append((
            words.counts, words.counts - np.bincount(words.text[kept], minlength=end - row),
            pa.Array.from_buffers(pa.large_string(), end - row, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(joined)])))
    counts, removed, kept = zip(*columns) if columns else ([np.zeros(0)], [np.zeros(0)], [pa.array([], pa.large_string())])
    return pa.StructArray.from_arrays([
        pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(removed), pa.int64()),
        pa.concat_arrays(kept).cast(pa.string())], [field.name for field in KEPT])


def cut_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the words outside of repeated passages, to each document.

    Columns that already have one of these names are replaced.
    """
    later = repeated_windows(documents.select(F.col(key).alias("doc"), F.col(text).alias("text")))
    cut = F.arrow_udf(lambda texts, starts: cut_windows(texts, starts), KEPT)
    marked = documents.join(later.select(F.col("doc").alias("_doc"), F.col("starts").alias("_starts")), F.col(key) == F.col("_doc"), "left")
    marked = marked.withColumn("_cut", cut(F.col(text), F.col("_starts")))
    return marked.withColumns({field.name: F.col("_cut")[field.name] for field in KEPT}).drop("_doc", "_starts", "_cut")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word count, words in repeated passages, and a digest of the words that stay."""
    cut = cut_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
