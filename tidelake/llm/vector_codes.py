"""Short codes for vectors: each quarter of a vector is replaced by the number of its nearest codebook entry.

Vectors become whole numbers, so every sum is exact and the codes are the same however Spark divides
the rows. The parts of a block of vectors form a trie: distinct parts in lexicographic order are its
leaves, and parts that begin with the same components share a path. A depth-first walk carries the
distances to all entries along the path and adds one component at a time, so a shared beginning is
compared once and a repeated part is a single leaf with a weight. Leaves take the nearest entry.

A round of training is one pass over the vectors. A task returns one sum per component of the
codebooks, whatever the number of its rows, and the codebooks stay on the driver: 1,024 entries.

Null vectors, empty ones, and those with null, infinite or undefined components are dropped. Rows
with equal ids are all kept, and the first of them by their components seeds the codebooks first;
null ids come last. The other vectors must have one length, a multiple of PARTS.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.stages import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 26  # whole numbers from here on could overflow a squared distance
_LEAVES = 2048  # leaves whose distances are held at once


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size(vector) > 0))


def whole_parts(vectors: pa.Array) -> np.ndarray:
    """The vectors as whole numbers: (vector, part, position)."""
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(vectors.offsets.to_numpy())
    if len(sizes) and ((sizes != sizes[0]).any() or sizes[0] % PARTS):
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    scaled = np.floor(components * SCALE)
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(sizes), PARTS, sizes[0] // PARTS if len(sizes) else 0)


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, the place of each row among them, and their counts."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    first = np.ones(len(rows), bool)
    first[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(first) - 1
    return ordered[first], place, np.diff(np.append(np.flatnonzero(first), len(rows)))


def nearest_entries(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each distinct part, the lower one in a tie, and its squared distance.

    path holds the distances at each depth above the last leaf seen, so the next leaves go on from there.
    """
    depths = leaves.shape[1]
    leaves_after = np.concatenate([np.full((1, depths), LARGEST), leaves[:-1]])
    branches = np.logical_or.accumulate(leaves != leaves_after, axis=1)  # where a leaf leaves the path of the one before
    path = np.zeros((depths + 1, len(book)), np.int64)
    entry, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for low in range(0, len(leaves), _LEAVES):
        block, branch = leaves[low:low + _LEAVES], branches[low:low + _LEAVES]
        node, reached = np.zeros(len(block), np.int64), path[:1]
        for depth in range(depths):
            new = np.flatnonzero(branch[:, depth])
            step = block[new, depth, None] - book[:, depth]
            step *= step
            step += reached[node[new]]
            reached = np.concatenate([path[depth + 1:depth + 2], step])
            path[depth + 1] = reached[-1]
            node = np.cumsum(branch[:, depth])
        entry[low:low + len(block)] = best = reached[node].argmin(axis=1)
        distance[low:low + len(block)] = reached[node, best]
    return entry, distance


def first_codebooks(vectors: DataFrame, vector: str, key: str) -> np.ndarray:
    """The parts of the ENTRIES vectors with the smallest ids: (part, entry, position)."""
    first = vectors.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(ENTRIES).toArrow()
    return np.ascontiguousarray(whole_parts(first[vector].combine_chunks()).transpose(1, 0, 2))


def moved_codebooks(vectors: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    width = books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], width + 1), np.int64)  # the last position counts the parts
        for batch in batches:
            parts = whole_parts(batch[0])
            for part, book in enumerate(books if len(parts) else ()):
                leaves, _, weight = distinct_rows(parts[:, part])
                entry, _ = nearest_entries(leaves, book)
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                weighted = np.column_stack([leaves * weight[:, None], weight])[order]
                total[part, used] += np.add.reduceat(weighted, first)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    sums = vectors.select(vector).mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((*books.shape[:2], width + 1), np.int64)
    total.ravel()[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def trained_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks after so many rounds over all usable vectors: (part, entry, position)."""
    books = first_codebooks(vectors, vector, key)
    for _ in range(rounds if books.size else 0):
        books = moved_codebooks(vectors, vector, books)
    return books


def with_codes(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Add `code`, two hex digits per part, and `error`, the squared distance to the coded vector, in place of such columns."""
    @F.arrow_udf("code string, error long")
    def coded(column: pa.Array) -> pa.Array:
        parts = whole_parts(column)
        entries, error = np.zeros((len(parts), PARTS), np.uint8), np.zeros(len(parts), np.int64)
        for part, book in enumerate(books if len(parts) else ()):
            leaves, place, _ = distinct_rows(parts[:, part])
            entry, distance = nearest_entries(leaves, book)
            entries[:, part] = entry[place]
            error += distance[place]
        digits = entries.tobytes().hex()
        codes = [digits[at:at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(error)], ["code", "error"])

    found = vectors.withColumn("_coded", coded(F.col(vector)))
    return found.withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")


def codebooks_digest(books: np.ndarray) -> str:
    """The SHA-256 of all components by part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector's code and error, its label's total error, and the digest of the codebooks."""
    vectors = usable(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label"))
    books = trained_codebooks(vectors)
    coded = stored(with_codes(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
