"""Vector codes against a plain search of every entry for every part."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tidelake.llm import vector_codes


def plain_codes(rows):
    """Codes, errors and codebooks by their definitions, with Python's whole numbers."""
    kept = [(i, label, [math.floor(1024 * x) for x in vector]) for i, vector, label in rows
            if vector and all(x is not None and math.isfinite(x) for x in vector)]
    width = len(kept[0][2]) // 4
    cut = [[vector[part * width:(part + 1) * width] for part in range(4)] for _, _, vector in kept]
    first = sorted(range(len(kept)), key=lambda row: (kept[row][0], kept[row][2]))[:256]
    books = [[cut[row][part] for row in first] for part in range(4)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), number) for number, entry in enumerate(book))

    for _ in range(4):
        for part, book in enumerate(books):
            members = defaultdict(list)
            for pieces in cut:
                members[nearest(pieces[part], book)[1]].append(pieces[part])
            books[part] = [[sum(column) // len(members[number]) for column in zip(*members[number])] if members[number] else entry
                           for number, entry in enumerate(book)]
    found = [[nearest(pieces[part], books[part]) for part in range(4)] for pieces in cut]
    by_label = defaultdict(int)
    for (_, label, _), best in zip(kept, found):
        by_label[label] += sum(distance for distance, _ in best)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{number:02x}" for _, number in best), sum(distance for distance, _ in best), by_label[label], digest)
                  for (i, label, _), best in zip(kept, found))


def table(spark, folder, rows, schema="vec_id long, embedding array<float>, label int"):
    spark.createDataFrame(rows, schema).selectExpr("*", "'own' as error", "'own' as code").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("width, spread", [(4, 3.0), (16, 0.05)])
def test_codes_equal_a_plain_search(spark, tmp_path, width, spread):
    draw = np.random.default_rng(width)
    vectors = np.round(draw.normal(0, spread, (400, width)), 2).astype(np.float32).tolist()
    rows = [(i, vectors[i % 350], None if i % 7 == 0 else i % 3) for i in range(400)]
    rows += [(5, vectors[9], 1), (-1, None, 1), (-2, [], 1), (-3, [None] * width, 2), (-4, [float("nan")] * width, 2), (-5, [float("-inf")] * width, 2)]
    found = vector_codes.coded_vectors(spark, table(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, found)) == plain_codes(rows)


def test_a_walk_over_many_blocks_of_leaves(monkeypatch):
    monkeypatch.setattr(vector_codes, "_LEAVES", 7)
    draw = np.random.default_rng(1)
    rows, book = draw.integers(-2, 3, (500, 5)), draw.integers(-2, 3, (20, 5))
    leaves, place, counts = vector_codes.distinct_rows(rows)
    entry, distance = vector_codes.nearest_entries(leaves, book)
    every = ((rows[:, None] - book) ** 2).sum(axis=2)
    assert (entry[place] == every.argmin(axis=1)).all() and (distance[place] == every.min(axis=1)).all()
    assert counts.sum() == 500


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.5] * 4, None)]])
def test_few_or_no_vectors(spark, tmp_path, rows):
    found = vector_codes.coded_vectors(spark, table(spark, tmp_path, rows)).collect()
    assert [(row.vec_id, row.code, row.error, row.label_error) for row in found] == [(i, "00000000", 0, 0) for i, vector, _ in rows if vector]


def test_every_vector_of_a_table(spark, odd_root):
    rows = [tuple(row) for row in spark.read.parquet(f"{odd_root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, vector_codes.coded_vectors(spark, odd_root).collect())) == plain_codes(rows)
