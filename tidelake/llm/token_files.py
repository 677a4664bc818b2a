"""Token ids of a corpus in compact binary files, in ascending order of document id.

Each document's ids are followed by an end id. Frequent ids get low ranks, and files hold ranks in
a byte-aligned code: a rank takes one to four bytes, and separate control bytes say how many, two
bits a rank. Readers find all lengths with one numpy table lookup and never branch on an id.

A folder of token files has three parts:

* `ranks`, a Parquet table (rank, id);
* `files`, the binary files, each with documents that follow one another;
* `manifest`, a Parquet table with one row per file. Files that it does not name come from tasks
  that failed or ran twice, and do not count.

A file is little-endian: MAGIC, the number of documents and of ids (8 bytes each), the document ids
(8 bytes each, NO_DOC for null), the ids per document (8 bytes each), the control bytes, the ranks.

Null texts read as empty and have the end id alone. Rows that share a document id stay next to each
other, in order of their texts. The folder may be local to a shared mount or in any store that
pyarrow.fs opens by its URI.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.bpe import PART_BYTES, Encoder
from tidelake.llm.stages import stored
from tidelake.llm.words import text_blocks
from tidelake.session import run_folder

END_ID = 2
FILE_IDS = 1 << 23  # ids after which a new file begins
MAGIC = b"TIDEIDS1"
NO_DOC = -1 << 63
_PIECES = 1000  # pieces whose bytes are written as letters at once
#: Bytes of each of the four ranks that a control byte describes.
CODE_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class PieceEncoder(Encoder):
    """Encodes texts with a tokenizer of the tokenizers library, each distinct piece once.

    Byte-level BPE never merges across the pieces of its split pattern, so the ids are those of the
    whole text. The strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.model = Tokenizer.from_str(tokenizer).model
        self.alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def learn(self, new: list[bytes]) -> None:
        """Encode the pieces that were numbered last."""
        found = []
        for row in range(0, len(new), _PIECES):
            pieces = new[row:row + _PIECES]
            # The model knows each byte as one character, so the pieces can be written so together and cut apart again.
            letters = self.alphabet.pre_tokenize_str(b"".join(pieces).decode())[0][0]
            ends = list(accumulate(map(len, pieces)))
            found += [[token.id for token in self.model.tokenize(letters[start:end])] for start, end in zip([0, *ends], ends)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])


@lru_cache(maxsize=1)
def _piece_encoder(tokenizer: str) -> PieceEncoder:
    return PieceEncoder(tokenizer)


def with_end(lists: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids with the end id after each list, and where each list begins and ends."""
    bounds = lists.offsets.to_numpy().astype(np.int64) + np.arange(len(lists) + 1)
    ids = np.full(bounds[-1], end_id, np.int64)
    is_id = np.ones(len(ids), bool)
    is_id[bounds[1:] - 1] = False
    ids[is_id] = lists.values.to_numpy()
    return ids, bounds


def encoded(documents: DataFrame, tokenizer: str, end_id: int = END_ID, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of each document in ascending order: (part, before, doc, ids).

    part numbers ranges of document ids; before counts the ids of earlier documents in the part.
    ids are little-endian, four bytes each.
    """
    ordered = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc").sortWithinPartitions("doc", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encoder = TaskContext.get().partitionId(), 0, _piece_encoder(tokenizer)
        for batch in batches:
            for row, end, _, _ in text_blocks(batch["text"], PART_BYTES):
                ids, bounds = with_end(encoder.encode(batch["text"].slice(row, end - row)), end_id)
                cells = pa.Array.from_buffers(pa.large_binary(), end - row, [
                    None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(end - row, part, np.int32)), pa.array(before + bounds[:-1]),
                    batch["doc"].slice(row, end - row), cells], ["part", "before", "doc", "ids"])
                before += len(ids)

    return ordered.mapInArrow(encode, "part int, before long, doc long, ids binary")


def _cell_values(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of `encoded`, and how many each document has."""
    _, offsets, data = cells.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[cells.offset:cells.offset + len(cells) + 1]
    return np.frombuffer(data, "<u4")[offsets[0] // 4:offsets[-1] // 4], np.diff(offsets) // 4


def id_counts(ids: DataFrame) -> DataFrame:
    """How often each id occurs in a column `ids` of little-endian ids: (id, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_cell_values(batch["ids"])[0], minlength=len(total)) if len(batch["ids"]) else total * 0
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def packed(ranks: np.ndarray) -> bytes:
    """The control bytes and then the bytes of the ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    fours.ravel()[:len(ranks)] = extra
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    return control.tobytes() + ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def unpacked(data: np.ndarray, count: int) -> np.ndarray:
    """The ranks that `packed` wrote."""
    controls = -(-count // 4)
    sizes = CODE_BYTES[data[:controls]].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < sizes[:, None]] = data[controls:]
    return ranks.view("<u4").ravel()


def file_content(docs: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> bytes:
    head = np.array([len(docs), len(ranks)], "<i8").tobytes()
    return MAGIC + head + docs.astype("<i8").tobytes() + sizes.astype("<i8").tobytes() + packed(ranks)


def read_content(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document ids, ids per document and ranks of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of token ids")
    docs, count = np.frombuffer(content, "<i8", 2, 8).tolist()
    table = np.frombuffer(content, "<i8", 2 * docs, 24)
    return table[:docs], table[docs:], unpacked(np.frombuffer(content, np.uint8, offset=24 + 16 * docs), count)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> None:
    """Encode the documents and write their token files under a new folder."""
    spark = documents.sparkSession
    ids = stored(encoded(documents, tokenizer, end_id), "token-ids")
    counts = id_counts(ids).orderBy(F.desc("n"), "id").toArrow()  # a row per id of the vocabulary at most
    by_rank = counts["id"].to_numpy()
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank})).coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(f"{folder}/files")
        store.create_dir(base, recursive=True)
        for part, before, docs, sizes, found in _runs(batches, file_ids):
            name = f"{part:06d}-{before:015d}-{uuid.uuid4().hex[:8]}.ids"
            with store.open_output_stream(f"{base}/{name}") as file:
                file.write(file_content(docs, sizes, rank_of[found]))
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "before": before, "name": name, "n_ids": len(found)}],
                pa.schema([("part", pa.int32()), ("before", pa.int64()), ("name", pa.string()), ("n_ids", pa.int64())]))

    ids.mapInArrow(write, "part int, before long, name string, n_ids long").write.parquet(f"{folder}/manifest")


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple]:
    """Documents that follow one another, about `most` ids at a time: part, before, docs, sizes, ids."""
    held, total, following = [], 0, None
    for batch in batches:
        if not len(batch["ids"]):
            continue
        found, sizes = _cell_values(batch["ids"])
        parts, before = batch["part"].to_numpy(), batch["before"].to_numpy()
        docs, ends = batch["doc"].fill_null(NO_DOC).to_numpy(), np.cumsum(sizes)
        # A run ends where the next document is not the follower, or where it has enough ids.
        breaks = np.flatnonzero((parts[1:] != parts[:-1]) | (before[1:] != before[:-1] + sizes[:-1])) + 1
        full = np.flatnonzero(np.diff((total + ends) // most)) + 1
        cuts = np.unique(np.concatenate([[0], breaks, full, [len(docs)]]))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if held and (following != (parts[low], before[low]) or total >= most):
                yield _joined(held)
                held, total = [], 0
            held.append((int(parts[low]), int(before[low]), docs[low:high], sizes[low:high], found[ends[low] - sizes[low]:ends[high - 1]]))
            total += int(sizes[low:high].sum())
            following = parts[high - 1], before[high - 1] + sizes[high - 1]
    if held:
        yield _joined(held)


def _joined(held: list[tuple]) -> tuple:
    return (*held[0][:2], *(np.concatenate(columns) for columns in list(zip(*held))[2:]))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: (doc_id, start, ids).

    start counts the ids of all documents before it; ids are little-endian, four bytes each.
    """
    table = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toArrow()  # a row per id of the vocabulary at most
    by_rank = table["id"].to_numpy().astype("<u4")
    manifest = spark.read.parquet(f"{folder}/manifest")
    parts = manifest.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    files = manifest.join(parts, "part").select("name", (F.col("offset") + F.col("before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(f"{folder}/files")
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{base}/{file['name']}") as stream:
                    docs, sizes, ranks = read_content(stream.read())
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                cells = pa.Array.from_buffers(pa.large_binary(), len(docs), [
                    None, pa.py_buffer(4 * bounds), pa.py_buffer(by_rank[ranks])]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, mask=docs == NO_DOC), pa.array(file["start"] + bounds[:-1]), cells], ["doc_id", "start", "ids"])

    tasks = max(1, min(manifest.count(), 100_000))
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content: by default the byte-level one of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def documents_in_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: place, size and checksum of each one's ids."""
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
