"""How the sources of a corpus differ in their words, language by language.

Terms are runs of ASCII letters and of all characters beyond ASCII, with A-Z lower-cased. Tasks
count them with Arrow's own kernels: texts are lower-cased, split by a pattern and dictionary
encoded, and a hash aggregation counts terms per language and source. Only these partial counts are
shuffled, by language and term, so that one place sees a term's counts in all sources.

A language keeps the terms of at least MIN_DOCUMENTS of its documents. Each source, and the whole
language, gives each kept term a smoothed share in billionths, a whole number, so that all sums are
exact in any order. Pairs of sources are compared over columnar shards of the terms: a shard holds
a bounded number of terms, and its sums are added up.

Null texts, languages and sources read as empty strings. Rows that repeat count again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.stages import stored
from tidelake.llm.words import text_blocks

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
SHARD_ROWS = 20_000  # counts of a shard, about
_HELD_ROWS = 500_000  # partial counts that a task merges before it returns them
_CELLS = 1 << 20  # shares compared at once
_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(texts: pa.Array, groups: pa.Table) -> pa.Table:
    """Terms of a block of texts per language and source: occurrences, and documents with the term."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=SEPARATORS)
    terms = pc.list_flatten(split).dictionary_encode()
    # The terms of a document first, so that the second count is one of documents.
    found = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
    found = found.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    found = groups.take(found["row"]).append_column("term", found["term"]).append_column("n", found["count_all"])
    found = found.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    found = found.set_column(found.schema.get_field_index("term"), "term", terms.dictionary.take(found["term"].combine_chunks()))
    return found.select(["lang", "source", "term", "n_sum", "n_count"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _merged(tables: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return found.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def partial_counts(documents: DataFrame) -> DataFrame:
    """Each task's counts: (lang, source, term, n occurrences, docs with the term)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            groups = pa.table({name: batch[name] for name in ("lang", "source")})
            for row, end, _, _ in text_blocks(batch["text"]):
                held.append(_count_terms(batch["text"].slice(row, end - row), groups.slice(row, end - row)))
                rows += len(held[-1])
                if rows > _HELD_ROWS:
                    held = [_merged(held)]
                    rows = len(held[0])
                    if rows > _HELD_ROWS // 2:  # mostly rare terms: merging on would not make them fewer
                        yield from held[0].combine_chunks().to_batches()
                        held, rows = [], 0
        if held:
            yield from _merged(held).combine_chunks().to_batches()

    return documents.select("lang", "source", "text").mapInArrow(count, _COUNTS).where("term != ''")


def kept_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The counts of the terms that their language keeps: (lang, source, term, n, lang_n)."""
    whole = Window.partitionBy("lang", "term")
    return (
        partial_counts(documents).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("docs").over(whole).alias("lang_docs"))
        .where(F.col("lang_docs") >= min_documents).drop("lang_docs")
    )


def share(count: str, total: str, terms: str) -> F.Column:
    """The smoothed share of a term in billionths, rounded down, plus 1."""
    return F.expr(f"1 + cast({UNIT} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(20, 0)) div ({total} + {SMOOTHING} * {terms})")


def _shard_distances(key: tuple, counted: pa.Table, sources: pa.Table) -> pa.Table:
    """The summed differences of every two sources over the terms of one shard."""
    names = sources["source"].combine_chunks()
    usual = sources["unseen"].to_numpy()
    terms = counted["term"].combine_chunks().dictionary_encode()
    term, source = terms.indices.to_numpy(), pc.index_in(counted["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
    order = np.argsort(term, kind="stable")
    term, source, p = term[order], source[order], counted["p"].to_numpy()[order]
    total = np.zeros((len(names), len(names)), np.int64)
    width = max(1, _CELLS // len(names))
    for low in range(0, len(terms.dictionary), width):
        first, last = np.searchsorted(term, [low, low + width])
        shares = np.repeat(usual[:, None], min(width, len(terms.dictionary) - low), axis=1)
        shares[source[first:last], term[first:last] - low] = p[first:last]
        for row in range(len(names) - 1):
            total[row, row + 1:] += np.abs(shares[row + 1:] - shares[row]).sum(axis=1)
    total += total.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({
        "lang": pa.repeat(key[0], len(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[one, other]})


def source_distances(counts: DataFrame, sources: DataFrame, shards: int) -> DataFrame:
    """The distance of every two sources of a language: (lang, source, item, value).

    counts: lang, source, term, p. sources: every (lang, source), with its share `unseen` of a term it lacks.
    """
    counted = counts.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "p")
    every = sources.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), "source", "unseen")
    sums = counted.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(
        _shard_distances, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergences(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Two reports on each source of a language: (lang, source, part, item, value, rank).

    part `pair`: its distance to each other source. part `term`: the terms that it uses more than the language does.
    """
    documents = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = stored(kept_counts(documents, min_documents), "term-counts")
    terms = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
    )
    sources = stored(sources.withColumn("unseen", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0)), "term-sources")
    shares = (
        counts.join(sources, ["lang", "source"])
        .select("lang", "source", "term", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("lang_p"))
    )
    pairs = source_distances(shares, sources, 1 + counts.count() // SHARD_ROWS)
    more = shares.where("p > lang_p").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("lang_p")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        pairs.withColumn("rank", place).withColumn("part", F.lit("pair")),
        more.withColumn("rank", place).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ from each other and from their language."""
    return divergences(spark.read.parquet(f"{root}/documents.parquet"))
