"""Near-duplicate documents by probability Jaccard sketches, banding and exact verification.

A text is its runs of five words, weighted by how often each occurs. Every run is a Poisson process
whose arrivals fall on the places of a sketch, faster for heavier runs; each place keeps the run
that arrived first, so two sketches agree at a place with the probability Jaccard of the texts. A
run stops as soon as its next arrival comes too late to matter. Sketches are cut into bands, and
texts that share a band are candidates. Links are decided on distinct runs, so a text in which runs
repeat has the bands of a second sketch too, with every run weighted 1.

Texts with the same words are one text from the start, so copies cost nothing later. The texts of a
band are never all compared: each round draws a few of them at random, and each text is compared
with the likeliest of those in other classes, going by one bit of each place of their sketches.
Linked classes are merged, and rounds go on until one finds no new link. Texts that then still share
a band with another class are joined exactly, whatever was drawn: two texts that are near must share
one of their rarest runs, which common passages do not reach, and enough runs must follow it. Every
link is verified on the whole texts: they share at least 0.8 of their distinct runs.

Words stand between spaces, tabs and line ends. A text of one to four words is one run. Texts
without words, null ones included, are no duplicates of anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.components import component_labels
from tidelake.llm.stages import stored
from tidelake.llm.words import FACTOR, UNSPACED, Words, mixed, span_keys, split_words, text_blocks

RUN = 5  # words
SIMILARITY = 0.8
BANDS, BAND_PLACES = 32, 5  # texts at 0.8 share no band once in 300,000 times
PLACES = BANDS * BAND_PLACES
DRAWN = 12  # texts that a round draws from each band
MAX_UNLIKE = 40  # of 160 bits; texts at 0.8 differ in 16 of them, give or take 4
COMPARED = 4  # drawn texts that a text is compared with in a round
TEXTS_AT_ONCE = 250  # texts sketched together
DRAWS_AT_ONCE = 4096  # arrivals drawn together, or one of each run if there are more runs
PAIR_BYTES = 2 << 20  # text of pairs compared together
COUNTERS = 1 << 16  # hashed runs, counted to tell rare ones from common ones
BEFORE = 3  # rarer runs that each run of the exact join brings along
FILTER_WORDS = 1 << 19  # of 64 bits, sent to every task to leave out rows before a join

BITS = ("bits0", "bits1", "bits2")  # one bit of each place

SKETCH = T.StructType([
    T.StructField("text_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType(), False)),
    *(T.StructField(name, T.LongType()) for name in BITS)])
RAREST = T.StructType([T.StructField("size", T.LongType()), T.StructField("runs", T.ArrayType(T.LongType(), False))])


def possibly_among(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key is among the wanted ones, and a few others, found where the rows are.

    A join that follows then moves few rows that it drops. Each wanted key sets one bit of FILTER_WORDS
    words, so the filter stays small however many keys there are; with very many, it only leaves out less.
    """
    hashed = F.xxhash64(*key)
    word, bit = hashed.bitwiseAND(F.lit(FILTER_WORDS - 1)), F.shiftrightunsigned(hashed, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = wanted.groupBy(word.alias("filter_word")).agg(F.bit_or(mask).alias("filter_bits"))
    return rows.join(F.broadcast(bits), (word == F.col("filter_word")) & (F.getbit("filter_bits", bit) == 1), "left_semi")


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each run; repeated runs come as often as they occur."""
    first, keys = words.windows(RUN)
    short = np.flatnonzero((words.counts > 0) & (words.counts < RUN))
    whole = span_keys(words.keys, words.bounds[short], words.bounds[short + 1])
    return np.concatenate([words.text[first], short]), np.concatenate([keys, whole])


def weighted_runs(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the hash of each text's distinct runs, and how often each occurs in it."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    fresh = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)])
    return text[fresh], keys[fresh], np.diff(np.append(fresh, len(keys)))


def sketches(text: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """The run that arrives first at each place, one row per text."""
    return first_arrivals(*weighted_runs(text, keys), texts)


def both_sketches(text: np.ndarray, keys: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The sketches by weight, and those with every run weighted 1; they differ where runs repeat."""
    text, keys, weight = weighted_runs(text, keys)
    by_weight = first_arrivals(text, keys, weight, texts)
    repeats = np.bincount(text, weight > 1, texts) > 0
    plain, own = by_weight.copy(), repeats[text]
    if own.any():
        plain[repeats] = first_arrivals(text[own], keys[own], np.ones(own.sum()), texts)[repeats]
    return by_weight, plain


def first_arrivals(text: np.ndarray, keys: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The run that arrives first at each place, one row per text, from distinct runs and their weights."""
    total = np.bincount(text, weight, texts)
    earliest, winner = np.full(texts * PLACES, np.inf), np.zeros(texts * PLACES, np.uint64)
    # By this time every place of most texts has an arrival; the rest get twice the time.
    horizon = PLACES * (np.log(PLACES) + 3) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        run = np.flatnonzero(open_texts[text])
        time, step = np.zeros(len(run)), 1
        arrivals = []
        while len(run):
            # Runs of short texts arrive hundreds of times; once only a few runs go on, each step draws many of their arrivals.
            steps = np.arange(step, step + max(1, DRAWS_AT_ONCE // len(run)), dtype=np.uint64)[:, None]
            step += len(steps)
            draw = mixed(mixed(keys[run] + steps * np.uint64(FACTOR)))
            times = -np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weight[run]
            times[0] += time
            times = np.cumsum(times, axis=0)
            soon = times <= horizon[text[run]]
            arrived, draw, time = run[np.nonzero(soon)[1]], draw[soon], times[soon]
            place = text[arrived] * PLACES + ((draw & np.uint64(2047)) * np.uint64(PLACES) >> np.uint64(11)).astype(np.int64)
            np.minimum.at(earliest, place, time)
            arrivals.append((place, time, keys[arrived]))
            run, time = run[soon[-1]], times[-1][soon[-1]]
        for place, time, key in arrivals:
            first = earliest[place] == time
            winner[place[first]] = key[first]
        open_texts &= np.isinf(earliest.reshape(texts, PLACES)).any(axis=1)
        horizon[open_texts] *= 2
    return winner.reshape(texts, PLACES)


def bands_of(winner: np.ndarray) -> np.ndarray:
    """The hash of each band of each sketch."""
    winner = winner.reshape(-1, BANDS, BAND_PLACES)
    band = np.arange(BANDS, dtype=np.uint64)[None, :]
    for place in range(BAND_PLACES):
        band = mixed(band * np.uint64(FACTOR) + winner[:, :, place])
    return band


def sketch_texts(texts: pa.Array) -> pa.Array:
    """A 128-bit key of each text's words, and its bands; null and empty without words."""
    keys, bands, bits = [np.zeros((0, 2), np.uint64)], [np.zeros((0, 2 * BANDS), np.uint64)], [np.zeros((0, len(BITS)), np.int64)]
    for _, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, UNSPACED)
        start, end = words.bounds[:-1], words.bounds[1:]
        keys.append(np.stack([span_keys(words.keys, start, end), span_keys(mixed(words.keys + np.uint64(1)), start, end)], axis=1))
        text, run = runs_of(words)
        order = np.argsort(text, kind="stable")
        text, run = text[order], run[order]
        found = []
        for low in range(0, len(offsets) - 1, TEXTS_AT_ONCE):
            high = min(low + TEXTS_AT_ONCE, len(offsets) - 1)
            own = slice(*np.searchsorted(text, (low, high)))
            found.append(both_sketches(text[own] - low, run[own], high - low))
        by_weight, plain = (np.concatenate(parts) for parts in zip(*found))
        odd = np.zeros((len(plain), 64 * len(BITS)), np.uint8)
        odd[:, :PLACES] = plain & np.uint64(1)
        bits.append(np.packbits(odd, axis=1).view(np.int64))
        bands.append(np.concatenate([bands_of(plain), bands_of(by_weight)], axis=1))
        keys[-1][words.counts == 0] = 0
    keys, bands = np.concatenate(keys), np.concatenate(bands)
    empty = (keys == 0).all(axis=1)
    text_key = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())
    text_key = pa.compute.if_else(pa.array(~empty), text_key, pa.scalar(None, pa.binary()))
    own = np.repeat(~empty[:, None], 2 * BANDS, axis=1)
    own[:, BANDS:] &= bands[:, BANDS:] != bands[:, :BANDS]  # each band once
    ends = np.concatenate([[0], np.cumsum(own.sum(axis=1))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[own].view(np.int64)))
    bits = np.concatenate(bits)
    return pa.StructArray.from_arrays([text_key, lists, *(pa.array(bits[:, i]) for i in range(len(BITS)))], [field.name for field in SKETCH])


def _distinct_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs, with keys that differ from text to text, and the text of each."""
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, _, data, offsets in text_blocks(texts):
        text, keys = runs_of(split_words(data, offsets, UNSPACED))
        found.append(keys ^ mixed((text + row + 1).astype(np.uint64)))
        owner.append(text + row)
    keys, first = np.unique(np.concatenate(found), return_index=True)
    return keys, np.concatenate(owner)[first]


def shared_runs(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The Jaccard similarity of the distinct runs of each pair of texts."""
    found, start = [np.zeros(0)], 0
    sizes = np.cumsum([0, *(pa.compute.binary_length(left).to_numpy() + pa.compute.binary_length(right).to_numpy())])
    while start < len(left):
        size = max(1, int(np.searchsorted(sizes, sizes[start] + PAIR_BYTES)) - start)
        a, b = left.slice(start, size), right.slice(start, size)
        start += size
        (keys, of), (others, of_others) = _distinct_runs(a), _distinct_runs(b)
        both = of[np.isin(keys, others, assume_unique=True)]
        both, either = np.bincount(both, minlength=len(a)), np.bincount(np.concatenate([of, of_others]), minlength=len(a))
        found.append(both / np.maximum(either - both, 1))
    return np.concatenate(found)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar enough."""
    left = texts.select(F.col("text_key").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("text_key").alias("b"), F.col("text").alias("b_text"))
    similarity = F.arrow_udf(lambda one, other: pa.array(shared_runs(one, other)), T.DoubleType())
    return pairs.join(right, "b").join(left, "a").where(similarity("a_text", "b_text") >= SIMILARITY).select("a", "b")


def _likely_pairs(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """(a, b): each text b with the likeliest of the drawn texts a that share a band but not its label.

    Texts that were compared before, or whose sketches are too unlike, are not compared.
    """
    labelled = members.join(labels, F.col("text_key") == F.col("node")).select("band", "text_key", "label", "met", *BITS)
    orders = [F.xxhash64("text_key", F.lit(turn * DRAWN + i)) for i in range(DRAWN)]
    drawn = F.transform(F.array(*(F.min(F.struct(order.alias("order"), "text_key", "label", *BITS)) for order in orders)),
                        lambda text: text.dropFields("order"))
    drawn = stored(labelled.groupBy("band").agg(F.array_distinct(drawn).alias("drawn")), "drawn-texts")
    unlike = lambda text: sum((F.bit_count(text[name].bitwiseXOR(F.col(name))) for name in BITS), F.lit(0))
    others = F.transform(
        F.filter("drawn", lambda text: (text["label"] != F.col("label")) & ~F.array_contains("met", text["text_key"])),
        lambda text: F.struct(unlike(text).alias("unlike"), text["text_key"].alias("a")))
    others = F.filter(others, lambda text: text["unlike"] <= MAX_UNLIKE)
    # Of each band the likeliest few, then the likeliest few of all bands.
    nearest = F.slice(F.array_sort(others), 1, COMPARED)
    met = labelled.join(drawn, "band").select(F.col("text_key").alias("b"), nearest.alias("near")).where(F.size("near") > 0)
    near = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, COMPARED)  # of BANDS lists at most
    return met.groupBy("b").agg(near.alias("near")).select("b", F.explode("near.a").alias("a"))


def _counter_of(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(COUNTERS)).astype(np.int64)


def run_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts the runs of each counter occur."""
    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                _, keys, _ = weighted_runs(*runs_of(split_words(data, offsets, UNSPACED)))
                often += np.bincount(_counter_of(keys), minlength=COUNTERS)
        seen = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(often[seen])], ["counter", "texts"])

    often = np.zeros(COUNTERS, np.int64)
    counted = texts.select("text").mapInArrow(count_runs, "counter long, texts long")
    for row in counted.groupBy("counter").agg(F.sum("texts").alias("texts")).collect():  # COUNTERS rows at most
        often[row.counter] = row.texts
    return often


def rarest_runs(texts: pa.Array, often: np.ndarray) -> pa.Array:
    """The number of distinct runs of each text, and the rarest of them, rarest first.

    They are as many as it takes to share one with every near text that is not longer.
    """
    sizes, lengths, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for _, _, data, offsets in text_blocks(texts):
        text, keys, _ = weighted_runs(*runs_of(split_words(data, offsets, UNSPACED)))
        order = np.lexsort((keys, often[_counter_of(keys)], text))
        size = np.bincount(text, minlength=len(offsets) - 1)
        length = np.where(size > 0, size - np.ceil(SIMILARITY * size - 1e-6).astype(np.int64) + 1, 0)
        place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
        sizes.append(size)
        lengths.append(length)
        runs.append(keys[order][place < length[text]])
    ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(runs).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), lists], RAREST.names)


def _unlike(one: str, other: str) -> Column:
    """In how many bits two sketches differ, given what their columns' names begin with."""
    return sum((F.bit_count(F.col(one + name).bitwiseXOR(F.col(other + name))) for name in BITS), F.lit(0))


def _all_near_pairs(texts: DataFrame) -> DataFrame:
    """Every pair (a, b) of texts (text_key, label, BITS, text) with other labels that may be near; a is not longer.

    Near texts share at least SIMILARITY / (1 + SIMILARITY) of the sum of their distinct runs. So the
    first run that they share, rarest first, comes early in both, and enough runs follow it. A pair
    that shares one of the few runs before, too, has met there already and is not made again.
    """
    often = run_counts(texts)
    rarest = F.arrow_udf(lambda batch: rarest_runs(batch, often), RAREST)
    before = lambda run, place: F.struct(place.alias("place"), run.alias("run"), F.slice(
        "r.runs", F.greatest(place - BEFORE, F.lit(0)) + 1, F.least(place, F.lit(BEFORE))).alias("before"))
    runs = texts.select("text_key", "label", rarest("text").alias("r")).select(
        "text_key", "label", "r.size", F.inline(F.transform("r.runs", before)))
    runs = stored(runs, "rarest-runs")

    # Texts of a run's commonest label are joined with those of its other labels only, not with each other.
    labels = runs.groupBy("run", "label").count().groupBy("run").agg(F.max_by("label", "count").alias("common"), F.count("*").alias("labels"))
    runs = stored(runs.join(labels.where("labels > 1").select("run", "common"), "run").withColumn("is_common", F.col("label") == F.col("common")), "shared-runs")
    share = SIMILARITY / (1 + SIMILARITY)
    shorter = runs.where(F.col("place") <= F.col("size") - F.ceil(2 * share * F.col("size") - 1e-6)).select(
        "run", "is_common", *(F.col(name).alias(f"a_{name}") for name in ("label", "size", "place", "before")), F.col("text_key").alias("a"))
    met = F.when(F.col("is_common"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    longer = runs.select("run", F.explode(met).alias("is_common"), "label", "size", "place", "before", F.col("text_key").alias("b"))
    fits = (F.col("a_label") != F.col("label")) & (F.col("a_size") >= SIMILARITY * F.col("size") - 1e-6) & (
        (F.col("a_size") < F.col("size")) | ((F.col("a_size") == F.col("size")) & (F.col("a") < F.col("b"))))
    # The first run that two near texts share has all others that they share behind it, in both.
    left = F.least(F.col("a_size") - F.col("a_place"), F.col("size") - F.col("place"))
    fits = fits & (left >= share * (F.col("a_size") + F.col("size")) - 1e-6)
    pairs = shorter.join(longer, ["run", "is_common"]).where(fits & ~F.arrays_overlap("a_before", "before")).select("a", "b").distinct()
    sketch = {side: texts.select(F.col("text_key").alias(side), *(F.col(name).alias(f"{side}_{name}") for name in BITS)) for side in "ab"}
    return pairs.join(sketch["a"], "a").join(sketch["b"], "b").where(_unlike("a_", "b_") <= MAX_UNLIKE).select("a", "b")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels with those of linked texts made one."""
    of = {side: labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label")) for side in "ab"}
    between = links.join(of["a"], "a").join(of["b"], "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
    merged = component_labels(between).select(F.col("node").alias("label"), F.col("label").alias("new_label"))
    return labels.join(merged, "label", "left").withColumn("label", F.coalesce("new_label", "label")).drop("new_label")


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id) for each row: the least key among the documents that it is connected to.

    Near duplicates of near duplicates are in one class. A document without any has its own key.
    """
    documents = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    sketch = F.arrow_udf(sketch_texts, SKETCH)
    sketched = stored(documents.select("doc", "text_hash", sketch("text").alias("s")).select("doc", "text_hash", "s.*"), "sketches")
    # Of rows with the same words, the one with the least key; one without a key only if no other has any.
    distinct = sketched.where("text_key is not null").groupBy("text_key").agg(
        F.min(F.struct(F.col("doc").isNull().alias("no_doc"), "doc", "text_hash")).alias("least"),
        *(F.first(name).alias(name) for name in ("bands", *BITS)))
    distinct = stored(distinct.select("text_key", "least.doc", "least.text_hash", "bands", *BITS), "distinct-texts")

    # Bands that several texts share, and the texts in them.
    members = distinct.select("text_key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low <> high")
    shared = stored(shared.select("band"), "shared-bands")
    members = stored(possibly_among(members, shared, ["band"]).join(shared, "band"), "band-members")
    needed = distinct.join(members.select("text_key").distinct(), "text_key", "left_semi")
    needed = stored(needed.select(F.col("doc").alias("least_doc"), F.col("text_hash").alias("least_hash"), "text_key"), "candidates")
    same_row = F.col("doc").eqNullSafe(F.col("least_doc")) & (F.col("text_hash") == F.col("least_hash"))
    wanted = needed.select(F.col("least_doc").alias("doc"), F.col("least_hash").alias("text_hash"))
    texts = possibly_among(documents, wanted, ["doc", "text_hash"]).join(needed, same_row).dropDuplicates(["text_key"]).select("text_key", "text")
    texts = stored(texts, "candidate-texts")

    labels = distinct.join(texts.select("text_key"), "text_key", "left_semi")
    labels = stored(labels.select(F.col("text_key").alias("node"), F.col("text_key").alias("label"), F.array().cast("array<binary>").alias("met"), *BITS), "labels")
    for turn in count():
        pairs = stored(_likely_pairs(members, labels, turn), "likely-pairs")
        links = stored(_linked(pairs, texts), "verified-links")
        if links.isEmpty():
            break
        met = pairs.groupBy(F.col("b").alias("node")).agg(F.collect_list("a").alias("now"))  # COMPARED of them
        labels = _merged(labels, links).join(met, "node", "left").select(
            "node", "label", F.when(F.col("now").isNull(), F.col("met")).otherwise(F.concat("met", "now")).alias("met"), *BITS)
        labels = stored(labels, "labels")

    # The rounds only drew from the bands. What is left in bands of several classes is joined exactly.
    sketch = labels.select(F.col("node").alias("text_key"), *BITS)
    labels = labels.select("node", "label")
    labelled = members.join(labels, F.col("text_key") == F.col("node")).select("band", "text_key", "label")
    several = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    unmet = labelled.join(several.select("band"), "band", "left_semi").select("text_key", "label").distinct()
    pairs = stored(_all_near_pairs(stored(texts.join(unmet, "text_key").join(sketch, "text_key"), "unmet-texts")), "near-pairs")
    labels = stored(_merged(labels, stored(_linked(pairs, texts), "verified-links")), "labels")

    in_class = distinct.select("text_key", "doc").join(labels, F.col("text_key") == F.col("node"), "left")
    in_class = stored(in_class.select("text_key", "doc", F.coalesce("label", "text_key").alias("label")), "labelled-texts")
    least = stored(in_class.groupBy("label").agg(F.min("doc").alias("class_id")), "classes")
    classes = stored(in_class.join(least, "label").select("text_key", "class_id"), "text-classes")
    return sketched.select("doc", "text_key").join(classes, "text_key", "left").select(
        F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each class left, the one with the least doc_id.

    Repeated rows, with the same doc_id and text, are one document. Rows without a doc_id stay.
    """
    extra = near_duplicate_classes(documents).where("doc_id <> class_id").select("doc_id").distinct()
    left = documents.join(extra, "doc_id", "left_anti").select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*documents.columns).alias("doc"))
    return left.dropDuplicates(["doc_id", "text_hash"]).select("doc.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of its class of near duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
