"""Classes of near duplicates against a comparison of all pairs of a small made-up corpus."""

import random
import re
from itertools import count, islice

import pyarrow as pa

from tidelake.llm import near_duplicates as near
from tidelake.llm.components import component_labels


def runs(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def compared(texts: dict[int, str | None]) -> dict[int, int]:
    """The least id of each document's class, from every pair."""
    of, label = {i: runs(text) for i, text in texts.items()}, {i: i for i in texts}
    pairs = [(a, b) for a in of for b in of if a < b and of[a] and of[b] and len(of[a] & of[b]) >= 0.8 * len(of[a] | of[b])]
    for _ in texts:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            break
    return label


def made_up_corpus() -> dict[int, str | None]:
    draw = random.Random(11)
    vocabulary = [f"word{i}" for i in range(3000)]
    texts: list[str | None] = [None, "", " \n", None, "one", "one", "one two", "one two three four", "one  two\nthree four"]
    for size in (6, 30, 150, 700):
        for _ in range(12):
            words = draw.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for edits in draw.choices(range(0, 6), k=draw.randint(0, 6)):
                copy = list(words)
                for _ in range(edits):
                    copy[draw.randrange(size)] = draw.choice(vocabulary)
                texts.append(" ".join(copy))
    base = draw.choices(vocabulary, k=200)  # a chain in which each text is near the next one only
    for step in range(40):
        base = [*base[5:], *draw.choices(vocabulary, k=5)]
        texts.append(" ".join(base))
    passage = " ".join(draw.choices(vocabulary, k=100))  # shared, but not enough to be near
    texts += [f"{passage} {' '.join(draw.choices(vocabulary, k=60))}" for _ in range(60)]
    texts += [texts[20]] * 50
    draw.shuffle(texts)
    return dict(enumerate(texts))


def test_classes_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_corpus()
    documents = spark.createDataFrame([(i, text, i) for i, text in texts.items()], "doc_id long, text string, class_id long")
    found = near.near_duplicate_classes(documents).collect()
    assert len(found) == len(texts)
    assert {row.doc_id: row.class_id for row in found} == compared(texts)
    kept = near.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(compared(texts).values()))


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, long), (1, long), (2, long), (None, "other words here"), (None, None), (3, None), (1, "another text")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert near.near_duplicate_classes(documents).count() == len(rows)
    kept = sorted(((row.doc_id or 0), row.text or "") for row in near.without_near_duplicates(documents).collect())
    assert kept == [(0, ""), (0, "other words here"), (1, "another text"), (1, long), (3, "")]


def test_a_copy_without_an_id_leaves_the_others_in_their_class(spark):
    words = [f"w{i}" for i in range(200)]
    text, near_text = " ".join(words), " ".join([*words[:-1], "other"])
    lone, near_lone = " ".join(f"v{i}" for i in range(200)), " ".join(f"v{i}" for i in range(199))
    rows = [(None, text), (4, text), (3, text), (2, near_text), (5, near_text), (None, lone), (9, near_lone)]
    found = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.class_id) for row in found) == [(0, 2), (0, 9), (2, 2), (3, 2), (4, 2), (5, 2), (9, 9)]


def test_a_pair_among_many_texts_just_under_the_threshold_is_found(spark):
    new = (f"w{i}" for i in count())
    take = lambda words: list(islice(new, words))
    common, pair = take(244), take(3)
    texts = [common + take(32) for _ in range(250)] + [common + pair + take(29) for _ in range(2)]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near.near_duplicate_classes(documents).collect()}
    assert found == {i: i for i in range(251)} | {251: 250}


def test_rows_without_a_wanted_key_are_left_out_before_a_join(spark):
    rows = spark.range(100_000).selectExpr("if(id = 0, null, id) AS doc", "id % 7 AS text_hash")
    wanted = rows.where("doc is null or doc % 1000 = 1")
    left = near.possibly_among(rows, wanted, ["doc", "text_hash"])
    assert wanted.exceptAll(left).isEmpty()
    assert left.count() <= 2 * wanted.count()
    assert near.possibly_among(rows, wanted.limit(0), ["doc", "text_hash"]).isEmpty()


def test_only_texts_that_may_have_near_ones_are_moved(spark, monkeypatch):
    """Made-up texts: two are near each other, and the others have no word in common."""
    texts = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(300)]
    texts.append(texts[0] + " more")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    filtered, find = [], near.possibly_among
    monkeypatch.setattr(near, "possibly_among", lambda *given: filtered.append(find(*given)) or filtered[-1])
    classes = {row.doc_id: row.class_id for row in near.near_duplicate_classes(documents).collect()}
    assert classes == {i: 0 if i == 300 else i for i in range(301)}
    moved = [frame.count() for frame in filtered if "text" in frame.columns]
    assert len(moved) == 1 and moved[0] <= 4


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicate_classes(documents).count() == 0
    assert near.without_near_duplicates(documents).count() == 0


def test_sketches_estimate_the_probability_jaccard():
    shared, own = [f"s{i}" for i in range(300)], [f"o{i}" for i in range(100)]
    texts = pa.array([" ".join(shared), " ".join(shared + own)])
    agree = 0
    for _, _, data, offsets in near.text_blocks(texts):
        one, other = near.sketches(*near.runs_of(near.split_words(data, offsets, near.UNSPACED)), 2)
        agree = (one == other).mean()
    assert abs(agree - 296 / 396) < 0.12


def test_texts_that_repeat_a_line_share_bands_with_those_that_do_not():
    words = [f"w{i}" for i in range(520)]
    texts = pa.array([" ".join(words), " ".join(words + words[-20:] * 100), None, " ".join(words[:300])])
    assert near.shared_runs(texts[:1], texts[1:2])[0] > 0.95
    one, other, none, _ = near.sketch_texts(texts).to_pylist()
    assert len(set(one["bands"]) & set(other["bands"])) > near.BANDS / 2
    assert sum((one[name] ^ other[name]).bit_count() for name in near.BITS) <= near.MAX_UNLIKE
    assert len(one["bands"]) == near.BANDS and len(set(other["bands"])) == len(other["bands"]) and none["bands"] == []


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 90)] + [(200, i) for i in range(201, 260)] + [(300, 300), (None, 5), (7, 7), (301, 300), (300, 301)]
    labels = {row.node: row.label for row in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert labels == {i: 1 for i in range(1, 91)} | {i: 200 for i in range(200, 260)} | {300: 300, 301: 300}


def test_sketches_hold_the_earliest_arrivals_and_take_few_steps(monkeypatch):
    """Against one arrival at a time, for texts without runs, with one, with repeated and with many."""
    draw = random.Random(5)
    sizes, repeated = [0, 1, 3, 0, 400], near.PLACES // 2
    text = near.np.repeat(near.np.arange(len(sizes)), sizes)
    keys = near.np.array([draw.getrandbits(64) for _ in text], near.np.uint64)
    weight = near.np.array([repeated if i == 2 else 1 for i in range(len(text))])
    expected = near.np.zeros((len(sizes), near.PLACES), near.np.uint64)
    earliest = near.np.full(expected.shape, near.np.inf)
    for owner, key, often in zip(text, keys, weight):
        time, step = 0.0, 0
        while time < earliest[owner].max():
            step += 1
            bits = int(near.mixed(near.mixed(near.np.array([(int(key) + step * near.FACTOR) % (1 << 64)], near.np.uint64)))[0])
            time -= near.np.log(((bits >> 11) + 0.5) * 2.0 ** -53) / often
            place = (bits & 2047) * near.PLACES >> 11
            if time < earliest[owner, place]:
                earliest[owner, place], expected[owner, place] = time, key
    steps, spread = [], near.mixed
    monkeypatch.setattr(near, "mixed", lambda values: steps.append(1) or spread(values))
    assert (near.first_arrivals(text, keys, weight, len(sizes)) == expected).all()
    assert len(steps) < 100
