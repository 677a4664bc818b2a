"""Patterns against their definitions, and the field on sentences that it was not trained on."""

import hashlib
import random
import re

import pytest

from tidelake.llm import personal_data as private


def defined(text: str) -> list[tuple[int, int, int]]:
    """Spans by plain leftmost matching of each kind."""
    def luhn(digits):
        values = [int(d) for d in reversed(digits)]
        return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m))


# Made-up data in the forms that the patterns look for.
PARTS = [
    "a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "é@b.cd", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+1 (974) 555-3436", "+49 30 1234567.", "+12", "٣٣", " ", "\n", "word", "-", ".", "%", "12", "7", "a@b..c", "a@b.c@d.e", "5500 0000 0000 0004",
]


def test_patterns_equal_their_definitions():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(1, 8)))
        assert private.pattern_spans(text) == defined(text), text


@pytest.mark.parametrize("text", ["a" * 200_000, "1" * 100_000, "1." * 50_000, "a@" * 50_000, "+1 " * 50_000, "a.b" * 50_000 + "@"])
def test_long_runs_take_linear_time(text):
    private.pattern_spans(text)


def test_field_on_new_sentences():
    """Made-up secrets and numbers in sentences that the labelled table does not hold."""
    draw = random.Random(2)
    field, right, wrong, total = private.train(), 0, 0, 0
    plain = "people walk along the river in 2021 and it was version 3 of 12 with trees by house 4b".split()
    texts, gold = [], []
    for i in range(400):
        before, after = " ".join(draw.choices(plain, k=6)), " ".join(draw.choices(plain, k=4))
        secret = "".join(draw.choices("0123456789abcdef", k=draw.choice([18, 32, 40])))
        number = str(draw.randint(10**12, 10**16))
        marked, lead = [(secret, f'{before} token = "'), (secret, f"{before} password="), (number, f"{before} account "), ("", before)][i % 4]
        texts.append(f"{lead}{marked} {after}")
        gold.append({(len(lead), len(lead) + len(marked))} if marked else set())
    found = private.field_spans(private.pa.array(texts), field)
    for row, spans in enumerate(gold):
        own = {(start, end) for start, _, end in found.get(row, ())}
        right, wrong, total = right + len(own & spans), wrong + len(own - spans), total + len(spans)
    assert right >= 0.95 * total and wrong <= 0.02 * total


def test_best_paths_equal_trying_every_path():
    from itertools import product

    draw = private.np.random.default_rng(4)
    field = private.Field(private.np.zeros(1, private.np.uint64))
    field.steps = draw.normal(size=field.steps.shape)
    sizes = private.np.array([1, 5, 3, 1, 6, 2])
    first = private.np.cumsum(sizes) - sizes
    scores = draw.normal(size=(sizes.sum(), len(private.LABELS)))
    labels = field.best_paths(scores, first, sizes)
    for start, size in zip(first, sizes):
        def score(path):
            return sum(scores[start + i, label] for i, label in enumerate(path)) + sum(field.steps[a, b] for a, b in zip(path, path[1:]))
        assert tuple(labels[start:start + size]) == max(product(range(len(private.LABELS)), repeat=int(size)), key=score)


def test_every_document_of_a_table(spark, small_root):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    found = private.documents_with_personal_data(spark, small_root).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = defined(texts[row.doc_id])
        written = [f"{private.PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(span[1] == kind for span in spans) for kind in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row.spans.split(","))
