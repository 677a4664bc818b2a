"""License names and notices against a plain search, word by word."""

import random
import re

from tidelake.llm import license_scan as scan


def words_of(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def searched(text: str | None) -> tuple:
    words = words_of(text)
    places = [(i, label) for name, label in scan.NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    found, best = {label for _, label in places}, 0.0
    labels = set(found)
    for part in re.split(r"\n[ \t\r]*\n", text or ""):
        own = set(words_of(part))
        for label, notice in scan.NOTICES.items():
            for template in (set(words_of(piece)) for piece in [notice, *notice.split("\n\n")]):
                share = len(own & template) / len(template)
                if share >= scan.CONTAINMENT:
                    labels.add(label)
                    best = max(best, share)
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(found), sorted(labels), 1.0 if places else best)


def made_up_texts() -> list[str | None]:
    draw = random.Random(6)
    plain = "the work of this license by a public copy in software é 4 source with notice CC BY mit MIT License gnu general".split()
    texts = [None, "", " ", "CC-BY", "cc by cc by", "MIT\nLicense MIT license", "submit license", "The Apache License.", "ccé by", "MIT LICENSE\x00", "GNU General Public License apache license"]
    for notice in scan.NOTICES.values():
        for cut in (0, 2, 4, 8, 12, 20):
            words = notice.split()
            for _ in range(cut):
                words[draw.randrange(len(words))] = "other"
            lines = " ".join(words).replace(" of ", draw.choice([" of\n", " of\n \n", " of "]))
            texts.append(f"{' '.join(draw.choices(plain, k=9))}\n\n{lines}\n\nend")
    return texts + [" ".join(draw.choices(plain, k=draw.randint(1, 200))) for _ in range(150)]


def results(rows) -> dict:
    return {row.doc_id: (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels, row.score) for row in rows}


def test_findings_equal_a_plain_search(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, labels string")
    found = results(scan.scan_licenses(documents).collect())
    for i, text in enumerate(texts):
        expected = searched(text)
        assert found[i][:-1] == expected[:-1], text
        assert abs(found[i][-1] - expected[-1]) < 1e-9
    assert {label for row in found.values() for label in row[5]} == set(scan.NOTICES)


BSD_HEADER = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""


def test_a_notice_in_its_usual_layout_is_found(spark):
    documents = spark.createDataFrame([(1, BSD_HEADER), (2, BSD_HEADER.replace("\n", "\r\n"))], "doc_id long, text string")
    assert [(row.labels, row.score) for row in scan.scan_licenses(documents).collect()] == [(["bsd"], 1.0)] * 2


def test_rare_words_come_first(spark):
    documents = spark.createDataFrame([(1, "the license the"), (2, "The file"), (3, "the license"), (4, None)], "doc_id long, text string")
    assert scan.rarest_first(documents)[-3:] == ["file", "license", "the"]


def test_empty_table(spark):
    assert scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_of_a_table(spark, small_root):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    for row in scan.licensed_documents(spark, small_root).collect():
        expected = searched(texts.pop(row.doc_id))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (
            *expected[:4], ",".join(expected[4]), ",".join(expected[5]))
    assert not texts
