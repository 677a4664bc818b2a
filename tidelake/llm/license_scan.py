"""License scan: license names in a text, and passages that contain most of a license notice.

Names such as "MIT License" are found as consecutive words. Notices are found by an exact set
similarity join between the paragraphs of all documents and a few templates: each notice, and each
paragraph of a notice that is usually laid out in several. The words of
the templates are ordered by how rare they are in the corpus. A paragraph that has enough of a
template's words must have one of its rarest (prefix filter), enough words at all (length filter),
and enough left after the first shared one (position filter); only then are the words compared.

Everything runs as DataFrame expressions, without a shuffle but for counting the template words.
Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z read as a-z; a
null text has none. Paragraphs are separated by blank lines.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: License names, as words, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The opening sentences of common license notices; a blank line where the usual layout has one.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
              "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n\nRedistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
           "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
CONTAINMENT = 0.8  # share of a template's distinct words that a paragraph needs

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_FOLDED = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLANK_LINE = r"\n[ \t\r]*\n"


def _spaced(text: Column) -> Column:
    """The words of a text, each between single spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _BETWEEN_FOLDED, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _vocabulary(notices: dict[str, str]) -> list[tuple[str, list[str]]]:
    """The label and distinct words of each template: a whole notice, or one of its paragraphs."""
    templates = [(label, part) for label, text in notices.items() for part in dict.fromkeys([text, *re.split(_BLANK_LINE, text)])]
    return [(label, sorted(set(re.findall(r"[a-z0-9]+", part.lower())))) for label, part in templates]


def paragraphs(text: Column) -> Column:
    """The words of each paragraph."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), _BLANK_LINE)
    return F.transform(parts, lambda part: F.split(part, _BETWEEN))


def rarest_first(documents: DataFrame, notices: dict[str, str] = NOTICES, text: str = "text") -> list[str]:
    """The templates' words, ordered by the number of documents that have them, over all documents."""
    words = sorted({word for _, own in _vocabulary(notices) for word in own})
    found = F.array_intersect(F.array(*map(F.lit, words)), F.flatten(paragraphs(F.col(text))))
    counted = documents.select(F.explode(found).alias("word")).groupBy("word").count().collect()  # a row per template word
    often = {row["word"]: row["count"] for row in counted}
    return sorted(words, key=lambda word: (often.get(word, 0), word))


def contained_notices(text: Column, order: list[str], notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> Column:
    """(label, share) for every paragraph and template of which it has at least the share `containment`."""
    rank = {word: i for i, word in enumerate(order)}
    known = F.array(*map(F.lit, order))

    def compared(own: Column) -> Column:
        """own: a paragraph's template words, rarest first."""
        found = []
        for label, words in _vocabulary(notices):
            words = sorted(words, key=rank.__getitem__)
            need = math.ceil(containment * len(words) - 1e-9)
            template, prefix = F.array(*map(F.lit, words)), F.array(*map(F.lit, words[:len(words) - need + 1]))
            first = F.get(F.array_intersect(prefix, own), F.lit(0))
            left = F.least(len(words) - F.array_position(template, first), F.size(own) - F.array_position(own, first)) + 1
            share = F.size(F.array_intersect(template, own)) / F.lit(float(len(words)))
            fits = (F.size(own) >= need) & first.isNotNull() & (left >= need)
            found.append(F.when(fits, F.when(share >= need / len(words), F.struct(F.lit(label).alias("label"), share.alias("share")))))
        return F.array_compact(F.array(*found))

    least = min(math.ceil(containment * len(words) - 1e-9) for _, words in _vocabulary(notices))
    own = F.transform(paragraphs(text), lambda words: F.when(F.size(words) >= least, F.array_intersect(known, words)))
    return F.flatten(F.transform(F.filter(own, lambda words: F.size(words) >= least), compared))


def scan_licenses(documents: DataFrame, order: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add what is found in each text, replacing columns of these names.

    `n_words`, `n_base` (places where a license name stands), `first_word` and `last_word` (where the
    first and last of them begin, or null), `base_labels` and `labels` (sorted arrays; the latter also
    has the licenses of notices found), and `score`: 1 for a name, else the greatest share of a notice.
    """
    order = order or rarest_first(documents, text=text)
    spaced = documents.withColumn("_spaced", _spaced(F.coalesce(F.col(text), F.lit("")))).withColumn(
        "_notices", contained_notices(F.col(text), order))
    place = f" (?=(?:{'|'.join(NAMES)}) )"
    count = F.regexp_count("_spaced", F.lit(f"(?i){place}")).cast("long")
    before_first = F.regexp_extract("_spaced", f"(?is)^(.*?){place}", 1)
    before_last = F.regexp_extract("_spaced", f"(?is)^(.*){place}", 1)
    named = F.array_compact(F.array(*(F.when(F.col("_spaced").rlike(f"(?i) {name} "), label) for name, label in NAMES.items())))
    labels = F.array_union("base_labels", F.transform("_notices", lambda notice: notice["label"]))
    best = F.array_max(F.transform("_notices", lambda notice: notice["share"]))
    return (
        spaced.withColumns({"n_words": F.when(F.col("_spaced") == "  ", 0).otherwise(_spaces(F.col("_spaced")) - 1), "n_base": count})
        .withColumns({
            "first_word": F.when(F.col("n_base") > 0, _spaces(before_first)),
            "last_word": F.when(F.col("n_base") > 0, _spaces(before_last)),
            "base_labels": F.when(F.col("n_base") > 0, F.array_sort(named)).otherwise(F.array().cast("array<string>")),
        })
        .withColumns({
            "labels": F.array_sort(labels),
            "score": F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))),
        })
        .drop("_spaced", "_notices")
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license names, where they stand, and the licenses of notices that it contains."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
