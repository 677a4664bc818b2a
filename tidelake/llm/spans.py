"""Cut or replace parts of texts, given as character ranges."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = "struct<start:int,end:int>"


def _replaced(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, done = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= done:
            parts += [text[done:span["start"]], span.get("fill") or ""]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def replace_spans(text: Column, spans: Column) -> Column:
    """The text without the characters of each span, or with the span's `fill` in their place.

    A span has start and end (exclusive) and may have fill. Of overlapping spans the first one's
    fill stands for all. Null texts stay null; null or empty span lists leave the text as it is.
    """
    @F.arrow_udf(T.StringType())
    def replaced(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array(map(_replaced, texts.to_pylist(), lists.to_pylist()), pa.string())

    return replaced(text, spans)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """The fields of the column `doc` as columns of their own, with another `text`."""
    names = documents.schema["doc"].dataType.names
    return documents.select(*((text if name == "text" else F.col("doc")[name]).alias(name) for name in names))
