"""Properties over generated rows: splits conserve rows, merges are idempotent, numbering is dense."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.operators.filters import split_quarantine
from tidelake.operators.merges import insert_new, newest_per_key, upsert, upsert_newer
from tidelake.operators.windows import equal_tiles

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 4)),
                          st.integers(0, 3)), max_size=25)
SCHEMA = "k int, u int, b int"


def _multiset(df):
    return sorted((tuple((x is None, x or 0) for x in r) for r in df.collect()))


@SETTINGS
@given(rows)
def test_quarantine_split_conserves_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    ok, bad = split_quarantine(df, F.col("u") > F.col("b"), "r")
    assert _multiset(ok.unionByName(bad.drop("quarantine_reason"))) == _multiset(df)


@SETTINGS
@given(rows, rows)
def test_merges_are_idempotent(spark, target_rows, batch_rows):
    target = newest_per_key(spark.createDataFrame(target_rows, SCHEMA), ["k"], "u", None, ["b"])
    batch = spark.createDataFrame(batch_rows, SCHEMA).where("k IS NOT NULL")
    newest = newest_per_key(batch, ["k"], "u", None, ["b"])
    once = upsert_newer(target, newest, "k", "u")
    assert _multiset(upsert_newer(once, newest, "k", "u")) == _multiset(once)
    inserted = insert_new(target, batch, ["k"])
    assert _multiset(insert_new(inserted, batch, ["k"])) == _multiset(inserted)
    deduped = newest_per_key(batch, ["k"], "u", None, ["b"])
    replaced = upsert(target, deduped, ["k"])
    assert _multiset(upsert(replaced, deduped, ["k"])) == _multiset(replaced)


@SETTINGS
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 5))
def test_tiles_have_ntile_sizes(spark, values, n):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    sizes = {r["tile"]: r["count"] for r in equal_tiles(df, [F.col("v").desc(), "id"], n).groupBy("tile").count().collect()}
    q, r = divmod(len(values), n)
    expected = {t: q + (1 if t <= r else 0) for t in range(1, n + 1) if q + (1 if t <= r else 0) > 0}
    assert sizes == expected
