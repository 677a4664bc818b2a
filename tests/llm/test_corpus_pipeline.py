"""The stages on a table with planted cases, and on odd and empty ones."""

import os

import corpus_pipeline as pipeline
from tidelake.llm import bpe, decontamination, near_duplicates, personal_data


def write_tables(spark, folder, rows, like):
    spark.read.parquet(f"{like}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    labels = spark.createDataFrame([(row[0], 1, 0) for row in rows if row[0] < 100], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")


def test_planted_cases(spark, small_root, tmp_path):
    """Clean documents of the table, and made-up copies, passages and addresses among them."""
    plain = spark.read.parquet(f"{small_root}/documents.parquet").join(
        spark.read.parquet(f"{small_root}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id").where("n_chars > 1500").orderBy("doc_id")
    texts = [row.text for row in plain.select("text").distinct().orderBy("text").limit(12).collect()]
    passage = spark.read.parquet(f"{small_root}/benchmark.parquet").where("length(text) > 150").first().text
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "b", 0), (101, f"{texts[1]} jo@mail.example.com", None, None, None), (102, "too short", "en", "a", 9)]
    rows += [(103, None, None, None, None), (104, f"{' '.join(f'own{i}' for i in range(99))} {passage}", "en", "a", 1)]
    root = os.path.join(tmp_path, "tables")
    write_tables(spark, root, rows, small_root)
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, root)
        seen[name] = {row.doc_id: row for row in docs.collect()}
        if name != "token ids":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert not {102, 103} & set(seen["quality rules"]) and {100, 101, 0, 1} <= set(seen["quality rules"])
    assert not {100, 101} & set(seen["near duplicates"]) and {0, 1} <= set(seen["near duplicates"])
    assert all(passage[20:90] not in row.text and row.n_chars == len(row.text) for row in seen["benchmark decontamination"].values())
    ranks = bpe.read_ranks(bpe.read_rank_file())
    for doc_id, row in seen["token ids"].items():
        decoded = bpe.decoded_bytes(bpe.pa.array([row.token_ids], bpe.pa.list_(bpe.pa.int32())), ranks)[0].as_py()
        assert decoded.decode() == seen["personal data"][doc_id].text


def test_whole_run_and_empty_table(spark, small_root, tmp_path):
    result = pipeline.run(spark, small_root)
    assert 0 < result.count() < spark.read.parquet(f"{small_root}/documents.parquet").count()
    root = os.path.join(tmp_path, "empty")
    write_tables(spark, root, [], small_root)
    assert pipeline.run(spark, root).count() == 0


def test_a_task_needs_one_python_worker_at_most(spark, small_root):
    """Workers outlive their stage, so each one more would hold the next stage's vocabulary, too."""
    docs = spark.createDataFrame([(1, "some words", "en", "a", 10)], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (pipeline.benchmark, pipeline.personal, pipeline.tokens):
        plan = stage(spark, docs, small_root)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") <= 1, stage.__name__


def test_columns_named_like_working_columns_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, "a", "b", "c", 1, f"{text} mail me@example.org", 5), (7, "a", "b", "c", 2, None, 6)]  # made-up address
    documents = spark.createDataFrame(rows, "n_words int, items string, hits string, _text string, doc_id long, text string, spans int")
    benchmark = spark.createDataFrame([("q", " ".join(f"w{i}" for i in range(12)))], "item_id string, text string")
    cleaned = near_duplicates.without_near_duplicates(documents)
    cleaned = personal_data.without_personal_data(decontamination.without_passages(cleaned, benchmark))
    assert cleaned.columns == documents.columns
    rest = " ".join(f"w{i}" for i in range(12, 30))
    found = [tuple(row) for row in cleaned.orderBy("doc_id").collect()]
    assert [row[:5] + row[6:] for row in found] == [row[:5] + row[6:] for row in rows]
    assert found[0][5].strip() == f"{rest} mail [EMAIL]" and found[1][5] is None
