"""The corpus pipeline on small tables. All texts and insults are made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "fe", "ra") for b in ("ran", "stel", "vo", "bum", "lish", "dor", "pek")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, items string"


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with columns whose names clash with those of results, labels and a benchmark."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = {i: prose(i, 60) + (" grobnik fezzwort plomdug" if i % 3 == 0 else "") for i in range(90)}
    long = prose(200, 30_000)
    texts |= {
        100: prose(100, 80),
        101: prose(100, 80) + " again",
        102: prose(102, 50) + " " + prose(900, 14) + " " + prose(103, 50),
        103: "write to ann.lee7@mail.example.com " + prose(104, 50),
        104: "",
        105: None,
        106: long,
        107: long,
    }
    rows = [(i, t, None, "s", None if t is None else len(t), 0.5, "x") for i, t in texts.items()]
    rows += [rows[1], rows[1], (None, prose(105, 40), None, None, None, None, None)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(90)] + [(None, None, None), (1, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", prose(900, 14)), ("b", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def after(spark, tables, n):
    """The documents as the first ``n`` stages leave them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:n]:
        left = stage(spark, docs, tables)
        assert left.schema.names == docs.schema.names
        docs = corpus_pipeline.keep(left, "stage")
    return docs


def test_each_stage_takes_out_its_own_documents(spark, tables):
    clean = {i for i in range(90) if i % 3} | {100, 102, 103, 104, 105, 106}
    rows = after(spark, tables, 4).collect()
    assert sorted((r.doc_id for r in rows), key=str) == sorted((clean - {102}) | {None}, key=str)
    text = {r.doc_id: r.text for r in rows}
    assert "ann.lee7" not in text[103] and "@" in text[103]
    assert all(r.score == 0.5 for r in rows if r.doc_id is not None)
    assert text[1] == prose(1, 60) and text[104] == "" and text[105] is None
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_batches_hold_all_that_is_left(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()}
    assert {1, 100, 103, 104, 105, 106, None} <= packed and not packed & {0, 101, 102, 107}


def test_empty_tables_give_no_batches(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
