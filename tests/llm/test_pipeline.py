"""Each stage of the corpus pipeline on made-up rows with odd ids, texts and columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy string, component_id long, kept boolean"
STAGES = dict(corpus_pipeline.STAGES)


def _text(seed, words="the river runs over green stones while a bird sings near quiet water and old trees".split(), n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randint(0, 9)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", _text("item", n=20)), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", "web", len(t or ""), "old", 5, True) for i, t in rows], COLUMNS)


def _left(stage, spark, docs, tables):
    result = STAGES[stage](spark, docs, tables)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


@pytest.mark.parametrize("stage", STAGES)
def test_no_documents(spark, frame, tables, stage):
    assert _left(stage, spark, frame([]), tables) == []


def test_near_copies_are_dropped_row_by_row(spark, frame, tables):
    a, b, c, d = map(_text, "abcd")
    near = a.rsplit(" ", 1)[0] + " end"
    docs = frame([(1, a), (5, a), (5, b), (7, c), (7, c), (None, d), (None, near), (None, None), (8, "")])
    left = _left("near_duplicates", spark, docs, tables)
    texts = [text for _, text in left]
    assert sorted(texts, key=str) == sorted([*[t for t in texts if t in (a, near)], b, c, d, None, ""], key=str)
    assert len([t for t in texts if t in (a, near)]) == 1 and (5, b) in left
    assert _left("near_duplicates", spark, frame([(3, a), (1, near), (2, b)]), tables) == [(1, near), (2, b)]


def test_contaminated_rows_are_dropped_row_by_row(spark, frame, tables):
    held = f"{_text('x', n=20)} {_text('item', n=20)}"
    clean = _text("clean")
    docs = frame([(1, held), (1, clean), (None, held), (None, clean), (2, clean), (2, clean), (3, None)])
    assert _left("decontamination", spark, docs, tables) == sorted([(1, clean), (None, clean), (2, clean), (2, clean), (3, None)], key=str)


def test_language_personal_data_and_mixture_keep_rows(spark, frame, tables):
    docs = frame([(i % 9, _text(i)) for i in range(40)] + [(None, _text("none")), (1, None), (2, "12 34")])
    assert len(_left("language", spark, docs, tables)) == 41
    mail = frame([(1, "write to kim@host.org"), (1, "write to nobody"), (None, None)])
    found = STAGES["personal_data"](spark, mail, tables).collect()
    assert sorted((r.text or "", r.n_chars or 0) for r in found) == [("", 0), ("write to [EMAIL]", 16), ("write to nobody", 15)]
    mixed = STAGES["mixture"](spark, docs, tables)
    assert mixed.select("text").distinct().count() <= 43 and mixed.filter(F.col("copy") != "old").count() == 0
    assert "copy" in STAGES["mixture"](spark, docs.drop("copy"), tables).columns
