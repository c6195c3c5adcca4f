"""Each stage of the corpus pipeline on documents that the tests make up, some of which share an id or are repeated."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeilnorst") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def run(spark, stage, folder, texts):
    docs = spark.createDataFrame([(i, text, "en", None, 0, "x") for i, text in texts], SCHEMA)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_rows_that_share_an_id_are_judged_one_by_one(spark, folder):
    texts = [(1, prose(1)), (1, "junk"), (None, prose(2)), (None, None), (2, prose(3)), (2, prose(3))]
    expected = sorted([row for row in texts if row[1] and row[1] != "junk"], key=str)
    assert run(spark, pipeline.quality_rules, folder, texts) == expected


def test_one_of_the_near_duplicates_stays(spark, folder):
    near = prose(4, 400)
    texts = [(5, near + " more"), (4, near), (4, near), (4, prose(5)), (None, prose(6)), (None, prose(6)), (7, prose(4, 399))]
    expected = sorted([(4, near), (4, prose(5)), (None, prose(6))], key=str)
    assert run(spark, pipeline.near_duplicates, folder, texts) == expected


def test_shared_lines_stay_in_one_document(spark, folder):
    line = "a line that several of the documents hold"
    texts = [(i, f"{i}\n{line}") for i in range(4)]
    assert run(spark, pipeline.line_dedup, folder, texts) == [(0, "0"), (1, "1"), (2, "2"), (3, f"3\n{line}")]


def test_cuts_leave_whole_characters_and_those_that_the_author_wrote(spark, folder):
    shared = "é" * 30 + prose(7)
    # The last byte of ĩ is that of é, so it goes with the passage, and the first byte is not left alone.
    texts = [(1, "� " + shared), (2, "�ĩ" + shared[1:] + "�")]
    assert run(spark, pipeline.repeated_passages, folder, texts) == [texts[0], (2, "��")]


def test_all_stages_together(spark, vocabulary, folder):
    docs = [(i, prose(i), "en", None, 0, "x") for i in range(10)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in packed.collect()) == list(range(10))
    assert packed.select("sequence_id").distinct().count() == 1
