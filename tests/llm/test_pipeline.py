"""What each stage of the corpus pipeline returns, on made-up documents."""

import pytest

import corpus_pipeline as pipeline

LONG = " ".join(f"word{i}" for i in range(80))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, LONG, "a"), (2, LONG + " end", "a"), (3, "one line of five words\nand its own line", "b"),
        (4, "one line of five words", "b"), (5, "one line of five words\nother own line", None), (6, None, "a"), (7, "", "a"), (7, "", "a"),
    ]
    return spark.createDataFrame([(*r, 5 * r[0], r[0], r[0], -1) for r in rows],
                                 "doc_id long, text string, source string, size int, copies int, lines_removed int, target int")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repeated_lines_go_and_own_columns_stay(spark, docs):
    got = pipeline.remove_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert {k: (r.text, r.lines_removed) for k, r in by_id(got).items()} == {
        1: (LONG, 1), 2: (LONG + " end", 2), 3: ("one line of five words\nand its own line", 3), 5: ("other own line", 5), 6: (None, 6), 7: ("", 7),
    }


def test_one_of_each_group_stays(spark, docs):
    got = pipeline.remove_similar_documents(spark, docs, "")
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 5, 6, 7, 7]


def test_mix_repeats_whole_rows(spark, docs):
    got = pipeline.mix_sources(spark, docs, "").collect()
    assert {r.doc_id for r in got} >= {5} and all((r.size, r.copies, r.target) == (5 * r.doc_id, r.doc_id, -1) for r in got)


def test_packing_places_every_piece(spark, docs):
    got = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in got} == {1, 2, 3, 4, 5, 6, 7} and all(r.offset + r.length <= 2048 for r in got)


def test_empty_documents(spark, docs):
    none = docs.limit(0)
    for name, stage in pipeline.STAGES[1:]:
        assert stage(spark, none, "").count() == 0, name
