"""Stages of the corpus pipeline on small made-up tables with null and repeated ids."""

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
THIRD = " ".join(f"third{i}" for i in range(60))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(None, PROSE, "a"), (5, PROSE + " end", "a"), (1, PROSE, "a"), (1, PROSE, "a"), (5, OTHER, "a")]
    rows += [(None, THIRD, "a"), (None, THIRD, "a"), (7, None, "a"), (7, None, "a"), (None, "", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows).repartition(3), "").collect()
    expected = [(1, PROSE), (5, OTHER), (None, THIRD), (7, None), (7, None), (None, "")]
    assert sorted(((x["doc_id"], x["text"]) for x in kept), key=str) == sorted(expected, key=str)


def test_each_row_gets_its_own_copies(spark):
    # 40 rows a source with 10 words each: weights 1, 2 and 3 share 1,200 words as 200, 400 and 600.
    rows = [(None if i % 2 else 7, " ".join([f"{source}{i}"] * 10), source) for source in "abc" for i in range(40)]
    mixed = corpus_pipeline.mix_to_weights(spark, table(spark, rows).repartition(3), "").collect()
    assert Counter(x["source"] for x in mixed) == {"a": 20, "b": 40, "c": 60}
    copies = Counter((x["doc_id"], x["text"]) for x in mixed)
    assert max(copies.values()) <= 2 and {i for i, _ in copies} == {None, 7}


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_labels_that_tell_nothing_reject_nothing(spark, tmp_path, labels):
    docs = table(spark, [(1, PROSE, "a"), (2, None, "a"), (None, "", "b")])
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3
