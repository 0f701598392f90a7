"""Dropping copies keeps exactly one row of each group, whatever the ids."""

from __future__ import annotations

import pytest

from thalassa.llm.exact_dedup import drop_copies
from thalassa.llm.simhash import drop_near_copies

LONG = " ".join(f"word{i}" for i in range(300))
# Made-up rows: different texts under one id, repeated rows, missing ids, and
# columns with the names that the operators use.
ROWS = [
    (1, "one text", "a"), (1, "quite another text here", "b"),
    (2, "one  text", "c"),
    (3, LONG, "d"), (3, LONG, "e"), (None, LONG, "f"),
    (None, "nobody knows my id", "g"), (None, "nobody\tknows my id", "h"),
    (4, None, "i"), (5, "", "j"),
]


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_one_row_of_each_group_stays(spark, drop):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, row_key string").coalesce(1)
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert sorted(row["row_key"] for row in kept.collect()) == ["a", "b", "d", "g", "i"]
    assert drop(docs.limit(0)).collect() == []


def test_a_row_with_an_id_stays_before_one_without(spark):
    rows = [(None, "same", 1), (9, "same", 2), (7, "same", 3)]
    assert [r["n"] for r in drop_copies(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()] == [3]
