import re
from collections import Counter

import pytest

from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tillbook.llm.sharding import (
    assign_shards,
    build_slot_table,
    slot_permutation,
    shard_names,
    write_shards,
)


def test_slots_are_assigned_round_robin_by_shard_preference():
    shards, shard_by_slot = ["b", "c", "a"], {}
    preferences = {shard: list(slot_permutation(shard, 31)) for shard in shards}
    assert all(
        sorted(permutation) == list(range(31)) for permutation in preferences.values()
    )
    for i in range(31):
        shard = "abc"[i % 3]
        shard_by_slot[
            min(set(range(31)) - shard_by_slot.keys(), key=preferences[shard].index)
        ] = shard
    assert build_slot_table(shards, 31) == [shard_by_slot[slot] for slot in range(31)]


def test_shard_slot_counts_differ_by_at_most_one():
    assert set(Counter(build_slot_table(shard_names(64))).values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    shards = shard_names(64)
    reassigned = [
        old
        for old, new in zip(build_slot_table(shards), build_slot_table(shards[1:]))
        if old not in (new, shards[0])
    ]
    assert len(reassigned) < 0.01 * 65_537


@pytest.mark.parametrize(
    "shards, n_slots",
    [(["a"], 9), (["a"], 1), ([], 7), (["a", "a"], 7), (list("abc"), 2)],
)
def test_build_slot_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, n_slots)


def test_assign_shards_matches_slot_table_without_python_udf_or_shuffle(spark):
    shards = ["a,b", "é", "c"]
    sharded_df = assign_shards(
        spark.range(3000).selectExpr("id AS doc_id", "1 AS shard", "2 AS slot"),
        shards,
        n_slots=101,
    )
    assert not re.search(
        "Python|Arrow|hashpartitioning",
        sharded_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = collect_sorted_tuples(sharded_df)
    slot_table = build_slot_table(shards, 101)
    assert len(rows) == 3000 and all(
        slot_table[slot] == shard for _, slot, shard in rows
    )
    assert min(Counter(shard for *_, shard in rows).values()) > 850


def test_edge_case_rows_round_trip_unchanged(spark, tmp_path):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    written_df = write_shards(
        docs_df, str(tmp_path / "shards"), shard_names(4), n_slots=401
    )
    assert collect_sorted_tuples(
        written_df.drop("slot", "shard")
    ) == collect_sorted_tuples(docs_df)
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(
        create_documents_df(spark, []),
        str(tmp_path / "shards"),
        shard_names(4),
        n_slots=401,
    ).isEmpty()
