import re
from collections import Counter

import pytest

from almoner.llm import jobs, sharding
from almoner.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_rows
from tests.support import assert_same_rows, get_query_plan, collect_sorted_tuples


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(64))
    assert set(slot_counts) == set(range(64)) and set(slot_counts.values()) == {
        1024,
        1025,
    }


def test_lookup_table_matches_reference_maglev_algorithm():
    def build_preference_list(shard):
        offset = sharding._hash("first", shard)
        step = sharding._hash("step", shard) % 100 + 1
        return [(offset + rank * step) % 101 for rank in range(101)]

    shard_by_slot = {}
    for i in range(101):
        shard_by_slot[
            next(
                slot
                for slot in build_preference_list(i % 7)
                if slot not in shard_by_slot
            )
        ] = (i % 7)
    assert build_lookup_table(7, 101) == [shard_by_slot[slot] for slot in range(101)]


@pytest.mark.parametrize("shards", [range(65), set(range(64)) - {17}])
def test_adding_or_removing_shard_remaps_few_slots_between_other_shards(shards):
    common_shards = set(range(64)) & set(shards)
    assignment_pairs = zip(build_lookup_table(64), build_lookup_table(list(shards)))
    assert (
        sum(old != new and {old, new} <= common_shards for old, new in assignment_pairs)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "n_slots"), [(4, 100), (0, 101), (200, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, n_slots)


def test_edge_case_rows_are_sharded_by_key_without_shuffle(odd_documents):
    sharded_df = assign_shards(odd_documents, shards=5, n_slots=101)
    assert sharded_df.columns == odd_documents.columns
    assert "BroadcastHashJoin" in get_query_plan(sharded_df)
    assert not re.search(
        "Python|Arrow|hashpartitioning|RDD", get_query_plan(sharded_df)
    )
    rows = collect_sorted_tuples(sharded_df, "doc_id", "slot", "shard")
    lookup_table = build_lookup_table(5, 101)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and len(set(rows)) == len(
        {row[0] for row in rows}
    )
    assert all(lookup_table[slot] == shard for _, slot, shard in rows)


def test_write_shards_handles_empty_input(no_documents, tmp_path):
    assert write_shards(assign_shards(no_documents), str(tmp_path / "shards")).isEmpty()


def test_job_writes_every_document_to_its_shard_partition(spark, sample, tmp_path):
    sharded_df = jobs.shard_documents(spark, sample, tmp_path)
    assert_same_rows(
        collect_sorted_tuples(sharded_df.drop("slot", "shard")),
        read_rows(sample, "documents"),
    )
    lookup_table = build_lookup_table(64)
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_sorted_tuples(sharded_df, "slot", "shard")
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 64
