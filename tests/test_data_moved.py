"""Check that each step keeps shuffle and write volume bounded on large inputs.

All donors, names and hashes are synthetic test data.
"""

import json
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from almoner.donations.facts import FACT_SCHEMA, classify_donations
from almoner.operators import blocking, joins, merges
from almoner.operators.edit_distance import EditIndex
from almoner.operators.frames import materialize
from almoner.operators.joins import frequent_key_lookup
from almoner.operators.merges import flag_duplicates
from almoner.operators.trigram_similarity import find_similar_texts
from almoner.organizations.targets import collect_targets_with_usage
from almoner.plans.comparison import find_diverging_facts
from almoner.session import temporarily
from almoner.sources.store import Store
from almoner.sources.tables import SCHEMAS
from almoner.staging.loads import flag_invalid_donations
from almoner.streaming.donations import FactLinker
from almoner.streaming.replay import replay_as_stream
from tests.support import bytes_moved, rows_moved, collect_sorted_tuples


@pytest.fixture
def shuffling(spark, monkeypatch):
    """Lower the size thresholds so that only tables of a few rows can be broadcast."""
    monkeypatch.setattr(joins, "SKEW_FREE_BYTES", 1_000)
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "600"}):
        yield


def words(count, alphabet="abcdefghijklm", length=14):
    rng = random.Random(count)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_edit_distance_search_shuffles_only_shared_blocks(
    spark, frame, shuffling, tmp_path
):
    names = words(500)
    unmatched_names = words(1000, "nopqrstuvwxyz")
    index = EditIndex.build(frame("text STRING", zip(names)), max_edits=2)
    queries_df = frame(
        "text STRING, edits INT",
        [(text, 2) for text in [names[0][1:], *unmatched_names]],
    )
    with rows_moved(spark, tmp_path / "log") as metrics:
        assert collect_sorted_tuples(index.search(queries_df)) == [
            (names[0][1:], names[0], 1)
        ]
    assert metrics["shuffled"] < 4 * len(unmatched_names)


@pytest.fixture
def donations(frame):
    """Return one donation per pair of 60 donors and 50 targets, with 600,000 bytes of hashes."""
    rows = [
        {"id": i, "contact_id": i % 60, "target": f"T{i // 60}", "md5_hash": digest}
        for i, digest in enumerate(words(3000, "0123456789abcdef", 200))
    ]
    return frame(SCHEMAS["staged_donations"], rows)


@pytest.fixture
def live(frame):
    person_map = [(i, 100 + i, f"{i}@example.org") for i in range(60)]
    return {
        "person_map": frame(
            "entity_id BIGINT, person_id BIGINT, primary_email STRING", person_map
        ),
        "registry": frame("id BIGINT", zip(range(100, 160))),
        "org_catalog": frame(
            "id BIGINT, name STRING", [(i, f"Org {i}") for i in range(50)]
        ),
    }


@pytest.fixture
def target_map(frame):
    return frame("target_key STRING, org_id BIGINT", [(f"t{i}", i) for i in range(50)])


def test_comparing_runs_shuffles_only_donations_that_differ(
    spark, donations, live, target_map, shuffling, tmp_path
):
    live["facts"] = donations.select("id")
    default_run = SimpleNamespace(live=live, staging={"target_map": target_map})
    exact_run = SimpleNamespace(
        live=live | {"person_map": live["person_map"].filter("entity_id <> 7")},
        staging={"target_map": target_map.replace(3, 4, "org_id")},
    )
    with rows_moved(spark, tmp_path / "log") as metrics:
        actual = collect_sorted_tuples(
            find_diverging_facts(donations, default_run, exact_run), "id"
        )
    assert sorted(actual) == [(i,) for i in range(3000) if i % 60 == 7 or i // 60 == 3]
    assert metrics["shuffled"] < 3000


@pytest.fixture
def judge(frame, donations, target_map):
    """Return a function that classifies the donations into outcome counts and unloaded rows."""
    donors_df = frame("id BIGINT", zip(range(60)))
    currencies_df = frame("code STRING", [("GBP",)])

    def classify(live_tables):
        rows, _ = classify_donations(
            live_tables, donations, donors_df, target_map, currencies_df, "UTC", False
        )
        outcome_expr = "IF(destination = 'unloaded_donations', reason, destination)"
        rows = collect_sorted_tuples(rows, *donations.columns, outcome_expr)
        unloaded_rows = [
            row[:-1] for row in rows if row[-1] not in ("facts", "already_loaded")
        ]
        return Counter(row[-1] for row in rows), unloaded_rows

    return classify


def test_loaded_donations_are_not_linked_again(
    spark, frame, donations, live, judge, shuffling, tmp_path
):
    facts = [{"id": 1, "currency_code": "GBP"}, *({"id": i} for i in range(2, 3000))]
    with bytes_moved(spark, tmp_path / "log") as metrics:
        outcome_counts, unloaded_rows = judge(
            live | {"facts": frame(FACT_SCHEMA, facts)}
        )
    assert outcome_counts == {"facts": 1, "id_taken": 1, "already_loaded": 2998}
    assert unloaded_rows == collect_sorted_tuples(donations.filter("id = 1"))
    assert metrics["shuffled"] < 1.5 * 600_000


def test_rows_with_hot_keys_are_not_shuffled(spark, frame, shuffling, tmp_path):
    keys = words(2000)
    lookup_df = frame(
        "key STRING, value INT", [(key, i) for i, key in enumerate([keys[0], *keys])]
    )
    join_keys = [keys[0], None, "absent"] * 3000 + [*keys[:9], "rare"]
    df = frame("id INT, key STRING", enumerate(join_keys))
    expected = collect_sorted_tuples(df.join(lookup_df, "key", "left"))
    low_threshold = temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"})
    with low_threshold, rows_moved(spark, tmp_path / "log") as metrics:
        assert (
            collect_sorted_tuples(frequent_key_lookup(df, lookup_df, "key", df))
            == expected
        )
    assert metrics["shuffled"] < 3000


@pytest.mark.parametrize("bits", [merges.SHORT_HASH_BITS, 16])
def test_flag_duplicates_shuffles_only_texts_that_share_a_hash(
    spark, frame, shuffling, tmp_path, monkeypatch, bits
):
    monkeypatch.setattr(merges, "SHORT_HASH_BITS", bits)
    texts = words(3000, length=200)
    df = frame(
        "id INT, text STRING", enumerate([*texts, texts[5], None, None, texts[5]])
    )
    with bytes_moved(spark, tmp_path / "log") as metrics:
        flagged_rows = collect_sorted_tuples(
            flag_duplicates(df, "text", "id"), "id", "repeated"
        )
    assert sorted(flagged_rows) == [(i, i in (3000, 3003)) for i in range(3004)]
    assert metrics["shuffled"] < 600_000 / 4


def test_targets_in_use_are_found_without_shuffling_donations(
    spark, frame, donations, shuffling, tmp_path
):
    donations_df = donations.filter("target <> 'T3' OR contact_id = 0")
    with rows_moved(spark, tmp_path / "log") as metrics:
        targets_df = collect_targets_with_usage(
            donations_df, frame("id BIGINT", zip(range(1, 60)))
        )
        actual = collect_sorted_tuples(targets_df, "donations", "in_use")
    assert Counter(actual) == {(60, True): 49, (1, False): 1}
    assert metrics["shuffled"] < 1000


def test_similarity_search_does_not_shuffle_text_per_rare_trigram_pair(
    spark, frame, shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocking, "ENTRIES_PER_BLOCK", 6)
    texts = words(1000, "abcdefgh", 26)
    texts_df = frame("text STRING", zip(texts))
    with rows_moved(spark, tmp_path / "log") as metrics:
        actual = collect_sorted_tuples(find_similar_texts(texts_df, texts_df, 0.75))
    assert sorted(actual) == [(text, text, 1.0) for text in sorted(texts)]
    assert metrics["shuffled"] < 35 * len(texts)


def test_hex_digests_are_written_compressed(spark, donations, tmp_path):
    with bytes_moved(spark, tmp_path / "log") as metrics:
        df = materialize(donations).selectExpr("*", "'donations' AS destination")
        with Store(spark, tmp_path / "store").transaction() as stored_tables:
            stored_tables.route(df, {"donations": donations.columns})
    assert collect_sorted_tuples(stored_tables["donations"]) == collect_sorted_tuples(
        donations
    )
    assert metrics["written"] < 2 * 0.7 * 600_000


def test_streamed_donations_with_hot_target_are_not_shuffled(
    spark, frame, shuffling, tmp_path
):
    names = words(3000)
    digests = words(5000, "0123456789abcdef", 2000)
    rows = [{"target": name} for name in names]
    rows += [{"target": names[0], "md5_hash": digest} for digest in digests]
    rows = [{"id": i, "contact_id": 1, **row} for i, row in enumerate(rows)]
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        linker = FactLinker.of(
            frame("id BIGINT, email_key STRING", [(1, "a@example.org")]),
            frame(SCHEMAS["addresses"], [("a@example.org", 9)]),
            frame(SCHEMAS["org_catalog"], enumerate(names)),
        )
        incoming_df = frame(SCHEMAS["staged_donations"], rows)
        store = Store(spark, tmp_path / "out")
        with bytes_moved(spark, tmp_path / "log") as metrics:
            stored_tables = replay_as_stream(
                incoming_df, "id", store, linker.append_facts, deliveries=1
            )
    facts = collect_sorted_tuples(
        stored_tables["facts"], "id", "person_id", "organization_id"
    )
    assert sorted(facts) == [(i, 9, i if i < 3000 else 0) for i in range(8000)]
    assert metrics["shuffled"] < sum(map(len, digests)) / 2


def test_validation_does_not_shuffle_valid_donations(
    spark, frame, donations, shuffling, tmp_path
):
    people_df = frame("id BIGINT", zip(range(1, 60)))
    currencies_df = frame("code STRING", [("GBP",)])
    incoming_df = donations.replace(7, None, "contact_id")
    with bytes_moved(spark, tmp_path / "log") as metrics:
        flagged_rows = collect_sorted_tuples(
            flag_invalid_donations(incoming_df, people_df, currencies_df)
        )
    assert flagged_rows == collect_sorted_tuples(
        incoming_df.selectExpr("*", "id % 60 IN (0, 7)")
    )
    assert metrics["shuffled"] < 600_000 / 4
