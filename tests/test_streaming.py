from functools import partial
from unittest import mock

import pytest

from almoner.cli import JOBS
from almoner.operators import key_buckets
from almoner.operators.frames import run_concurrently
from almoner.session import clone_session, temporarily
from almoner.sources.store import Store
from almoner.sources.tables import SCHEMAS
from almoner.streaming import donations, records, sink
from almoner.streaming.donations import FactLinker
from almoner.streaming.lookups import StoredLookup
from almoner.streaming.replay import replay_as_stream
from almoner.streaming.state import create_rocksdb_session
from tests.support import rows_moved, collect_sorted_tuples, write_table

STREAMING_JOBS = [job for job in JOBS if job.startswith("stream_")]
KEYED_STREAMING_JOBS = [
    "stream_export_ingest",
    "stream_repeated_hashes",
    "stream_target_map",
]


def fail_on_second_batch(after_commit):
    """Patch the store to fail just before or just after committing the second micro-batch."""
    original_commit = Store._commit

    def failing_commit(store, transaction):
        should_fail = 1 in transaction.marks.values()
        if after_commit or not should_fail:
            original_commit(store, transaction)
        if should_fail:
            raise ConnectionError("made to fail")

    return mock.patch.object(Store, "_commit", failing_commit)


def test_micro_batch_shuffles_and_writes_fewer_rows_than_history(
    spark, frame, tmp_path
):
    history_ids = range(3000)
    batch_ids = range(2995, 3005)
    # Synthetic rows, each with unique keys.
    row_factories = {
        "staged_donations": lambda n: (n, f"hash {n}", n, None, f"cause {n * 7919}"),
        "staged_people": lambda n: {"id": n, "email": f"{n}@x.example"},
        "org_rules": lambda n: (n, f"cause {n * 7919}", None, f"keyword {n}"),
        "donor_export": lambda n: (n, "a.json", f'{{"id": {n}}}'),
    }
    seed_tables = {
        "org_catalog": frame(
            SCHEMAS["org_catalog"], [(n, f"cause {n * 7919}") for n in history_ids]
        ),
        "addresses": frame(
            SCHEMAS["addresses"], [(f"{n}@x.example", n) for n in history_ids]
        ),
        "registry": frame(SCHEMAS["registry"], []),
    }
    donors_df = seed_tables["addresses"].toDF("email_key", "id")
    linker = FactLinker.of(
        donors_df, seed_tables["addresses"], seed_tables["org_catalog"]
    )
    stream_specs = [
        ("staged_donations", donations.divert_repeated_hashes),
        ("staged_donations", donations.keep_target_map),
        ("staged_donations", linker.append_facts),
        (
            "staged_people",
            partial(records.register_people, blocklist=frame("email STRING", [])),
        ),
        ("org_rules", records.upsert_keywords),
        ("donor_export", records.ingest_export),
    ]

    def run_batch(ids, stream_index, table, create_writer):
        input_dir = tmp_path / f"inbox {stream_index}"
        store = Store(spark, tmp_path / f"store {stream_index}")
        input_dir.mkdir(exist_ok=True)
        store.seed(**seed_tables)
        write_table(
            input_dir / f"{ids[0]}.parquet",
            SCHEMAS[table],
            map(row_factories[table], ids),
        )
        stream_df = (
            create_rocksdb_session(spark)
            .readStream.schema(SCHEMAS[table])
            .parquet(str(input_dir))
        )
        create_writer(stream_df, store).trigger(
            availableNow=True
        ).start().awaitTermination()

    run_concurrently(
        *(
            partial(run_batch, history_ids, i, *spec)
            for i, spec in enumerate(stream_specs)
        )
    )
    no_broadcast = temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, rows_moved(spark, tmp_path / "log") as row_counts:
        run_concurrently(
            *(
                partial(run_batch, batch_ids, i, *spec)
                for i, spec in enumerate(stream_specs)
            )
        )
    assert row_counts["written"] < len(history_ids) and row_counts["shuffled"] < len(
        history_ids
    )


def test_micro_batch_reads_do_not_scale_with_history_size(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_buckets, "BYTES_PER_BUCKET", 12_000)

    def count_rows_read(history_size):
        # Synthetic organizations and addresses. The names are too short for fuzzy matching.
        catalog_df = frame(
            SCHEMAS["org_catalog"], [(n, f"{n:04}") for n in range(history_size)]
        )
        addresses_df = frame(
            SCHEMAS["addresses"], [(f"{n}@x.example", n) for n in range(history_size)]
        )
        linker = FactLinker.of(
            addresses_df.toDF("email_key", "id"), addresses_df, catalog_df
        )
        register_people = partial(
            records.register_people, blocklist=catalog_df.selectExpr("name AS email")
        )
        stream_specs = [
            ("staged_donations", donations.keep_target_map, "target_map", "org_id"),
            (
                "staged_donations",
                linker.append_facts,
                "facts",
                "least(person_id, organization_id)",
            ),
            ("staged_people", register_people, "person_map", "person_id"),
            ("org_rules", records.upsert_keywords, "reached_organizations", "id"),
        ]

        def set_up_stream(input_table, create_writer, output_table, id_expr):
            input_dir = tmp_path / f"{output_table} {history_size}"
            input_dir.mkdir()
            store = Store(spark, f"{input_dir} stored")
            store.seed(
                org_catalog=catalog_df,
                addresses=addresses_df,
                registry=empty_registry_df,
            )
            reader = create_rocksdb_session(spark).readStream.schema(
                SCHEMAS[input_table]
            )
            writer = create_writer(reader.parquet(str(input_dir)), store).trigger(
                availableNow=True
            )

            def run_batch(n):
                row = {
                    "id": n,
                    "rule_no": n,
                    "contact_id": n,
                    "email": f"{n}@X.example",
                }
                row |= dict.fromkeys(["target", "remap_to", "keywords"], f"{n:04}")
                write_table(input_dir / f"{n}.parquet", SCHEMAS[input_table], [row])
                writer.start().awaitTermination()

            def read_output():
                return sink.read_current_state(
                    store.snapshot(), output_table, id_expr
                ).selectExpr(id_expr)

            return run_batch, read_output

        streams = run_concurrently(
            *(partial(set_up_stream, *spec) for spec in stream_specs)
        )
        run_concurrently(*(partial(run_batch, 7) for run_batch, _ in streams))
        with rows_moved(spark, tmp_path / f"log {history_size}") as row_counts:
            run_concurrently(*(partial(run_batch, 8) for run_batch, _ in streams))
        assert [collect_sorted_tuples(read_output()) for _, read_output in streams] == [
            [(7,), (8,)]
        ] * len(stream_specs)
        return row_counts["read"]

    empty_registry_df = frame(SCHEMAS["registry"], [])
    assert count_rows_read(10_000) < 1.5 * count_rows_read(1_000)


def test_lookups_reflect_table_appends_and_overwrites(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_buckets, "BYTES_PER_BUCKET", 3_000)
    store = Store(spark, tmp_path)
    lookup_keys_df = spark.sql("SELECT explode(array(5L, 2500L, NULL))")

    def write_and_look_up(write_method, start, end, keys_df=lookup_keys_df):
        with store.transaction() as transaction:
            getattr(transaction, write_method)(
                numbers=spark.range(start, end, numPartitions=1)
            )
            pruned_df = StoredLookup("id", "id").narrowed(
                transaction, "numbers", keys_df
            )
            return (
                collect_sorted_tuples(pruned_df.filter("id IN (5, 2500)")),
                pruned_df.count(),
            )

    assert write_and_look_up("replace", 0, 2000)[0] == [(5,)]
    assert write_and_look_up("append", 5, 6)[0] == [(5,), (5,)]
    rows, num_rows_read = write_and_look_up("append", 2000, 4000)
    assert rows == [(5,), (5,), (2500,)] and num_rows_read < 2500
    assert len(list(tmp_path.glob("data/*/numbers_sorted_by_id-*"))) == 2
    assert write_and_look_up("replace", 1000, 3000)[0] == [(2500,)]
    assert write_and_look_up("append", 0, 0, lookup_keys_df.limit(0)) == ([], 0)


def test_warns_when_keyed_state_is_stored_on_heap(spark, tmp_path):
    stream_df = spark.readStream.schema(SCHEMAS["staged_donations"]).parquet(
        str(tmp_path)
    )
    with pytest.warns(UserWarning, match="heap"):
        donations.divert_repeated_hashes(stream_df, Store(spark, tmp_path))


def test_long_running_stream_compacts_output_folders(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "FOLDERS_PER_TIER", 2)

    def create_writer(stream_df, store):
        return sink.create_store_writer(
            stream_df, store, "ids", lambda batch_df, txn: txn.append(ids=batch_df)
        )

    snapshot = replay_as_stream(
        frame("id BIGINT", zip(range(50))),
        "id",
        Store(spark, tmp_path),
        create_writer,
        5,
    )
    assert collect_sorted_tuples(snapshot["ids"]) == list(zip(range(50)))
    assert len(snapshot.manifest["tables"]["ids"]["folders"]) == 2
    with pytest.raises(ValueError, match="other input"):
        replay_as_stream(
            frame("id BIGINT", zip(range(51))),
            "id",
            Store(spark, tmp_path),
            create_writer,
        )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (session, spark)] == [
        "3",
        "8",
    ]


def test_retry_loads_parked_donations_once_organization_exists(spark, frame, tmp_path):
    donors_df = frame("id BIGINT, email_key STRING", [(1, "made-up@x.example")])
    addresses_df = frame(SCHEMAS["addresses"], [("Made-Up@x.example", 100)])
    donation_rows = [
        {"id": i, "contact_id": 1, "target": t} for i, t in enumerate(["a", "b", "c"])
    ]
    store = Store(spark, tmp_path / "store")

    def create_linker(*org_names):
        return FactLinker.of(
            donors_df,
            addresses_df,
            frame(SCHEMAS["org_catalog"], enumerate(org_names, 10)),
        )

    replay_as_stream(
        frame(SCHEMAS["staged_donations"], donation_rows),
        "id",
        store,
        create_linker("A").append_facts,
        1,
    )
    assert collect_sorted_tuples(store["parked"], "id") == [(1,), (2,)]
    updated_linker = create_linker("A", "B")
    assert [updated_linker.retry_parked(store), updated_linker.retry_parked(store)] == [
        1,
        0,
    ]
    assert collect_sorted_tuples(store["facts"], "id", "organization_id") == [
        (0, 10),
        (1, 11),
    ]
    assert collect_sorted_tuples(store["parked"], "id", "reason") == [
        (2, "no_organization")
    ]
