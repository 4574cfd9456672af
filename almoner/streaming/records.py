"""Streaming writers for export records, donors and keyword rules.

Earlier records take precedence, so records must arrive in sequence order across micro-batches.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from almoner.export.conversion import to_typed_records
from almoner.export.normalize import NormalizedExport
from almoner.export.records import schema_for_keys, parse_records
from almoner.export.schema import DONATIONS_TABLE, PERSON_TABLE
from almoner.functions.json_values import as_bigint
from almoner.operators.frames import run_concurrently
from almoner.operators.joins import join_with_auto_broadcast
from almoner.operators.key_buckets import KeyBuckets
from almoner.organizations.catalog import last_org_id
from almoner.organizations.keyword_rules import RULE_NAME, merge_keywords
from almoner.people.registration import find_or_register
from almoner.people.state import CROSSWALK_COLUMNS, PeopleState
from almoner.sources.store import Store, Transaction
from almoner.staging.cleansing import filter_valid_donors
from almoner.streaming.first_seen import join_min_per_key, track_min_per_key
from almoner.streaming.lookups import StoredLookup
from almoner.streaming.sink import read_current_state, create_store_writer, upsert


def ingest_export(export: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate records by id, appending the first of each to ``person`` and ``donations``.

    All other records are written to ``quarantined_records`` as 'unreadable', 'no_id' or 'repeated'.
    """
    staged_tables = [PERSON_TABLE, DONATIONS_TABLE]

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        outcome_expr = """CASE WHEN NOT readable THEN 'unreadable' WHEN entity_id IS NULL THEN 'no_id'
            WHEN record_no > first THEN 'repeated' END AS outcome"""
        classified = join_min_per_key(batch, "entity_id")
        classified = classified.selectExpr(*export.columns, "entity_id", outcome_expr)
        accepted = classified.filter("outcome IS NULL").select(export.columns)
        typed_records = to_typed_records(accepted, staged_tables)
        normalized = NormalizedExport.store(
            typed_records, staged_tables, txn.marks.get("last_child_id", 0)
        )
        txn.marks["last_child_id"] = normalized.last_id
        rejected = classified.filter("outcome IS NOT NULL")
        txn.append(**normalized.staging_tables(), quarantined_records=rejected)

    parsed = parse_records(export, schema_for_keys(["id"])).selectExpr(
        *export.columns,
        "record IS NOT NULL AS readable",
        f"{as_bigint('record.id')} AS entity_id",
    )
    return create_store_writer(
        track_min_per_key(parsed, "entity_id", "record_no"),
        store,
        "export",
        process_batch,
    )


def register_people(
    people: DataFrame, store: Store, blocklist: DataFrame
) -> DataStreamWriter:
    """Append incoming donors to ``person_map``, adding new ``registry`` and ``addresses`` rows."""
    email_lookup = StoredLookup("email", "lower(email)")
    blocklist_lookup = KeyBuckets.of(blocklist, "lower(email)")

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        last_id = txn.marks.get("last_person_id")
        state = PeopleState.start(txn["registry"], txn["addresses"], last_id)
        emails = batch.selectExpr("lower(email)")
        addresses, blocked_emails = run_concurrently(
            lambda: email_lookup.narrowed(txn, "addresses", emails),
            lambda: blocklist_lookup.narrowed(emails),
        )
        changes = find_or_register(
            filter_valid_donors(batch, blocked_emails),
            replace(state, addresses=addresses),
        )
        crosswalk = changes.links.select(CROSSWALK_COLUMNS)
        txn.append(
            registry=changes.registered, addresses=changes.filed, person_map=crosswalk
        )
        txn.marks["last_person_id"] = changes.last_id

    return create_store_writer(people, store, "people", process_batch)


def upsert_keywords(rules: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert incoming keyword rules into ``org_catalog`` and record the affected organizations."""
    name_lookup = StoredLookup("name", "lower(name)")

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        names = batch.selectExpr(f"lower({RULE_NAME})")
        read_by_name = partial(name_lookup.narrowed, txn, wanted=names)
        candidate_orgs = read_current_state(txn, "org_catalog", "id", read_by_name)
        last_id = last_org_id(txn["org_catalog"], txn.marks.get("last_org_id"))
        merge_result = merge_keywords(candidate_orgs, batch, last_id)
        txn.marks["last_org_id"] = merge_result.last_id
        updates = join_with_auto_broadcast(
            merge_result.catalog, merge_result.reached, "id", "left_semi"
        )
        run_concurrently(
            lambda: upsert(txn, "org_catalog", "id", updates),
            lambda: txn.append(reached_organizations=merge_result.reached),
        )

    return create_store_writer(rules, store, "keyword_rules", process_batch)
