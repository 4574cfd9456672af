"""Retry donations streamed before the migration as each migration stage is published."""

from pyspark.sql import DataFrame

from almoner.donations.facts import with_fact_values
from almoner.operators.constraints import require_no_violations
from almoner.operators.frames import run_concurrently, summarize
from almoner.operators.joins import (
    join_with_auto_broadcast,
    lookup,
    materialize_if_large,
)
from almoner.operators.profile import stacked
from almoner.organizations.catalog import upsert_catalog, with_org_name
from almoner.organizations.resolution import resolve_targets
from almoner.organizations.targets import collect_targets_with_usage
from almoner.people.resolution import resolve_people
from almoner.sources.folders import scratch_scope
from almoner.sources.store import Snapshot, Store
from almoner.sources.tables import SHEET_COLUMNS, ParquetTables
from almoner.staging.cleansing import load_staged_donors
from almoner.streaming.donations import FactLinker
from almoner.streaming.replay import replay_as_stream

_INPUT_TABLES = (
    "staged_people",
    "registry",
    "addresses",
    "org_catalog",
    *SHEET_COLUMNS,
)


def stream_then_retry(
    tables: ParquetTables, stream_store: Store, live_store: Store
) -> None:
    """Stream donations, then publish people and organizations, retrying parked rows after each.

    Steps already committed to the two stores are skipped. Raises unless every donation ends up
    stored exactly once, in either ``facts`` or ``parked``.
    """
    fingerprint = tables.fingerprint(*_INPUT_TABLES)
    with live_store.transaction() as initial_txn:
        if initial_txn.marks.setdefault("files", fingerprint) != fingerprint:
            raise ValueError(f"{live_store.root} holds the migration of other input")
    with scratch_scope(tables.spark):
        donors = load_staged_donors(tables)
        donations = tables["staged_donations"]
        addresses = tables["addresses"]
        catalog = tables["org_catalog"]
        linker = FactLinker.of(donors, addresses, catalog)
        rules = tables["remap_emails"], tables["merge_candidates"]
        replay_snapshot, people, targets = run_concurrently(
            lambda: replay_as_stream(
                donations, "id", stream_store, linker.append_facts
            ),
            lambda: resolve_people(donors, *rules, tables["registry"], addresses),
            lambda: resolve_targets(
                collect_targets_with_usage(donations, donors),
                catalog,
                tables["org_rules"],
            ),
        )
        completed_retries = replay_snapshot.marks.get("retries", 0)
        if "person_map" not in initial_txn:
            with live_store.transaction() as txn:
                people.write(txn)
        linker = linker.with_people(donors, live_store["addresses"])
        if completed_retries < 1:
            linker.retry_parked(stream_store)
        if "target_map" not in initial_txn:
            with live_store.transaction() as txn:
                targets.write(txn)
                txn.replace(org_catalog=upsert_catalog(catalog, txn["org_catalog"]))
        if completed_retries < 2:
            linker.with_target_map(live_store["target_map"]).retry_parked(stream_store)
    snapshot = stream_store.snapshot()
    ids = stacked(
        {
            "offered": donations,
            "facts": snapshot["facts"],
            "parked": snapshot["parked"],
        },
        "id",
    )
    counts = summarize(
        ids, ["id"], n="count(1)", offered="count_if(table_name = 'offered')"
    )
    require_no_violations(
        {"not stored exactly once": counts.filter("n <> 2 OR offered <> 1")}
    )


def get_parked_donation_history(
    stream_snapshot: Snapshot, live_snapshot: Snapshot
) -> DataFrame:
    """Return every donation ever parked, its missing references and its fact if later loaded."""
    released_facts = materialize_if_large(
        join_with_auto_broadcast(
            stream_snapshot["facts"], stream_snapshot["released"], "id", "inner"
        )
    )
    registry_emails = live_snapshot["registry"].selectExpr(
        "id AS person_id", "lower(email) AS email"
    )
    emails = registry_emails.union(
        live_snapshot["person_map"].select("person_id", "primary_email")
    )
    emails = summarize(emails, ["person_id"], person_email="max(email)")
    enriched = with_org_name(
        released_facts, live_snapshot["org_catalog"], "organization_id"
    )
    enriched = lookup(enriched, emails, "person_id", keys_like=released_facts)
    still_parked = with_fact_values(stream_snapshot["parked"])
    return enriched.unionByName(still_parked, allowMissingColumns=True).select(
        *(
            "id",
            "lacked",
            "loaded_by",
            "person_id",
            "organization_id",
            "person_email",
            "org_name",
        ),
        *("currency_code", "amount", "donation_date"),
    )
