"""Streaming writers for donations.

"First" always means lowest id, so donations must arrive in id order across micro-batches. Data
that must be retained indefinitely, such as every hash seen, is held in keyed streaming state. No
watermark is set, so late donations are never dropped. Lookups against stored tables read only the
buckets that contain the micro-batch's keys.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from almoner.donations.facts import FACT_COLUMNS, with_fact_values
from almoner.functions.time import to_local_date
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    observe_metrics,
    summarize,
)
from almoner.operators.joins import (
    join_with_auto_broadcast,
    lookup,
    materialize_if_large,
    frequent_key_lookup,
)
from almoner.operators.key_buckets import KeyBuckets
from almoner.operators.merges import upsert_columns
from almoner.operators.numbering import number_rows
from almoner.organizations.catalog import (
    alias_owners,
    aliases_of,
    build_catalog_rows,
    last_org_id,
)
from almoner.organizations.matching import AliasMatcher
from almoner.people.state import address_owners
from almoner.sources.store import Store, Transaction
from almoner.streaming.first_seen import join_min_per_key, track_min_per_key
from almoner.streaming.lookups import StoredLookup
from almoner.streaming.sink import create_store_writer, upsert
from almoner.streaming.state import warn_if_state_on_heap

_CONTENT_STRUCT_SQL = "struct(contact_id, created_at, target, currency, amount)"


def keep_daily_totals(donations: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``daily_totals`` by UTC day and currency, with one state row per group."""
    aggregations = {"donations": "count(1)", "total": "sum(amount)"}
    totals = summarize(
        donations,
        [f"{to_local_date('created_at')} AS donation_date", "currency"],
        **aggregations,
    )

    def process_batch(updates: DataFrame, txn: Transaction) -> None:
        if "daily_totals" in txn:
            key_expr = "struct(donation_date, currency) AS null_safe"
            existing = txn["daily_totals"].selectExpr("*", key_expr)
            merged = upsert_columns(
                existing, updates.selectExpr("*", key_expr), "null_safe", aggregations
            )
            updates = merged.drop("null_safe")
        txn.replace(daily_totals=updates)

    return create_store_writer(totals, store, "daily_totals", process_batch)


def divert_repeated_hashes(donations: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate by hash: append first donations to ``accepted``, duplicates to ``diverted``."""
    columns = donations.columns
    output_columns = {
        "accepted": columns,
        "diverted": [*columns, "first_id", "same_content"],
    }

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        routed = join_min_per_key(batch, "md5_hash").selectExpr(
            *columns,
            "first.id AS first_id",
            f"{_CONTENT_STRUCT_SQL} = first.content AS same_content",
            "IF(id > first.id, 'diverted', 'accepted') AS destination",
        )
        txn.route(routed, output_columns, append=output_columns)

    stream = track_min_per_key(
        donations, "md5_hash", f"struct(id, {_CONTENT_STRUCT_SQL} AS content)"
    )
    return create_store_writer(stream, store, "repeated_hashes", process_batch)


def keep_target_map(donations: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert ``target_map``, adding a row to the stored ``org_catalog`` for each unmatched target.

    The state holds each target's running aggregates and the timestamps of its first and latest
    micro-batch. A target is new when the two are equal. Only new targets are looked up in the
    catalog.
    """
    warn_if_state_on_heap(donations)
    alias_lookup = StoredLookup("alias", "alias_text", aliases_of)
    targets = summarize(
        donations.filter("target <> ''").selectExpr(
            "*", "current_timestamp() AS batch_time"
        ),
        ["lower(target) AS target_key"],
        first_id="min(id)",
        first_spelling="min_by(target, id)",
        donations="count(1)",
        is_new="min(batch_time) = max(batch_time)",
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        catalog = txn["org_catalog"]
        batch, last_id = run_concurrently(
            lambda: materialize(batch),
            lambda: last_org_id(catalog, txn.marks.get("last_org_id")),
        )
        new_targets = batch.filter("is_new")
        aliases = alias_lookup.narrowed(
            txn, "org_catalog", new_targets.select("target_key")
        )
        alias_org_ids = alias_owners(aliases).toDF("target_key", "live_id")
        new_targets = materialize(
            join_with_auto_broadcast(new_targets, alias_org_ids, "target_key")
        )
        unmatched = new_targets.filter("live_id IS NULL")
        new_orgs, txn.marks["last_org_id"] = number_rows(
            unmatched, ["first_id"], "org_id", last_id
        )
        updates = (
            new_orgs.union(
                new_targets.filter("live_id IS NOT NULL").selectExpr("*", "live_id")
            )
            .unionByName(batch.filter("NOT is_new"), allowMissingColumns=True)
            .drop("is_new")
        )
        new_catalog_rows = build_catalog_rows(
            new_orgs.selectExpr("org_id AS id", "first_spelling AS name")
        )
        run_concurrently(
            lambda: upsert(txn, "target_map", "target_key", updates),
            lambda: txn.append(org_catalog=new_catalog_rows),
        )

    return create_store_writer(targets, store, "target_map", process_batch)


@dataclass(frozen=True)
class FactLinker:
    """Links donations to the people and organizations that existed when the linker was created.

    Targets with no close alias match fall back to ``target_map``, if one is set.
    """

    people: KeyBuckets
    matcher: AliasMatcher
    target_map: KeyBuckets | None = None

    @classmethod
    def of(
        cls, donors: DataFrame, addresses: DataFrame, catalog: DataFrame
    ) -> "FactLinker":
        people, matcher = run_concurrently(
            lambda: _build_people_lookup(donors, addresses),
            lambda: AliasMatcher(catalog, for_batches=True),
        )
        return cls(people, matcher)

    def with_people(self, donors: DataFrame, addresses: DataFrame) -> "FactLinker":
        return replace(self, people=_build_people_lookup(donors, addresses))

    def with_target_map(self, target_map: DataFrame) -> "FactLinker":
        target_lookup = KeyBuckets.of(
            target_map.select("target_key", "org_id"), "target_key"
        )
        return replace(self, target_map=target_lookup)

    def append_facts(self, donations: DataFrame, store: Store) -> DataStreamWriter:
        """Append resolved donations to ``facts`` and unresolved ones to ``parked``.

        In ``parked``, ``reason`` is why the latest attempt failed and ``lacked`` records which
        references were missing on the first attempt.
        """
        missing_refs_expr = """CASE WHEN organization_id IS NOT NULL THEN 'person'
            WHEN person_id IS NOT NULL THEN 'organization' ELSE 'both' END AS lacked"""

        def process_batch(batch: DataFrame, txn: Transaction) -> None:
            destination_expr = "IF(reason IS NULL, 'facts', 'parked') AS destination"
            output_columns = {
                "facts": FACT_COLUMNS,
                "parked": [*batch.columns, "lacked", "reason"],
            }
            txn.route(
                self._judge(batch).selectExpr("*", missing_refs_expr, destination_expr),
                output_columns,
                output_columns,
            )

        return create_store_writer(donations, store, "facts", process_batch)

    def retry_parked(self, store: Store) -> int:
        """Move parked donations that now resolve to ``facts`` and return how many were moved.

        Call this only while the stream is stopped. Moved donations are recorded in ``released``
        with the retry number.
        """
        with store.transaction() as txn:
            retry_no = txn.marks["retries"] = txn.marks.get("retries", 0) + 1
            parked = txn["parked"].drop("reason")
            linked, metrics = observe_metrics(
                self._judge(parked), loaded="count_if(reason IS NULL)"
            )
            destination_expr = "explode(IF(reason IS NULL, array('facts', 'released'), array('parked')))"
            routed = linked.selectExpr(
                "*", f"{retry_no} AS loaded_by", f"{destination_expr} AS destination"
            )
            output_columns = {
                "facts": FACT_COLUMNS,
                "released": ["id", "lacked", "loaded_by"],
                "parked": [*parked.columns, "reason"],
            }
            txn.route(routed, output_columns, append=["facts", "released"])
        return metrics.get["loaded"]

    def _judge(self, donations: DataFrame) -> DataFrame:
        keyed = donations.selectExpr("*", "nullif(lower(target), '') AS target_key")
        targets = materialize_if_large(keyed.select("target_key").distinct())
        matches = self.matcher.best(targets).select("target_key", "org_id")
        if self.target_map is not None:
            fallback_matches = self.target_map.narrowed(targets)
            matches = matches.union(
                join_with_auto_broadcast(
                    fallback_matches, matches, "target_key", "left_anti"
                )
            )
        organizations = materialize_if_large(
            matches.toDF("target_key", "organization_id")
        )
        people = self.people.narrowed(donations.select("contact_id"))
        linked = frequent_key_lookup(keyed, organizations, "target_key", keyed)
        linked = lookup(
            linked.drop("target_key"), people, "contact_id", keys_like=keyed
        )
        reason_expr = """CASE WHEN kept IS NULL THEN 'no_donor' WHEN person_id IS NULL THEN 'no_person'
            WHEN coalesce(target, '') = '' THEN 'no_target'
            WHEN organization_id IS NULL THEN 'no_organization' END AS reason"""
        return with_fact_values(linked).selectExpr("*", reason_expr)


def _build_people_lookup(donors: DataFrame, addresses: DataFrame) -> KeyBuckets:
    donor_person_ids = lookup(
        donors.select("id", "email_key"), address_owners(addresses), "email_key"
    )
    people = materialize(
        donor_person_ids.selectExpr("id AS contact_id", "person_id", "true AS kept")
    )
    return KeyBuckets.of(people, "contact_id")
