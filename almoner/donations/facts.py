"""Load and aggregate the donation fact table (person, organization, amount and date)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from almoner.functions.time import to_local_date
from almoner.operators.constraints import (
    ConstraintViolation,
    find_orphan_keys,
    require_no_violations,
)
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    observe_metrics,
    source_bytes,
    summarize,
)
from almoner.operators.joins import (
    KeySample,
    join_with_auto_broadcast,
    is_large,
    lookup,
    mark_present,
    materialize_if_large,
    narrowed,
)
from almoner.operators.key_filter import KeyFilter
from almoner.organizations.catalog import with_org_name
from almoner.sources.store import Snapshot, Transaction
from almoner.sources.tables import InputTables
from almoner.staging.admission import (
    DONATION_REJECT_REASON_SQL,
    add_donation_quality_flags,
)

FACT_SCHEMA = (
    "id BIGINT, person_id BIGINT, organization_id BIGINT, currency_code STRING, "
    "amount DECIMAL(38, 9), donation_date DATE"
)
FACT_COLUMNS = [
    "id",
    "person_id",
    "organization_id",
    "currency_code",
    "amount",
    "donation_date",
]
# A donation's source export and position in it. Carried over to the facts when present.
LINEAGE_COLUMNS = ("record_no", "element_no", "export_no", "origin_key")
# Natural keys of a fact's person and organization as of load time.
NATURAL_KEY_COLUMNS = ("person_email", "org_name")
DESTINATIONS = ("facts", "already_loaded", "unloaded_donations")

# Identifies a donation across exports: its source hash, falling back to a hash of its values.
ORIGIN_KEY_SQL = """coalesce('hash ' || md5_hash, 'values ' || sha2(
    to_json(struct(contact_id, unix_micros(created_at) AS at, target, currency, amount)), 256))"""
_FACT_VALUES_SQL = "struct(currency_code, amount, donation_date)"


def with_fact_values(donations: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``currency_code`` and ``donation_date``, the local date in the given time zone."""
    date_expr = to_local_date("created_at", time_zone)
    return donations.selectExpr(
        "*", "currency AS currency_code", f"{date_expr} AS donation_date"
    )


def load_facts(
    txn: Transaction,
    donations: DataFrame,
    staged_ids: DataFrame,
    target_map: DataFrame,
    currencies: DataFrame,
    time_zone: str = "UTC",
    exact_spelling: bool = False,
) -> None:
    """Append new facts and reconcile the written row counts against the input.

    The remaining donations overwrite ``unloaded_donations`` (with a reject reason) or
    ``already_loaded``, so the load is idempotent. ``staged_ids`` holds the ids of all staged
    people, including removed ones.

    Referential integrity is checked on the two crosswalks that supply each new fact's foreign
    keys. An unknown organization raises an error. A person missing from the registry is an orphan:
    their facts still load, and their crosswalk rows are written to ``strays``.

    Targets are matched case-insensitively. With ``exact_spelling``, only the spelling in the
    target map matches, so the donations counted by ``spelling_losses`` are not loaded.
    """
    classified, orphan_people = classify_donations(
        txn,
        donations,
        staged_ids,
        target_map,
        currencies,
        time_zone,
        exact_spelling,
        few_reads=True,
    )
    lineage_columns = [
        column for column in LINEAGE_COLUMNS if column in donations.columns
    ]
    columns_by_table = {
        "facts": [*FACT_COLUMNS, *lineage_columns, *NATURAL_KEY_COLUMNS],
        "already_loaded": ["id", *lineage_columns],
        "unloaded_donations": [*donations.columns, "reason"],
    }
    routed, metrics = observe_metrics(
        classified,
        **{table: f"count_if(destination = '{table}')" for table in columns_by_table},
        facts_of_strays="count_if(destination = 'facts' AND stray)",
    )
    orphan_orgs = find_orphan_keys(
        target_map, "org_id", txn["org_catalog"].select("id")
    )
    input_count, *_ = run_concurrently(
        donations.count,
        lambda: txn.route(routed, columns_by_table, append={"facts"}),
        lambda: txn.replace(strays=orphan_people),
        lambda: require_no_violations({"unknown organization": orphan_orgs}),
    )
    if sum(metrics.get[table] for table in columns_by_table) != input_count:
        raise ConstraintViolation(
            f"{input_count} donations were offered, but {metrics.get} written"
        )
    txn.report("donations", offered=input_count, **metrics.get)


def classify_donations(
    tables: InputTables | Snapshot,
    donations: DataFrame,
    staged_ids: DataFrame,
    target_map: DataFrame,
    currencies: DataFrame,
    time_zone: str,
    exact_spelling: bool,
    few_reads: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return all donations with fact columns and a destination, plus orphaned person mappings.

    ``destination`` is one of DESTINATIONS. Columns that are not written to a row's destination may
    be null. Unless ``few_reads`` is set, large inputs are rescanned to reduce shuffling.
    """
    catalog = tables["org_catalog"]
    person_map = mark_present(
        tables["person_map"], "person_id", tables["registry"].select("id"), "listed"
    )
    people = join_with_auto_broadcast(
        staged_ids.toDF("entity_id"), person_map, "entity_id"
    ).selectExpr(
        "entity_id AS contact_id",
        "person_id",
        "primary_email AS person_email",
        "listed IS FALSE AS stray",
    )
    organizations = with_org_name(target_map, catalog).selectExpr(
        f"{'donation_target' if exact_spelling else 'target_key'} AS spelled",
        "org_id AS organization_id",
        "org_name",
    )
    target_join_key = col("target") if exact_spelling else lower("target")
    prepared = with_fact_values(
        donations.withColumn("spelled", target_join_key), time_zone
    )
    facts = tables["facts"] if "facts" in tables else None
    key_sample = KeySample(
        prepared.select("md5_hash", "currency", "contact_id", "spelled")
    )
    flagged = add_donation_quality_flags(prepared, currencies, key_sample, few_reads)
    pending, loaded = _split_already_loaded(flagged, prepared, facts, few_reads)
    joined = _join_dimensions(
        pending,
        materialize_if_large(people),
        materialize_if_large(organizations),
        key_sample,
    )
    if loaded is not None:
        joined = joined.unionByName(loaded, allowMissingColumns=True)
    destination_expr = """CASE WHEN loaded THEN 'already_loaded' WHEN reason IS NULL THEN 'facts'
        ELSE 'unloaded_donations' END AS destination"""
    orphan_people = person_map.filter("NOT listed").select("entity_id", "person_id")
    return joined.selectExpr("*", destination_expr), orphan_people


def _join_dimensions(
    donations: DataFrame,
    people: DataFrame,
    organizations: DataFrame,
    key_sample: KeySample,
) -> DataFrame:
    """Join the person and organization dimensions, and set ``reason`` on rejected donations."""
    joined = donations.selectExpr("*", f"{DONATION_REJECT_REASON_SQL} AS fault")
    joined = lookup(joined, organizations, "spelled", keys_like=key_sample)
    joined = lookup(joined, people, "contact_id", keys_like=key_sample)
    reason_expr = """CASE WHEN stray IS NULL THEN 'unknown_donor' WHEN fault IS NOT NULL THEN fault
        WHEN person_id IS NULL THEN 'removed_donor'
        WHEN organization_id IS NULL THEN 'no_organization' WHEN id_taken THEN 'id_taken' END"""
    return joined.selectExpr("*", f"{reason_expr} AS reason")


def _split_already_loaded(
    flagged: DataFrame, donations: DataFrame, facts: DataFrame | None, few_reads: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Split donations into those to join to the dimensions and any known to be loaded already.

    The first result has the columns added by ``_flag_already_loaded``; the second may be None.
    Unless ``few_reads`` is set, a large fact table is first joined to only the donation columns
    needed to detect loaded rows, so full rows are shuffled only for keys with unloaded donations.
    """
    join_key = "origin_key" if "origin_key" in donations.columns else "id"
    if facts is None or join_key not in facts.columns:
        return flagged.selectExpr("*", "false AS loaded", "false AS id_taken"), None
    existing_facts = facts.selectExpr(
        join_key, *([f"{_FACT_VALUES_SQL} AS stored"] if join_key == "id" else [])
    )
    # Pre-filtering by key only pays off when most existing facts are absent from the input.
    if source_bytes(facts) > 2 * source_bytes(donations):
        existing_facts = narrowed(existing_facts, join_key, donations.select(join_key))
    if few_reads or not is_large(existing_facts):
        return _flag_already_loaded(flagged, existing_facts), None
    pending_keys = materialize(
        _flag_already_loaded(donations, existing_facts)
        .filter("NOT loaded")
        .select(join_key)
    )
    key_filter = KeyFilter.of(pending_keys)
    pending, loaded = key_filter.split(flagged, join_key)
    pending = _flag_already_loaded(
        pending, materialize(key_filter.passing(existing_facts, join_key))
    )
    return pending, loaded.selectExpr("*", "true AS loaded")


def _flag_already_loaded(donations: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Add the ``loaded`` (a matching fact exists) and ``id_taken`` (id is in use) flags."""
    if "origin_key" in existing_facts.columns:
        # Donations that share a key come from one record. With n existing facts for that key,
        # the first n donations are the ones already loaded.
        fact_counts = summarize(
            existing_facts.dropna(), ["origin_key"], facts="count(1)"
        )
        row_number = "row_number() OVER (PARTITION BY origin_key ORDER BY id)"
        with_counts = donations.join(fact_counts, "origin_key", "left")
        return with_counts.selectExpr(
            "*", f"{row_number} <= coalesce(facts, 0) AS loaded", "false id_taken"
        )
    joined = join_with_auto_broadcast(donations, existing_facts, "id")
    return joined.selectExpr(
        "*", f"stored <=> {_FACT_VALUES_SQL} AS loaded", "stored IS NOT NULL id_taken"
    )


def read_facts_with_current_email(snapshot: Snapshot) -> DataFrame:
    """Read the facts with ``person_email`` refreshed to reflect any later exports."""
    emails = (
        snapshot["person_map"]
        .selectExpr("person_id", "primary_email AS person_email")
        .distinct()
    )
    return lookup(snapshot["facts"].drop("person_email"), emails, "person_id")


def compute_yearly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate donation count, distinct donors and total by organization, year and currency."""
    return summarize(
        facts,
        ["org_name", "year(donation_date) AS donation_year", "currency_code"],
        donations="count(1)",
        donors="count(DISTINCT person_id)",
        total="sum(amount)",
    )
