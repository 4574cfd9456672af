"""Jobs that replay an input table through a streaming writer and return the stored results.

A replay stops and restarts the query between input batches. To consume a live source instead, pass
its streaming DataFrame to the same writer functions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.keywords import join_keywords
from almoner.operators.frames import summarize
from almoner.operators.joins import lookup
from almoner.organizations.catalog import with_org_name
from almoner.session import clone_session
from almoner.sources.folders import output_folder
from almoner.sources.store import Store
from almoner.sources.tables import ParquetTables
from almoner.staging.cleansing import load_staged_donors
from almoner.streaming import catch_up, donations, records
from almoner.streaming.donations import FactLinker
from almoner.streaming.replay import replay_as_stream
from almoner.streaming.sink import read_current_state
from almoner.streaming.state import create_rocksdb_session

# Keep this low: the totals state has one row per day and currency regardless of input volume, and
# each state partition writes files in every micro-batch.
TOTALS_STATE_PARTITIONS = 8


def stream_export_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each new person and their donations exactly once, and return each record's outcome."""
    export = ParquetTables(create_rocksdb_session(spark), data_dir)["donor_export"]
    snapshot = replay_as_stream(
        export, "record_no", Store(spark, out_dir), records.ingest_export
    )
    donation_counts = summarize(snapshot["donations"], ["record_no"], n="count(1)")
    staged = snapshot["person"].join(donation_counts, "record_no", "left")
    return staged.selectExpr(
        "record_no",
        "id AS entity_id",
        "'staged' AS outcome",
        "coalesce(n, 0) AS donations",
    ).union(
        snapshot["quarantined_records"].selectExpr(
            "record_no", "entity_id", "outcome", "0"
        )
    )


def stream_donation_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build facts from incoming donations using the live tables, parking unresolved donations."""
    tables = ParquetTables(spark, data_dir)
    linker = FactLinker.of(
        load_staged_donors(tables), tables["addresses"], tables["org_catalog"]
    )
    snapshot = replay_as_stream(
        tables["staged_donations"], "id", Store(spark, out_dir), linker.append_facts
    )
    return snapshot["facts"]


def retry_parked_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load donations parked by the fact stream once their person or organization exists.

    Retries run after the people migration and again after the organization migration. Returns every
    donation that was ever parked, its missing references, and which retry loaded it, if any.
    """
    tables = ParquetTables(spark, data_dir)
    root = output_folder(spark, out_dir)
    stream_store = Store(spark, f"{root}/stream")
    live_store = Store(spark, f"{root}/live")
    catch_up.stream_then_retry(tables, stream_store, live_store)
    return catch_up.get_parked_donation_history(
        stream_store.snapshot(), live_store.snapshot()
    )


def stream_repeated_hashes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate donations by hash, keeping the first, and return the duplicates."""
    staged_donations = ParquetTables(create_rocksdb_session(spark), data_dir)[
        "staged_donations"
    ]
    snapshot = replay_as_stream(
        staged_donations, "id", Store(spark, out_dir), donations.divert_repeated_hashes
    )
    return snapshot["diverted"].select("id", "md5_hash", "first_id", "same_content")


def stream_target_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the target map, creating an organization when an unmatched target is first seen."""
    tables = ParquetTables(create_rocksdb_session(spark), data_dir)
    store = Store(spark, out_dir)
    store.seed(org_catalog=tables["org_catalog"])
    snapshot = replay_as_stream(
        tables["staged_donations"], "id", store, donations.keep_target_map
    )
    target_map = read_current_state(snapshot, "target_map", "target_key")
    return with_org_name(target_map, snapshot["org_catalog"]).select(
        "target_key", "first_id", "donations", "org_name", "live_id", "org_id"
    )


def stream_register_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find or register donors as they arrive, so that later ones reuse earlier registrations."""
    tables = ParquetTables(spark, data_dir)
    store = Store(spark, out_dir)
    store.seed(registry=tables["registry"], addresses=tables["addresses"])
    writer = partial(records.register_people, blocklist=tables["do_not_import"])
    person_map = replay_as_stream(tables["staged_people"], "id", store, writer)[
        "person_map"
    ]
    new_registrations = person_map.filter("new_registration").selectExpr(
        "person_id", "entity_id AS registered_by"
    )
    return lookup(person_map, new_registrations, "person_id").selectExpr(
        "entity_id",
        "IF(registered_by IS NULL, person_id, NULL) AS registry_id",
        "registered_by",
        "new_registration",
        "person_id",
    )


def stream_keyword_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming keyword rules into a stored catalog and return the affected organizations."""
    tables = ParquetTables(spark, data_dir)
    store = Store(spark, out_dir)
    store.seed(org_catalog=tables["org_catalog"])
    snapshot = replay_as_stream(
        tables["org_rules"], "rule_no", store, records.upsert_keywords
    )
    affected_orgs = summarize(
        snapshot["reached_organizations"],
        ["id"],
        live_id="IF(bool_or(created), NULL, id)",
        last_rule_no="max(last_rule_no)",
    )
    return affected_orgs.join(
        read_current_state(snapshot, "org_catalog", "id"), "id"
    ).selectExpr(
        "name", "live_id", "last_rule_no", f"{join_keywords('keywords')} AS keywords"
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain control totals per donation day and currency, including all late-arriving data."""
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(TOTALS_STATE_PARTITIONS)}
    )
    staged_donations = ParquetTables(session, data_dir)["staged_donations"]
    snapshot = replay_as_stream(
        staged_donations, "id", Store(spark, out_dir), donations.keep_daily_totals
    )
    return snapshot["daily_totals"]
