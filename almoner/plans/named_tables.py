"""Migrate flat staged tables in a warehouse, reading and writing tables by name.

All state is stored in the tables. The crosswalks track mapped donors and targets,
``applied_org_rules`` tracks the rules applied to the catalog, and the fact table tracks loaded
donations. A rerun therefore resumes a failed run, picks up newly staged rows, or is a no-op.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from almoner.donations.facts import (
    DESTINATIONS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    classify_donations,
)
from almoner.functions.keywords import distinct_keywords
from almoner.functions.text import sql_literal
from almoner.operators.constraints import ConstraintViolation, require_no_violations
from almoner.operators.frames import (
    compressed_writer,
    run_concurrently,
    empty_frame,
    materialize,
    materialize_with,
    summarize,
)
from almoner.operators.profile import count_per_table, stacked
from almoner.organizations.catalog import upsert_catalog
from almoner.organizations.resolution import resolve_targets
from almoner.plans.intake import Intake
from almoner.plans.migration import FLAT_TABLES, LIVE_TABLES
from almoner.plans.offences import input_offences, result_offences
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.sources.folders import scratch_scope
from almoner.sources.store import nullify_hidden_columns
from almoner.sources.tables import SHEET_COLUMNS, ParquetTables
from almoner.sources.warehouse import Warehouse

STAGED_INPUTS = (*FLAT_TABLES, *SHEET_COLUMNS, "code_lists")
STAGED_OUTPUTS = (
    """person_map unapplied_rules staged_catalog aliases target_map applied_org_rules
    unloaded_donations strays""".split()
)

# For each live table: the row key, and the expressions hashed to detect changes.
_DIGEST_SPECS = {
    "registry": ("id", "lower(email), birth_date"),
    "addresses": ("email", "*"),
    "org_catalog": ("id", distinct_keywords("keywords")),
    "facts": ("id", "*"),
}


def table_names(live: str, staging: str, **overrides: str) -> dict[str, str]:
    """Map each table to its qualified name in the live or staging namespace, unless overridden."""
    names = {name: f"{live}.{name}" for name in (*LIVE_TABLES, "facts")}
    names |= {name: f"{staging}.{name}" for name in (*STAGED_INPUTS, *STAGED_OUTPUTS)}
    if unknown := overrides.keys() - names.keys():
        raise ValueError(f"a migration has no tables called {sorted(unknown)}")
    return names | overrides


def migrate_tables(
    spark: SparkSession,
    names: Mapping[str, str],
    dry_run: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, dict[str, Any]]:
    """Publish people, then organizations, then facts to the ``table_names``, and return metrics.

    A failed stage leaves its tables unchanged. Strict runs and dry runs execute all steps as a
    single stage. A dry run performs the same work and checks but publishes nothing.
    """
    tables = Warehouse(spark, names, dry_run)
    steps = [_write_people, _write_organizations, _write_facts]
    with scratch_scope(spark):
        intake = Intake.from_flat_tables(tables, policy.exact_spelling)
        if policy.strict:
            live_tables = tables["registry"], tables["org_catalog"]
            require_no_violations(
                {
                    "offence": input_offences(
                        intake.rules, *live_tables, tables.codes("slug")
                    )
                }
            )
        for stage in [steps] if policy.strict or dry_run else zip(steps):
            with scratch_scope(spark), tables.stage():
                for step in stage:
                    step(tables, intake, policy)
    return tables.figures


def install_tables(
    inputs: ParquetTables, live: str, staging: str, folder: str
) -> dict[str, str]:
    """Create both namespaces under ``folder``, with copies of the inputs and an empty fact table."""
    spark = inputs.spark
    names = table_names(live, staging)
    for namespace in (live, staging):
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {sql_literal(f'{folder}/{namespace}')}"
        )
    tables = {name: inputs[name] for name in (*LIVE_TABLES, *STAGED_INPUTS)}
    tables["facts"] = empty_frame(spark, FACT_SCHEMA)
    run_concurrently(
        *(
            partial(compressed_writer(tables[name]).saveAsTable, names[name])
            for name in tables
        )
    )
    return names


def compute_live_digests(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Snapshot the live tables as (table_name, key, digest), with one digest per row."""
    tables = {
        name: spark.table(names[name]).selectExpr(
            f"CAST({key} AS STRING) AS key",
            f"xxhash64(to_json(struct({content_exprs}))) AS digest",
        )
        for name, (key, content_exprs) in _DIGEST_SPECS.items()
    }
    return materialize(stacked(tables, "key", "digest"))


def count_live_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count inserted, deleted, updated and unchanged rows per table between two digest snapshots."""
    combined = before.selectExpr("*", "true AS was").union(
        after.selectExpr("*", "false")
    )
    digest_exprs = {
        "old": "max(IF(was, digest, NULL))",
        "new": "max(IF(was, NULL, digest))",
    }
    return count_per_table(
        summarize(combined, ["table_name", "key"], **digest_exprs),
        list(_DIGEST_SPECS),
        inserted="old IS NULL",
        deleted="new IS NULL",
        updated="old <> new",
        unchanged="old = new",
    )


def _write_people(tables: Warehouse, intake: Intake, policy: Policy) -> None:
    intake.resolve_people(
        tables, policy, _get_optional_table(tables, "person_map")
    ).write(tables)


def _write_organizations(tables: Warehouse, intake: Intake, policy: Policy) -> None:
    rules = intake.rules["org_rules"]
    applied_rules = _get_optional_table(tables, "applied_org_rules")
    catalog = tables["org_catalog"]
    resolve_targets(
        intake.targets,
        catalog,
        rules if applied_rules is None else materialize(rules.subtract(applied_rules)),
        protect_curated=policy.protect_curated,
        earlier_map=_get_optional_table(tables, "target_map"),
        exact_spelling=policy.exact_spelling,
    ).write(tables, catalog_name="staged_catalog")
    updated_catalog = upsert_catalog(catalog, tables["staged_catalog"])
    tables.replace(org_catalog=updated_catalog, applied_org_rules=rules)


def _write_facts(tables: Warehouse, intake: Intake, policy: Policy) -> None:
    donations = intake.donations
    classified, unmatched = classify_donations(
        tables,
        donations,
        intake.staged_ids,
        tables["target_map"],
        tables.codes("currency"),
        policy.time_zone,
        policy.exact_spelling,
    )
    counts = {name: f"count_if(destination = '{name}')" for name in DESTINATIONS}
    output_columns = {
        "facts": FACT_COLUMNS,
        "unloaded_donations": [*donations.columns, "reason"],
    }
    classified, counts = materialize_with(
        nullify_hidden_columns(classified, output_columns), **counts
    )
    if sum(counts.values()) != (input_count := donations.count()):
        raise ConstraintViolation(
            f"{input_count} donations were offered, but {counts} judged"
        )
    unloaded = classified.filter("destination = 'unloaded_donations'").select(
        *donations.columns, "reason"
    )
    tables.replace(unloaded_donations=unloaded, strays=unmatched)
    if policy.strict:
        require_no_violations({"offence": result_offences(tables)})
    tables.append_last(
        "facts", classified.filter("destination = 'facts'").select(FACT_COLUMNS)
    )
    tables.report("donations", offered=input_count, **counts)


def _get_optional_table(tables: Warehouse, name: str) -> DataFrame | None:
    return tables[name] if name in tables else None
