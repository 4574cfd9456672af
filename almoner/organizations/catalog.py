"""Lookups, inserts and upserts for the organization catalog."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from almoner.functions.keywords import distinct_keywords, join_keywords
from almoner.operators.frames import run_concurrently, materialize, summarize
from almoner.operators.joins import join_with_auto_broadcast, lookup
from almoner.operators.merges import first_per_key, upsert_columns
from almoner.operators.numbering import max_value, number_rows


def aliases_of(catalog: DataFrame) -> DataFrame:
    """Return (org_id, alias_text, is_name) for each distinct lowercased name and keyword."""
    texts_sql = "concat(array(name), coalesce(keywords, array()))"
    aliases_sql = (
        f"array_distinct(transform(array_compact({texts_sql}), text -> lower(text)))"
    )
    return catalog.selectExpr(
        "id", "name", f"explode({aliases_sql}) AS alias_text"
    ).selectExpr("id AS org_id", "alias_text", "alias_text = lower(name) AS is_name")


def alias_owners(aliases: DataFrame) -> DataFrame:
    """Return (alias_text, org_id) with the lowest organization id for each alias."""
    return summarize(aliases, ["alias_text"], org_id="min(org_id)")


def oldest_by_name(catalog: DataFrame) -> DataFrame:
    """Return (name_key, name_id) for the oldest organization with each name, ignoring case."""
    names = catalog.selectExpr("lower(name) AS name_key", "id AS name_id", "created_at")
    oldest_first = ["created_at IS NULL", "created_at", "name_id"]
    return first_per_key(names, ["name_key"], oldest_first).drop("created_at")


def find_organizations(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ids of the oldest name match and the lowest keyword match for each ``name_key``."""
    keywords = catalog.selectExpr("id", "explode(array_compact(keywords)) AS keyword")
    keyword_ids = summarize(
        keywords, ["lower(keyword) AS name_key"], keyword_id="min(id)"
    )
    with_name_id = lookup(df, oldest_by_name(catalog), "name_key")
    return lookup(with_name_id, keyword_ids, "name_key", keys_like=df)


def with_org_name(
    df: DataFrame, catalog: DataFrame, org_id: str = "org_id", name: str = "org_name"
) -> DataFrame:
    """Add the name of the organization referenced by the ``org_id`` column."""
    return lookup(df, catalog.selectExpr(f"id AS {org_id}", f"name AS {name}"), org_id)


def build_catalog_rows(
    organizations: DataFrame, keywords_sql: str = "NULL"
) -> DataFrame:
    """Build catalog rows from ``id`` and ``name`` columns, stamped with the current time."""
    now = lit(datetime.now(timezone.utc))
    return organizations.selectExpr(
        "id",
        "name",
        f"CAST({keywords_sql} AS ARRAY<STRING>) AS keywords",
        "CAST(NULL AS STRING) AS organization_slug",
        "CAST(NULL AS STRING) AS url",
    ).withColumns({"created_at": now, "updated_at": now})


def last_org_id(catalog: DataFrame, known_id: int | None = None) -> int:
    """Return ``known_id`` if provided, otherwise scan the catalog for its highest id."""
    return max_value(catalog.select("id")) if known_id is None else known_id


def get_or_create(
    targets: DataFrame, catalog: DataFrame, last_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Fill each null ``org_id`` by exact name match on ``donation_target``, creating it if absent.

    Returns the targets with a ``created`` flag, and the catalog rows for the newly created
    organizations.
    """
    ids_by_name = summarize(catalog, ["name AS donation_target"], bearer="min(id)")
    filled = join_with_auto_broadcast(targets, ids_by_name, "donation_target")
    filled, last_id = run_concurrently(
        lambda: materialize(filled.withColumn("org_id", coalesce("org_id", "bearer"))),
        lambda: last_org_id(catalog, last_id),
    )
    filled = filled.selectExpr(*targets.columns, "org_id IS NULL AS created")
    created = number_rows(
        filled.filter("created"), ["target_key"], "org_id", last_id
    ).rows
    new_rows = build_catalog_rows(
        created.selectExpr("org_id AS id", "donation_target AS name")
    )
    return filled.filter("NOT created").unionByName(created), new_rows


def upsert_catalog(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Insert new organizations from the staged catalog and update only keywords on the rest."""
    return upsert_columns(live, staged, "id", ["keywords"])


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each organization in ``after`` as 'inserted', 'updated' or 'unchanged'."""
    previous_keywords = before.selectExpr(
        "id", f"{distinct_keywords('keywords')} AS earlier"
    )
    outcome_sql = f"""CASE WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier = {distinct_keywords("keywords")} THEN 'unchanged' ELSE 'updated' END"""
    return after.join(previous_keywords, "id", "left").selectExpr(
        "name",
        "id",
        f"{join_keywords('keywords')} AS keywords",
        "organization_slug",
        "url",
        f"{outcome_sql} AS outcome",
    )
