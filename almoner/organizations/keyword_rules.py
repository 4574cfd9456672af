"""Keyword rules: curated lists of alternative names for an organization."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.functions.keywords import distinct_keywords, split_keywords
from almoner.operators.frames import run_concurrently, materialize, summarize
from almoner.operators.joins import join_with_auto_broadcast
from almoner.operators.numbering import number_rows
from almoner.organizations.catalog import (
    build_catalog_rows,
    last_org_id,
    oldest_by_name,
)

RULE_NAME = "coalesce(remap_to, donation_target)"


@dataclass(frozen=True)
class KeywordMerge:
    """The updated catalog, with affected rows in ``reached``: id, created, rules, last_rule_no."""

    catalog: DataFrame
    reached: DataFrame
    last_id: int


def merge_keywords(
    catalog: DataFrame, rules: DataFrame, last_id: int | None = None
) -> KeywordMerge:
    """Add each rule's keywords to the oldest organization with its name, creating missing ones.

    A rule's name is its remap_to, falling back to its target. Adding keywords is commutative, so
    order matters only for a new organization, whose first rule determines its spelling and id. If
    ``last_id`` is provided, ``catalog`` only needs the organizations that the rules reference.
    """
    rule_keywords = (
        rules.selectExpr("rule_no", "keywords", f"{RULE_NAME} AS name")
        .filter("keywords IS NOT NULL AND name <> ''")
        .selectExpr(
            "*", f"posexplode_outer({split_keywords('keywords')}) AS (at, keyword)"
        )
    )
    additions = summarize(
        rule_keywords,
        ["lower(name) AS name_key"],
        name="min_by(name, rule_no)",
        first_rule_no="min(rule_no)",
        last_rule_no="max(rule_no)",
        rules="count_if(coalesce(at, 0) = 0)",
        added="collect_set(keyword)",
    )
    additions, last_id = run_concurrently(
        lambda: materialize(
            join_with_auto_broadcast(additions, oldest_by_name(catalog), "name_key")
        ),
        lambda: last_org_id(catalog, last_id),
    )
    unmatched = additions.filter("name_id IS NULL")
    new_orgs, last_id = number_rows(unmatched, ["first_rule_no"], "id", last_id)
    matched = additions.filter("name_id IS NOT NULL").selectExpr("*", "name_id AS id")
    merged_keywords = expr(
        f"IF(added IS NULL, keywords, {distinct_keywords('keywords', 'added')})"
    )
    updated = join_with_auto_broadcast(
        catalog, matched.select("id", "added"), "id"
    ).withColumn("keywords", merged_keywords)
    return KeywordMerge(
        updated.drop("added").unionByName(
            build_catalog_rows(new_orgs, distinct_keywords("added"))
        ),
        matched.unionByName(new_orgs).selectExpr(
            "id", "name_id IS NULL AS created", "rules", "last_rule_no"
        ),
        last_id,
    )
