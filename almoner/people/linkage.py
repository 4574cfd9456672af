"""Probabilistic record linkage for people who share no email with the registry.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", JASA 1969). A field's match
weight is the log ratio of its m probability (for records of the same person) to its u probability
(for records of different people). The u probabilities are estimated from registry people, who are
distinct; the m probabilities are learned by expectation maximization. No labelled pairs are used.

Pairs are never enumerated within a block. For each blocking rule, the registry is reduced to a few
representative records with counts per value, so a name shared by millions costs no more than a
rare one. A skipped record never agrees on more fields than its representative does.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame

from almoner.functions.text import email_domain, email_local_part
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    materialize_with,
    repartition_if_small,
    summarize,
)
from almoner.operators.joins import lookup, materialize_if_large

LINK_PROBABILITY = 0.9
EM_ITERATIONS = 100

# SQL that normalizes each field. The stem lets a shortened first name count as similar.
COMPARISON_FIELDS = {
    "first_name": "nullif(lower(trim(first_name)), '')",
    "stem": "nullif(left(lower(trim(first_name)), 3), '')",
    "last_name": "nullif(lower(trim(last_name)), '')",
    "birth_date": "birth_date",
    "local_part": email_local_part("trim(email)"),
    "domain": email_domain("email"),
}
# Comparison levels per field. The level is null if the field is missing on either side.
LEVELS = {
    "first_name": ("same", "similar", "different"),
    "last_name": ("same", "different"),
    "birth_date": ("same", "different"),
    "local_part": ("same", "different"),
    "domain": ("same", "different"),
}
# Every field combination that is more selective than a first name or a birth date alone.
BLOCKING_RULES = [
    fields
    for combination in product(
        ("", "stem", "first_name"),
        ("", "last_name"),
        ("", "birth_date"),
        ("", "local_part"),
    )
    if len(fields := [field for field in combination if field]) > 1
    or fields in (["last_name"], ["local_part"])
]

LevelProbabilities = dict[str, dict[str, float]]
ComparisonPattern = tuple[str | None, ...]


@dataclass(frozen=True)
class LinkageModel:
    """The m (``one_person``) and u (``two_people``) probabilities per field and comparison level.

    People with the same last name share a first name more often than others, so ``two_people``
    stores that case separately as 'family_first_name'. ``prior_odds`` are the odds that a pair
    matches before any field is compared.
    """

    one_person: LevelProbabilities
    two_people: LevelProbabilities
    prior_odds: float

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[ComparisonPattern, int],
        u_probs: LevelProbabilities,
        num_people: int,
        registry_size: int,
    ) -> "LinkageModel":
        """Fit by EM from the pair count per comparison pattern and the sizes of both datasets."""
        initial_m_probs = {
            f: _normalize_counts({lv: 9 if lv == "same" else 1 for lv in LEVELS[f]})
            for f in LEVELS
        }
        model = cls(initial_m_probs, u_probs, 1 / max(registry_size, 1))
        for _ in range(EM_ITERATIONS):
            level_counts = {
                field: Counter(dict.fromkeys(levels, 1.0))
                for field, levels in LEVELS.items()
            }
            total_matches = 0.0
            for pattern, num_pairs in sorted(pattern_counts.items(), key=str):
                odds = model.prior_odds * 2 ** model._pattern_bits(pattern)
                expected_matches = num_pairs * odds / (1 + odds)
                total_matches += expected_matches
                for field, level in zip(LEVELS, pattern):
                    if level:
                        level_counts[field][level] += expected_matches
            match_rate = min((total_matches + 1) / (num_people + 2), 0.99)
            model = replace(
                model,
                one_person={
                    field: _normalize_counts(counts)
                    for field, counts in level_counts.items()
                },
                prior_odds=match_rate / (1 - match_rate) / max(registry_size, 1),
            )
        return model

    def bits(self, field: str, level: str, same_last_name: bool = False) -> float:
        """Return the match weight of a comparison level, log2(m / u)."""
        u_key = (
            "family_first_name" if field == "first_name" and same_last_name else field
        )
        return math.log2(self.one_person[field][level] / self.two_people[u_key][level])

    def figures(self) -> dict[str, float]:
        weights = {
            f"{f}_{level}": self.bits(f, level) for f in LEVELS for level in LEVELS[f]
        }
        return {**weights, "prior_odds": self.prior_odds}

    def match_weight(self) -> str:
        """Return SQL for a pair's total match weight, given its comparison level columns."""

        def total_weight_sql(same_last_name: bool) -> str:
            cases = {
                f: " ".join(
                    f"WHEN '{lv}' THEN {self.bits(f, lv, same_last_name)!r}D"
                    for lv in levels
                )
                for f, levels in LEVELS.items()
            }
            return " + ".join(
                f"CASE {field} {when_clauses} ELSE 0D END"
                for field, when_clauses in cases.items()
            )

        return f"IF(last_name = 'same', {total_weight_sql(True)}, {total_weight_sql(False)})"

    def _pattern_bits(self, pattern: ComparisonPattern) -> float:
        levels = dict(zip(LEVELS, pattern))
        same_last_name = levels["last_name"] == "same"
        return sum(
            self.bits(field, level, same_last_name)
            for field, level in levels.items()
            if level
        )


def link_unknown_people(
    people: DataFrame, registry: DataFrame, addresses: DataFrame
) -> tuple[DataFrame, LinkageModel]:
    """Find the most likely registry match for each person with an unknown email.

    Each row has entity_id, person_id, each field's comparison level, the ``match_weight``, the
    ``probability`` that this is the right person rather than another candidate or no match, and
    whether that meets the threshold to be ``linked``. People with no candidates are omitted.
    """
    emails = addresses.select("email").union(registry.select("email"))
    known_emails = emails.selectExpr("lower(email) AS email_key").distinct()
    keyed_people = people.selectExpr("*", "lower(email) AS email_key")
    (unmatched_profiles, num_unmatched), (registry_profiles, registry_size) = (
        run_concurrently(
            lambda: _build_comparison_profiles(
                lookup(keyed_people, known_emails, "email_key", "left_anti")
            ),
            lambda: _build_comparison_profiles(registry),
        )
    )
    pairs, u_probs = run_concurrently(
        lambda: materialize(
            _compare_candidate_pairs(unmatched_profiles, registry_profiles)
        ),
        lambda: _estimate_u_probabilities(registry_profiles),
    )
    pattern_rows = summarize(pairs, list(LEVELS), pairs="sum(alike)").collect()
    pattern_counts = {
        tuple(row[field] for field in LEVELS): row.pairs for row in pattern_rows
    }
    model = LinkageModel.fit(pattern_counts, u_probs, num_unmatched, registry_size)

    scored_pairs = pairs.selectExpr("*", f"{model.match_weight()} AS match_weight")
    odds_expr = f"{model.prior_odds!r}D * pow(2, match_weight)"
    best_matches = summarize(
        scored_pairs,
        ["entity_id"],
        link=f"""min_by(struct(person_id, {", ".join(LEVELS)}, match_weight),
            struct(-match_weight, person_id))""",
        probability=f"round(max({odds_expr}) / (1 + sum(alike * {odds_expr})), 6)",
    )
    linked_expr = f"probability >= {LINK_PROBABILITY} AS linked"
    return (
        best_matches.selectExpr("entity_id", "link.*", "probability", linked_expr),
        model,
    )


def _build_comparison_profiles(people: DataFrame) -> tuple[DataFrame, int]:
    profiles = people.selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in COMPARISON_FIELDS.items())
    )
    profiles, metrics = materialize_with(profiles, n="count(1)")
    return profiles, metrics["n"]


def _blocking_keys_sql(combinations: list[list[str]]) -> str:
    """Return SQL for an array of hashes, one per field combination; null if a field is missing."""
    keys = (
        f"""IF({" OR ".join(f"{field} IS NULL" for field in fields)}, NULL,
            xxhash64({index}, {", ".join(fields)}))"""
        for index, fields in enumerate(combinations)
    )
    return f"array({', '.join(keys)})"


def _compare_candidate_pairs(
    unmatched_profiles: DataFrame, registry_profiles: DataFrame
) -> DataFrame:
    """Compare each unmatched person with the representative records of their blocks.

    Returns entity_id, person_id, ``alike`` (the number of records represented) and the levels.
    """

    def with_blocking_keys(profiles: DataFrame) -> DataFrame:
        keys_expr = (
            f"explode(array_compact({_blocking_keys_sql(BLOCKING_RULES)})) AS agreement"
        )
        return repartition_if_small(profiles, "id").selectExpr("*", keys_expr)

    # A missing field scores higher than a mismatch, so each null pattern has its own representatives.
    null_pattern_expr = (
        f"hash({', '.join(f'{field} IS NULL' for field in LEVELS)}) AS gaps"
    )
    block_keys = ["agreement", "gaps"]
    domain_counts = materialize(
        summarize(
            with_blocking_keys(registry_profiles),
            ["agreement", null_pattern_expr, "domain"],
            lowest="min(id)",
            n="count(1)",
        )
    )
    representatives = summarize(
        domain_counts, block_keys, head="min(struct(lowest, domain))", members="sum(n)"
    )
    blocks = summarize(
        lookup(domain_counts, representatives, block_keys),
        [*block_keys, "head", "members"],
        runner_up="min(lowest) FILTER (WHERE lowest > head.lowest)",
    )
    # Per block, pair each person with the lowest id in their email domain and the lowest outside it.
    candidates = lookup(
        unmatched_profiles,
        materialize(blocks),
        "agreement",
        "inner",
        expand=with_blocking_keys,
    )
    other_id_expr = "IF(head.domain = domain, runner_up, head.lowest) AS other"
    candidates = materialize_if_large(
        candidates.selectExpr("id", *block_keys, "domain", other_id_expr, "members")
    )
    candidates = lookup(candidates, domain_counts, [*block_keys, "domain"]).selectExpr(
        "id",
        "stack(2, lowest, n, other, members - coalesce(n, 0)) AS (person_id, alike)",
    )
    pairs = summarize(
        candidates.dropna(), ["id AS entity_id", "person_id"], alike="min(alike)"
    )
    pairs = lookup(
        pairs,
        registry_profiles.selectExpr("id AS person_id", "struct(*) AS b"),
        "person_id",
    )
    pairs = pairs.join(
        unmatched_profiles.selectExpr("id AS entity_id", "struct(*) AS a"), "entity_id"
    )
    similar_clauses = {"first_name": "WHEN a.stem = b.stem THEN 'similar'"}
    level_exprs = (
        f"""CASE WHEN a.{field} = b.{field} THEN 'same' {similar_clauses.get(field, "")}
            WHEN a.{field} <> b.{field} THEN 'different' END AS {field}"""
        for field in LEVELS
    )
    return pairs.selectExpr("entity_id", "person_id", "alike", *level_exprs)


def _estimate_u_probabilities(registry_profiles: DataFrame) -> LevelProbabilities:
    """Estimate each level's probability for two different registry people from value counts."""
    combinations = [[field] for field in COMPARISON_FIELDS] + [
        ["first_name", "last_name"],
        ["stem", "last_name"],
    ]
    values = registry_profiles.selectExpr(
        f"posexplode({_blocking_keys_sql(combinations)}) AS (at, value)"
    ).dropna()
    value_counts = summarize(values, ["at", "value"], n="CAST(count(1) AS DOUBLE)")
    rate_expr = "(sum(n * (n - 1)) + 1) / (sum(n) * (sum(n) - 1) + 2)"
    rates_by_index = dict(summarize(value_counts, ["at"], rate=rate_expr).collect())
    rates = {
        " ".join(fields): rates_by_index.get(index, 0.5)
        for index, fields in enumerate(combinations)
    }

    def estimate_first_name_probs(same: float, same_stem: float) -> dict[str, float]:
        similar = max(same_stem - same, same / 100)
        different = max(1 - same_stem, 0.01)
        return _normalize_counts(
            {"same": same, "similar": similar, "different": different}
        )

    last_name_rate = rates["last_name"]
    return {
        **{
            field: {"same": rates[field], "different": 1 - rates[field]}
            for field in LEVELS
        },
        "first_name": estimate_first_name_probs(rates["first_name"], rates["stem"]),
        "family_first_name": estimate_first_name_probs(
            rates["first_name last_name"] / last_name_rate,
            rates["stem last_name"] / last_name_rate,
        ),
    }


def _normalize_counts(counts: Mapping[str, float]) -> dict[str, float]:
    total = sum(counts.values())
    return {level: count / total for level, count in counts.items()}
