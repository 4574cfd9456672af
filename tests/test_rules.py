"""Tests for interdependent rules: worked examples, long chains and dense dependency graphs.

All organizations and addresses are synthetic test data.
"""

import random

import pytest

from almoner.operators import graphs
from almoner.organizations.matching import AliasMatcher
from almoner.organizations.remap_rules import remap_targets
from almoner.people.remaps import apply_remaps, validate_remaps
from almoner.people.state import PeopleState
from almoner.sources.tables import ParquetTables
from almoner.staging.cleansing import load_staged_donors
from tests import model
from tests.support import (
    assert_same_rows,
    read_tables,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def inputs(spark, tmp_path):
    return lambda **rows_by_table: ParquetTables(
        spark, write_tables(tmp_path, **rows_by_table)
    )


def test_common_words_count_toward_edit_distance_but_not_edit_threshold(inputs, frame):
    names = ["hope", "air fund", "aid fund", "refunds", "safe water", "clean water"]
    expected = {
        "hopa": None,
        "hopes": "hope",
        "aim fund": None,
        "aids fund": "aid fund",
        "refund": None,
        "safe watre": None,
        "clean watre": "clean water",
        "clean water uk": None,
        "clean water fund": None,
    }
    matcher = AliasMatcher(inputs(org_catalog=list(enumerate(names)))["org_catalog"])
    actual = collect_sorted_tuples(
        matcher.pairs(frame("target_key STRING", zip(expected))),
        "target_key",
        "alias_text",
    )
    assert actual == sorted(pair for pair in expected.items() if pair[1])


def test_only_rules_matching_an_existing_organization_add_keywords(inputs):
    tables = inputs(
        org_catalog=[(1, "Clean Water", ["CWF"])],
        org_rules=[
            (1, "Wells", "CLEAN WATER"),
            (2, "Exactly twenty chars", "cwf"),
            (3, "Pumps", "wells"),
            (4, "Nets", "Bed Nets"),
            (5, "Netz", "nets"),
        ],
    )
    remapping = remap_targets(tables["org_catalog"], tables["org_rules"])
    assert collect_sorted_tuples(remapping.catalog, "id", "name", "keywords") == [
        (1, "Clean Water", ["clean water", "cwf", "wells", "Pumps"]),
        (2, "Bed Nets", None),
        (3, "nets", None),
    ]
    match_types = [
        match_type
        for _, match_type in collect_sorted_tuples(
            remapping.rules, "rule_no", "found_by"
        )
    ]
    assert match_types == ["name", "keyword", "keyword", "created", "created"]


def test_chained_and_interdependent_remap_rules_match_reference_model(inputs, tmp_path):
    rng = random.Random(7)
    catalog = [("c0", None), ("ping", None)]
    rule_pairs = [(f"c{i + 1}", f"c{i}") for i in range(400)] + [
        ("a", "ping"),
        *[("b", "a"), ("a", "b")] * 200,
    ]
    for cluster_id in range(300):
        words = [f"t{cluster_id}{letter}" for letter in "abcdefgh"[: rng.randint(3, 8)]]
        catalog += [
            (words[0], None),
            (f"org {cluster_id}", rng.sample(words, rng.randrange(2))),
        ]
        rule_pairs += [rng.choices(words, k=2) for _ in range(rng.randrange(30))]
    rng.shuffle(catalog)
    tables = inputs(
        org_catalog=[(i, *org) for i, org in enumerate(catalog)],
        org_rules=[(i, *pair) for i, pair in enumerate(rule_pairs)],
    )
    remapping = remap_targets(tables["org_catalog"], tables["org_rules"])
    expected = model.OrganizationResolver(read_tables(tmp_path)).remap()
    assert_same_rows(
        collect_sorted_tuples(remapping.rules, "rule_no", "org_id", "found_by"),
        [
            (rule_no, org_id, match_type)
            for rule_no, (_, org_id, match_type) in expected.answers.items()
        ],
    )
    keywords_by_org = {
        org_id: set(keywords or [])
        for org_id, keywords in collect_sorted_tuples(
            remapping.catalog, "id", "keywords"
        )
    }
    assert keywords_by_org == expected.keywords


def test_chained_and_interdependent_email_remaps_match_reference_model(
    inputs, tmp_path
):
    rng = random.Random(8)
    emails = [f"chain{i}@x.example" for i in range(400, -1, -1)]
    remap_pairs, addresses = list(zip(emails, emails[1:]))[::-1], []
    for cluster_id in range(300):
        email_pool = [f"t{cluster_id}{letter}@x.example" for letter in "abcdefghij"]
        emails += rng.choices(email_pool, k=10)
        remap_pairs += [rng.choices(email_pool, k=2) for _ in range(rng.randrange(15))]
        addresses += [
            (e, rng.randrange(500)) for e in rng.sample(email_pool, rng.randrange(3))
        ]
    tables = inputs(
        staged_people=[{"id": i, "email": email} for i, email in enumerate(emails)],
        remap_emails=[(i, *pair) for i, pair in enumerate(remap_pairs)],
        addresses=addresses,
    )
    donors = load_staged_donors(tables)
    state = PeopleState.start(tables["registry"], tables["addresses"])
    state = state.after(
        apply_remaps(validate_remaps(tables["remap_emails"], donors), donors, state)
    )
    expected = model.PersonResolver(read_tables(tmp_path)).remap()
    assert set(range(400)) <= expected.applied_remaps.keys()
    links = collect_sorted_tuples(
        state.person_map, "entity_id", "person_id", "stage", "new_registration"
    )
    assert_same_rows(
        links, [(donor_id, *link) for donor_id, link in expected.links.items()]
    )
    assert_same_rows(collect_sorted_tuples(state.addresses), expected.addresses)
    assert_same_rows(collect_sorted_tuples(state.registry), expected.registry_rows())


def test_deep_branching_rule_dependencies_are_resolved_by_bisection(
    inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(graphs, "CONTRACTING_PASSES", 1)
    rng = random.Random(2)
    words = [f"word {i}" for i in range(12)]
    catalog = [(i, f"org {i}", [word]) for i, word in enumerate(words)]
    offsets = (rng.randrange(len(words) - 1) for _ in range(500))
    rules = [
        (n, *rng.sample(words[offset : offset + 2], 2))
        for n, offset in enumerate(offsets)
    ]
    tables = inputs(org_catalog=catalog, org_rules=rules)
    expected = model.OrganizationResolver(read_tables(tmp_path)).remap().answers
    resolved_df = remap_targets(tables["org_catalog"], tables["org_rules"]).rules
    assert collect_sorted_tuples(resolved_df, "rule_no", "org_id") == [
        (n, org_id) for n, (_, org_id, _) in expected.items()
    ]
