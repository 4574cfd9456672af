"""Check that trained models are accurate on held-out data, without data leakage."""

import shutil

import pytest
from almoner.people.linkage import link_unknown_people
from almoner.sources.tables import SCHEMAS, ParquetTables
from tests.model import lower
from tests.support import collect_sorted_tuples, write_table

use_sample_dataset = pytest.mark.parametrize("dataset", ["sample"])


def test_linkage_recovers_people_with_held_out_secondary_addresses(spark, datasets):
    tables = ParquetTables(spark, datasets["sample"])
    people_df = tables["staged_people"]
    registry_df = tables["registry"]
    primary_emails_df = registry_df.selectExpr("lower(email) AS email")
    held_out_df = (
        tables["addresses"]
        .selectExpr("lower(email) AS email", "person_id")
        .join(primary_emails_df, "email", "anti")
    )
    donor_emails_df = people_df.selectExpr("id", "lower(email) AS email")
    ground_truth = dict(
        collect_sorted_tuples(
            donor_emails_df.join(held_out_df, "email"), "id", "person_id"
        )
    )
    links_df, model = link_unknown_people(people_df, registry_df, primary_emails_df)
    predicted = dict(
        collect_sorted_tuples(links_df.filter("linked"), "entity_id", "person_id")
    )
    true_positives = sum(
        predicted.get(entity_id) == person_id
        for entity_id, person_id in ground_truth.items()
    )
    assert true_positives / len(predicted.keys() & ground_truth.keys()) >= 0.95
    assert true_positives / len(ground_truth) >= 0.7
    assert model.bits("birth_date", "same") > 0 > model.bits("birth_date", "different")


def test_common_name_alone_does_not_create_a_link(frame):
    # Synthetic data: a third of the registry share one name and differ only by email.
    registry = [
        (
            i,
            f"p{i}@x.example",
            *(("Sam", "Doe") if i % 3 == 0 else (f"{i}first", f"{i}last")),
        )
        for i in range(900)
    ]
    people = [(i, f"p{i}@y.example", *row[2:]) for i, row in enumerate(registry[:200])]
    people.append((999, "other@y.example", "Sam", "Doe"))
    links_df, _ = link_unknown_people(
        frame(SCHEMAS["registry"], people),
        frame(SCHEMAS["registry"], registry),
        frame(SCHEMAS["addresses"], []),
    )
    assert collect_sorted_tuples(
        links_df.filter("linked"), "entity_id", "person_id"
    ) == [(i, i) for i in range(200)]


def test_same_name_candidate_with_matching_domain_is_preferred_over_lower_id(frame):
    # Synthetic data: pairs with the same name, where the higher id has the donor's email domain.
    registry = [
        (i, f"p{i}@d{i % 50}.example", f"{i // 2}ann", f"{i // 2}doe")
        for i in range(40)
    ]
    registry += [
        (i, f"p{i}@d{i % 50}.example", f"{i}first", f"{i}last") for i in range(40, 600)
    ]
    people = [
        (i, f"q{i}@d{i % 50}.example", *names) for i, _, *names in registry[1:400:2]
    ]
    links_df, model = link_unknown_people(
        frame(SCHEMAS["registry"], people),
        frame(SCHEMAS["registry"], registry),
        frame(SCHEMAS["addresses"], []),
    )
    assert model.bits("domain", "same") > model.bits("domain", "different")
    assert collect_sorted_tuples(links_df, "entity_id", "person_id") == [
        (i, i) for i, *_ in people
    ]
