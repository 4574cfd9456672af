"""Tests for a small migration from downloaded files. All donors and rules are synthetic."""

import json
import shutil
from datetime import date

import pytest
from almoner.donations.facts import load_facts
from almoner.operators import joins
from almoner.sources.store import Store
from almoner.sources.tables import SCHEMAS
from tests.support import rows_moved, collect_sorted_tuples, write_table, write_tables

BIRTH_DATE = date(1940, 1, 1)
FACTS_SCHEMA = """id BIGINT, person_id BIGINT, organization_id BIGINT, currency_code STRING,
    amount DECIMAL(38, 9), donation_date DATE"""


def make_donor_record(person_id, email, *targets, **extra_fields):
    base_donation = {
        "donation_contact_id": person_id,
        "donation_timestamp": "2018-06-30T23:30:00Z",
    }
    donations = [{**base_donation, "donation_target": target} for target in targets]
    return {"id": person_id, "email": email, "donations": donations, **extra_fields}


@pytest.fixture(scope="module")
def download(spark, tmp_path_factory):
    download_dir = write_tables(
        tmp_path_factory.mktemp("download"),
        registry=[
            {"id": 100, "email": "a@x.example", "birth_date": BIRTH_DATE},
            (101, "m@x.example"),
        ],
        addresses=[("a@x.example", 100), ("m@x.example", 101)],
        org_catalog=[(1, "Clean Water for People"), (2, "Bed Nets")],
    )
    records = [
        make_donor_record(1, "A@x.example", "Clean Watre for People"),
        make_donor_record(2, "b@x.example", "Own Cause", "OWN CAUSE"),
        make_donor_record(3, "c@x.example", "Wells"),
        make_donor_record(4, "blocked@x.example", "Bed Netz"),
        make_donor_record(5, "e@x.example", "Wells", last_name="Contestabile"),
        make_donor_record(6, "f@x.example", "Wells", birth_date="1980"),
    ]
    files = {
        "donor_export/donors.json": json.dumps(records, indent=2),
        "rule_sheets/Rules - do_not_import.csv": "email\nBLOCKED@x.example\n",
        "rule_sheets/Rules - remap_emails.csv": "old,new\na@x.example,a2@x.example\n",
        "rule_sheets/Rules - merge_candidates.csv": "header\n,,c@x.example,,,,101,,\n",
        "rule_sheets/Rules - org_rules.csv": (
            "header\nWells,clean water for people,\nClean Watre for People,Bed Nets,\n"
        ),
    }
    for name, text in files.items():
        (download_dir / name).parent.mkdir(exist_ok=True)
        (download_dir / name).write_text(text)
    return download_dir


def test_large_load_scans_donations_at_most_four_times_and_classifies_every_row(
    spark, frame, large, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.01)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    num_rows = 12_000
    rows = [{"id": i, "contact_id": i % 3, "target": "Nets"} for i in range(num_rows)]
    donations_df = frame(SCHEMAS["staged_donations"], rows)
    store = Store(spark, tmp_path / "live")
    store.publish(
        person_map=frame(
            "entity_id BIGINT, person_id BIGINT, primary_email STRING", [(0, 100)]
        ),
        registry=frame(SCHEMAS["registry"], [(100,)]),
        org_catalog=frame(SCHEMAS["org_catalog"], [(1, "Bed Nets")]),
        facts=frame(FACTS_SCHEMA, [(0, 100, 1), (3, 100, 1, "GBP")]),
    )
    target_map_df = frame("target_key STRING, org_id BIGINT", [("nets", 1)])
    lookup_dfs = (
        frame("id BIGINT", [(0,), (1,)]),
        target_map_df,
        frame("code STRING", []),
    )
    with rows_moved(spark, tmp_path / "log") as metrics, store.transaction() as live:
        load_facts(live, donations_df, *lookup_dfs)
    assert metrics["read"] < 4.1 * num_rows and metrics["written"] < 1.1 * num_rows
    assert collect_sorted_tuples(
        live["unloaded_donations"].groupBy("reason").count()
    ) == [
        ("id_taken", 1),
        ("removed_donor", num_rows / 3),
        ("unknown_donor", num_rows / 3),
    ]
    assert (
        collect_sorted_tuples(live["already_loaded"]) == [(0,)]
        and live["facts"].count() == num_rows / 3
    )
