"""A small synthetic dataset of donors, donations and rules, with expected job outputs.

The expected rows were computed by hand, so they are independent of the library and its SQL.
"""

import json
from datetime import UTC, date, datetime

EVE = datetime(2017, 12, 31, 23, 30, tzinfo=UTC)
JUNE = datetime(2018, 6, 1, 12, tzinfo=UTC)
SENTENCE = "hope and clean water too"

_BASE_DONATION = {"donation_contact_id": 1, "donation_currency": "GBP"}
_EXPORT_RECORD = {
    "id": 1,
    "email": " A@x ",
    "donations": [
        _BASE_DONATION
        | {"donation_timestamp": "2018-01-31 23:00:00", "donation_amount": 10},
        _BASE_DONATION
        | {"donation_timestamp": "2018-01-31T23:00:00-02:00", "donation_amount": 5},
    ],
    "reportedIncome": [
        {"income_contact_id": 1, "income_currency": "GBP", "income_amount": "200"}
        | {"income_start_date": "2018-01-01", "income_end_date": "2018-01-31"}
    ],
    "recurringDonations": [
        {"recurring_donation_contact_id": 1, "recurring_donation_target": target}
        for target in (" Clean Watr ", "hopa", 7)
    ],
}

TABLES = {
    "staged_people": [
        {"id": 1, "first_name": "Ada", "last_name": "Quill", "email": "a@x"},
        {"id": 2, "last_name": "Rook", "email": "A@x", "birth_date": date(1950, 1, 2)},
        {"id": 3, "first_name": "Bo", "last_name": "Vale", "email": "b@x"},
        {"id": 4, "first_name": "BO", "last_name": "Vale", "email": "blocked@x"},
        {"id": 5, "first_name": "Cy", "last_name": "Contestabile", "email": "c@x"},
        {"id": 6},
    ],
    "staged_donations": [
        (1, "h1", 1, EVE, "Clean Watre", "GBP", 10),
        (2, None, 2, EVE, "clean watre", "GBP", 10),
        (3, "h1", 3, JUNE, "aid", "GBP", 5),
        (4, None, 4, JUNE, SENTENCE, "GBP", 7),
        (5, None, 9, JUNE, "Wells", "gbp", 1),
        (6, None, 3, None, "wellss", None, None),
        (7, None, 3, JUNE, None, "GBP", 2),
    ],
    "donor_export": [
        (1, "a.json", json.dumps(_EXPORT_RECORD)),
        (2, "a.json", '{"id": "1", "birth_date": "1980"}'),
        (3, "b.json", '{"city": "Bath"}'),
        (4, "b.json", '{"id":'),
    ],
    "do_not_import": [("BLOCKED@x",), ("nobody@x ",), (None,)],
    "remap_emails": [
        (1, "a@x", "n@x"),
        (2, "N@x", "o@x"),
        (3, "p@x", "q@x"),
        (4, "q@x", "p@x"),
        (5, None, "a@x"),
    ],
    "merge_candidates": [
        {"rule_no": 1, "email": "b@x", "person_id": 100},
        {"rule_no": 2, "email": "a@x", "person_id": 999, "skip": True},
    ],
    "org_rules": [
        (1, "WELLS", "clean water", "pumps,cw"),
        (2, "Nets", None, "bed nets"),
        (3, "Help", "AID"),
    ],
    "org_catalog": [
        (10, "Clean Water", ["cw", "aid"], "water"),
        (11, "Clean Waters", ["Aid"], "gone"),
        (12, "Hope"),
    ],
    "registry": [(100, "a@x"), (101, "m@x")],
    "addresses": [("a@x", 100), ("m@x", 101), ("B@x", 101)],
    "code_lists": [("GBP", "currency"), ("water", "slug")],
}
