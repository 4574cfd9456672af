"""Hand-written edge cases for export parsing. All records are synthetic test data."""

import json
import random
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from almoner.export.audit import profile_keys
from almoner.export.conversion import to_typed_records
from almoner.export.normalize import (
    NormalizedExport,
    extract_table,
    extract_issues,
    extract_table_rows,
)
from almoner.export.schema import (
    CHILD_TABLES,
    DONATIONS_TABLE,
    GROUP_TABLES,
    PERSON_TABLE,
    RECURRING_DONATIONS_TABLE,
    TABLES,
)
from almoner.sources.tables import SCHEMAS
from tests.support import collect_sorted_tuples

MEMBERSHIP = GROUP_TABLES[0]


@pytest.fixture
def export(frame):
    def make_export(*records, numbers=None):
        texts = [
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        ]
        numbers = numbers or range(1, len(texts) + 1)
        return frame(
            SCHEMAS["donor_export"], [(n, "a.json", t) for n, t in zip(numbers, texts)]
        )

    return make_export


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_empty_string_becomes_null_and_whitespace_becomes_empty(export):
    record = {
        "first_name": "\t Robin  Lee\N{NO-BREAK SPACE}",
        "last_name": "",
        "city": " ",
        "phone": 0,
    }
    actual = collect_sorted_tuples(
        extract_table(export(record, {"city": None}), PERSON_TABLE), *record
    )
    assert actual == [("Robin  Lee", None, "", "0")]


def test_numbers_are_normalized_to_plain_decimal_notation(export):
    expected = {"1e5": "100000", "12345678.9e3": "12345678900", "1.50E-7": "0.00000015"}
    expected |= {"10.0": "10", "12.50": "12.5", "-0e0": "0", '"1.0E5"': "1.0E5"}
    records_df = export(*(f'{{"id": 1E2, "city": {number}}}' for number in expected))
    actual = collect_sorted_tuples(
        extract_table(records_df, PERSON_TABLE), "record_no", "id", "city"
    )
    assert [row[1:] for row in actual] == [(100, text) for text in expected.values()]


def test_numbers_are_parsed_without_precision_loss(export):
    rng = random.Random(1)
    numbers = [
        "1e400",
        "-1E-400",
        "1" * 42,
        "9" * 38,
        "0." + "0" * 37 + "12",
        "0e99999999999",
    ]
    for _ in range(200):
        integer_part, fraction = (
            rng.randrange(10 ** rng.randrange(45)) for _ in range(2)
        )
        exponent = rng.choice(
            ["", f"e{rng.randint(-50, 50)}", f"E+0{rng.randrange(9)}"]
        )
        numbers.append(
            f"{rng.choice([integer_part, -integer_part])}{rng.choice(['', f'.{fraction}0'])}"
        )
        numbers[-1] += exponent
    expected = [format(Decimal(number) or 0, "f") for number in numbers]
    expected = [
        text.rstrip("0").rstrip(".") if "." in text else text for text in expected
    ]
    records_df = export(
        *(f'{{"phone": "\\": 1e2,", "city":\n {number} }}' for number in numbers)
    )
    actual = collect_sorted_tuples(
        extract_table(records_df, PERSON_TABLE), "record_no", "phone", "city"
    )
    assert [row[1:] for row in actual] == [('": 1e2,', text) for text in expected]
    assert collect_sorted_tuples(profile_keys(records_df), "json_key", "n_number")[
        0
    ] == ("city", len(numbers))


def test_numbers_are_stored_exactly_or_reported_as_issues(export):
    ids = ["9007199254740993e0", "1.000000000000000000001e0", "1e40", "1e5000"]
    malformed = ['{"a": 1, 1e400: 2}', '{"id": 01e2}', '{"id": 1e2e2}', '{"id": 1.e2}']
    typed_df = to_typed_records(
        export(*(f'{{"id": {text}}}' for text in ids), *malformed), audited=True
    )
    assert collect_sorted_tuples(
        typed_df.filter("readable"), "record_no", "person.id"
    ) == [(1, 9007199254740993), (2, None), (3, None), (4, None)]
    assert collect_sorted_tuples(extract_issues(typed_df), "record_no", "raw_text") == [
        (2, "1.000000000000000000001"),
        (3, "1" + "0" * 40),
        (4, None),
    ]


def test_flag_truthiness_depends_on_json_type(export):
    values = ["0", "false", " ", [], 0, "", None, False]
    records_df = export(*({"membershipstatus__is_member": value} for value in values))
    actual = collect_sorted_tuples(
        extract_table(records_df, MEMBERSHIP),
        "record_no",
        "is_member",
        "trying_out_giving",
    )
    assert actual == [(record_no, record_no <= 4, None) for record_no in range(1, 9)]


def test_timestamps_without_offset_default_to_utc(export):
    timestamps = [
        "2018-06-30 23:30:00",
        "2018-07-01T05:00:00+05:30",
        "2018-06-30",
        "2018",
    ]
    record = {"donations": [{"donation_timestamp": text} for text in timestamps]}
    expected_ts = utc_datetime(2018, 6, 30, 23, 30)
    actual = collect_sorted_tuples(
        extract_table(export(record), DONATIONS_TABLE), "element_no", "created_at"
    )
    assert actual == [(1, expected_ts), (2, expected_ts), (3, None), (4, None)]


def test_recurring_donation_end_is_parsed_as_unix_seconds(export):
    end_values = [0, "1500000000.25", "soon", 10**15]
    record = {
        "recurringDonations": [
            {"recurring_donation_end_timestamp": end} for end in end_values
        ]
    }
    actual = collect_sorted_tuples(
        extract_table(export(record), RECURRING_DONATIONS_TABLE),
        "element_no",
        "end_timestamp",
    )
    assert [end for _, end in actual] == [
        utc_datetime(1970, 1, 1),
        utc_datetime(2017, 7, 14, 2, 40, 0, 250000),
        None,
        None,
    ]


def test_amounts_keep_digits_beyond_double_precision(export):
    record = '{"donations": [{"donation_amount": 1234567890123456.0000000015}]}'
    actual = collect_sorted_tuples(
        extract_table(export(record), DONATIONS_TABLE), "amount"
    )
    assert actual == [(Decimal("1234567890123456.000000002"),)]


def test_megabyte_record_is_converted_without_truncation(export):
    long_target = "word " * 100_000 + "end"
    elements = [{"donation_target": "t" * 80, "donation_amount": 1}] * 6000
    record = {
        "donations": [
            *elements,
            {"donation_target": f" {long_target}\n", "donation_amount": 1},
        ]
    }
    donations_df = extract_table(export(record), DONATIONS_TABLE)
    assert collect_sorted_tuples(donations_df, "sum(amount)", "max(target)") == [
        (6001, long_target)
    ]


def test_duplicate_json_keys_keep_last_value(export):
    records_df = export(
        '{"id": 1, "id": 2, "donations": [{"donation_target": 1, "donation_target": 2}]}'
    )
    assert collect_sorted_tuples(
        to_typed_records(records_df, [PERSON_TABLE, DONATIONS_TABLE]),
        "person.id",
        "donations.target",
    ) == [(2, ["2"])]


def test_elements_can_inherit_parent_id_or_use_first_element_columns(export):
    elements = [
        {"donation_target": None},
        {"donation_target": "b", "donation_contact_id": 9},
    ]
    records_df = export({"id": 7, "donations": elements})

    def collect_donations(**options):
        df = extract_table_rows(
            to_typed_records(records_df, [DONATIONS_TABLE], **options), DONATIONS_TABLE
        )
        return collect_sorted_tuples(df, "target", "contact_id")

    assert collect_donations() == [(None, None), ("b", 9)]
    assert collect_donations(inherit_ids=True) == [(None, 7), ("b", 9)]
    assert collect_donations(first_element_columns=True) == [(None, None), ("b", None)]


@pytest.mark.parametrize("numbers", [(5, 1, 3), (2**62, -(2**62), 0)])
def test_child_ids_increase_in_record_order_with_sparse_record_numbers(export, numbers):
    record = {
        "recurringDonations": [{}],
        "donations": [{}, 1, {}],
        "reportedIncome": [{}],
    }
    typed_df = to_typed_records(export(*[record] * 3, numbers=numbers), CHILD_TABLES)
    normalized = NormalizedExport.store(typed_df, CHILD_TABLES, ids_after=1000)
    rows = sorted(
        row
        for table_index, table in enumerate(CHILD_TABLES)
        for row in collect_sorted_tuples(
            normalized.rows(table), "record_no", str(table_index), "element_no", "id"
        )
    )
    ids = [1000, *(row[-1] for row in rows), normalized.last_id + 1]
    assert len(rows) == 12 and ids == sorted(set(ids)) and normalized.last_id == 1015
