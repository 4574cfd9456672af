"""Generate small edge-case input tables with frequent key and value collisions.

All people, addresses, organizations and malformed records are synthetic. Values are drawn from
small pools, so chained rules, duplicate keys and dangling foreign keys are unrealistically common.
"""

import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal

from almoner.export import schema
from almoner.sources.tables import SHEET_COLUMNS

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIRST_NAMES = [
    "Ada",
    "ADA",
    "Adaline",
    "Bo",
    "Émile",
    "émile",
    "Emile",
    "Bo ",
    "",
    None,
]
LAST_NAMES = [
    "Quill",
    "quill",
    "Rook",
    "Rook",
    "Ørn",
    "Vale",
    "Vale",
    "",
    None,
    "Contestabile",
]
ORGANIZATIONS = [
    *(
        "Clean Water Fund",
        "clean water fund",
        "Clean Waters Fund",
        "Clean Water",
        "Water",
    ),
    *(
        "Aid Fund",
        "Air Fund",
        "Aids Fund",
        "Hope",
        "Hopes",
        "Café Société",
        "Cafe Societe",
    ),
    *(
        "Вода для всех",
        "Rain 💧 Trust",
        "Nets (UK) Ltd.",
        "a.b",
        "fufoundationnd",
        "Refund",
        "",
    ),
    *(
        "Bed Net Foundation",
        "Red Net Foundation",
        "Bed Nets Foundation",
        "& Co",
        "Line\nBreak",
    ),
]
NICKNAMES = [f"{letter}{digit}" for letter in "kKmw" for digit in range(12)]
CURRENCIES = ["GBP", "GBP", "GBP", "USD", "USD", "gbp", "XXX", "", None]
AMOUNTS = [
    "10",
    "10",
    "25.5",
    "0",
    "-3.25",
    "0.000000001",
    "98765432109876.123456789",
    None,
]
TIMESTAMPS = [
    datetime(2017, 12, 31, 23, 59, 59, 999999, timezone.utc),
    datetime(2018, 1, 1, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc),
    datetime(2014, 6, 1, 12, 30, tzinfo=timezone.utc),
    None,
]
BIRTH_DATES = [date(1950, 1, 2), date(1980, 2, 29), date(1999, 12, 31), None, None]

EDGE_CASE_FILE_NAMES = [
    "Правила для организаций и фондов " * 4,
    "寄付者の記録" * 30,
    "../a%20b+c",
    "",
]

VALID_VALUES = {
    "text": [
        "a",
        " padded\t",
        f"{BOM}x  y{NBSP}",
        "",
        " ",
        "{not json}",
        0,
        12.5,
        True,
        None,
    ],
    "integer": [1, "12", " +3 ", "-4", "", None],
    "decimal": [
        5,
        2.25,
        "10.50",
        " -1 ",
        "0.0000000005",
        1e-07,
        12345678.9,
        0,
        "",
        None,
    ],
    "date": ["2016-01-01", "2016-02-29", " 2016-12-31\n", "2017-06-30", "", None],
    "instant": [
        *("2016-02-29 23:30:00", "2016-12-31T23:30:00-02:00", "2016-01-01T00:00:00Z"),
        *("2016-01-01 03:00:00+05:30", "", None),
    ],
    "flag": [True, False, 0, 0.0, 1, "0", "false", "", " ", None, [], {}],
    "unix_seconds": [
        0,
        1500000000,
        "1500000000.25",
        -1.5,
        "never",
        "",
        None,
        1e18,
        [1],
    ],
}
INVALID_TYPE_VALUES = {
    "text": [{"a": 1}, ["x"], {}],
    "integer": ["1,000", "x", " ", 1.5, True, [1], "9" * 20],
    "decimal": ["1,000.5", "£5", " ", "1e5", "NaN", False, {}, "9" * 30],
    "date": ["2018", 2018, "2017-02-29", "2016-1-2", "2016-01-01 00:00:00", " "],
    "instant": [
        "2016-01-01",
        "2016-02-30 10:00:00",
        "2016-01-01 25:00:00",
        "last year",
        5,
    ],
}
MALFORMED_RECORDS = [
    *(
        "",
        "null",
        "0",
        '"text"',
        "[]",
        '[{"id": 1}]',
        '{"id": 7',
        '{"id": 7, "email": "cut',
    ),
    *(
        '{"id": 7} trailing',
        '{"id": 7}}',
        '{"id": 7},{"id": 8}',
        "{'id': 7}",
        '{"id": 07}',
    ),
    *(
        '{"id":2}],"x":[{"id":9}',
        '{"id":2},{"id":3}],"x":[{"id":9}',
        '{"id":2},{"id":3}]}',
    ),
]
EDGE_CASE_RECORDS = [
    "{}",
    ' {"id": null,\n "email": null} ',
    '{"city": ""}',
    '{"ID": 5, "Email": "a@x.example", "donations": [1, null, {}, [], {"Donation_Target": "x"}]}',
    '{"id": 9001, "z__b__c": "first", "z__b": "second", "y__b__2": "lost", "y__b__1": null}',
    '{"id": 9002, "outreach__group": "a", "outreach__group_name": "b", "__": 1, "a___b": 2}',
    '{"id": 9003, "membershipstatus__unheard_of": 1, "donation_info__public": 1}',
    '{"id": 9004, "membershipstatus__is_member": null}',
]


class Inventor(random.Random):
    def recased(self, text):
        return self.choice([text, text, text.lower(), text.upper()])

    def email(self, pool=70):
        if self.random() < 0.1:
            return self.choice(
                [None, "", "stand-in@x.example", "u1@x.example ", "aTESTb@x.example"]
            )
        return self.recased(f"{self.choice('uuuü')}{self.randrange(pool)}@x.example")

    def misspelt(self, text):
        for _ in range(self.randrange(4)):
            pos = self.randrange(len(text) + 1)
            text = (
                text[:pos]
                + self.choice(["", "s", "é", "💧"])
                + text[pos + self.randrange(2) :]
            )
        return text

    def target(self):
        name, other_name = self.choices(ORGANIZATIONS, k=2)
        separator = self.choice([", ", " and ", "/", "2", "é", "_"])
        sentence = f"half to {name}{separator}{other_name}, as in {name}"
        nickname = self.choice(NICKNAMES)
        choices = [
            "Hope",
            "Hope",
            self.recased(name),
            nickname,
            nickname,
            sentence,
            None,
        ]
        return self.choice([*choices, *(self.misspelt(name) for _ in range(4))])

    def person(self, **columns):
        return {
            "first_name": self.choice(FIRST_NAMES),
            "last_name": self.choice(LAST_NAMES),
            "email": self.email(),
            "birth_date": self.choice(BIRTH_DATES),
            **columns,
        }

    def donation(self, donation_id):
        amount = self.choice(AMOUNTS)
        return {
            "id": donation_id,
            "md5_hash": self.choice(
                [None, None, "", f"h{self.randrange(40)}", f"u{donation_id}"]
            ),
            "contact_id": self.choice(
                [None, 2**40 + 7, *(2**40 + self.randrange(160),) * 6]
            ),
            "created_at": self.choice(TIMESTAMPS),
            "target": self.target(),
            "currency": self.choice(CURRENCIES),
            "amount": amount and Decimal(amount),
        }

    def organization(self, org_id, name):
        keywords = self.choices(
            [*NICKNAMES[:5], "hope", " pad", "a,b", "", None], k=self.randrange(4)
        )
        return {
            "id": org_id,
            "name": name,
            "keywords": self.choice([None, keywords, keywords]),
            "organization_slug": self.choice([None, None, "water", "retired", "GBP"]),
            "url": self.choice([None, "https://x.example/"]),
            "created_at": self.choice(TIMESTAMPS[-3:]),
            "updated_at": self.choice(TIMESTAMPS),
        }

    def rule(self, table):
        if table == "do_not_import":
            return {"email": self.email(pool=6)}
        if table == "remap_emails":
            return {"old_email": self.email(), "preferred_email": self.email(pool=90)}
        if table == "merge_candidates":
            candidate = {
                f"person_{column}": value for column, value in self.person().items()
            }
            return self.person(
                **candidate,
                person_id=self.choice([None, 999, *range(100, 130)]),
                skip=self.choice([None, False, True]),
                force_person_id=self.choice([None, None, 101, -1]),
            )
        name = self.recased(self.choice(ORGANIZATIONS))
        return {
            "donation_target": self.choice(
                [self.target(), *self.choices(NICKNAMES, k=2)]
            ),
            "remap_to": self.choice([name, None, " k1", *self.choices(NICKNAMES, k=7)]),
            "keywords": self.choice([*[None] * 40, "", ",", "a, b,A", "m1,w2,m1"]),
        }

    def values(self, table, person_id, faulty):
        values = {}
        for field in table.fields:
            pool = {
                table.person_column: [person_id, str(person_id)],
                "email": [self.email()],
                "target": [self.target(), self.target(), 7],
                "currency": ["GBP", "GBP", " USD", None],
                "md5_hash": [None, f"u{self.random()}"],
            }.get(field.column, VALID_VALUES[field.kind.name])
            if faulty and self.random() < 0.06:
                pool = [*INVALID_TYPE_VALUES.get(field.kind.name, []), "3", "", None]
            if field.column in (table.person_column, "email") or self.random() < 0.85:
                values[field.key] = self.choice(pool)
        if faulty and self.random() < 0.05:
            values["note"] = self.choice([None, "x"])
        return values

    def record(self, person_id):
        faulty = self.random() < 0.4
        record = self.values(schema.PERSON_TABLE, person_id, faulty)
        for group_table in [
            schema.GROUP_TABLES[0],
            *self.sample(schema.GROUP_TABLES, 2),
        ]:
            values = self.values(group_table, person_id, faulty)
            record |= self.choice([values, values, {}, dict.fromkeys(list(values)[3:])])
        for child_table in schema.CHILD_TABLES:
            rows = [
                self.values(child_table, person_id, faulty)
                for _ in range(self.randrange(5))
            ]
            record[child_table.array_key] = self.choice(
                [*[rows] * 9, [3, *rows], None, "", False, {}, "[]"]
            )
        return json.dumps(record, ensure_ascii=self.random() < 0.5)

    def revised(self, record_json):
        """Return the record as in a later export, with donations removed, duplicated and added."""
        record = json.loads(record_json)
        donations = record["donations"] if isinstance(record["donations"], list) else []
        new_donation = self.values(schema.DONATIONS_TABLE, record["id"], faulty=False)
        donations = [*donations, *donations[: self.randrange(2)], new_donation]
        record["donations"] = self.sample(donations, len(donations) - self.randrange(2))
        record["email"] = self.choice([record["email"], record["email"], self.email()])
        return json.dumps(dict(self.sample(list(record.items()), len(record))))

    def sheet_record(self, table):
        def format_csv_field(value):
            if isinstance(value, bool):
                return self.choice(
                    ["TRUE", "y", "On", "1"] if value else ["f", "No", "off", "0"]
                )
            text = "" if value is None else str(value)
            unquoted = value is None or (
                text and not set(text) & set(',"\n') and self.random() < 0.9
            )
            return text if unquoted else '"' + text.replace('"', '""') + '"'

        rule = self.rule(table)
        record = ",".join(
            format_csv_field(rule[column]) for column in SHEET_COLUMNS[table]
        )
        malformed = [
            f"{record},",
            f'{record},"open',
            "",
            " ",
            '""',
            ",,,,,,1.0,,",
            ",,,,,,1,maybe,",
        ]
        return self.choice(
            [*[record] * 25, *malformed, '#a,"b ""c""\r\nd",\\', "NULL,\\N"]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = Inventor(seed)
    records = [generator.record(generator.randrange(1, 600)) for _ in range(120)]
    revision_generator = Inventor(-seed - 1000)
    later_records = (
        [revision_generator.revised(text) for text in records[10:]]
        + MALFORMED_RECORDS
        + EDGE_CASE_RECORDS
    )
    later_records += [
        revision_generator.record(revision_generator.randrange(1, 700))
        for _ in range(40)
    ]
    records += records[:3] + MALFORMED_RECORDS + EDGE_CASE_RECORDS
    generator.shuffle(records)
    file_names = ["a.json", "b c+d%.json", "_é/[1].json"]
    export_rows = [
        (3 * i - 50, generator.choice(file_names), text)
        for i, text in enumerate(records)
    ]

    sheet_files = {
        f"{prefix}{t}.csv": t
        for t in SHEET_COLUMNS
        for prefix in ("Z - ", "ä 1 - ", "")
    }
    sheet_files |= dict.fromkeys(
        ["a - b - org_rules.csv", "org_rules", "x - ORG_RULES.csv"], "org_rules"
    )
    header_rows = [
        (name, generator.choice(["a,b", "", '"open', '"x\ny"'])) for name in sheet_files
    ]
    data_rows = [
        (name, generator.sheet_record(table))
        for name, table in list(sheet_files.items()) * 18
    ]
    sheet_rows = [*header_rows, ("only a header - org_rules.csv", "a,b,c"), *data_rows]

    donations = [generator.donation(7 * i - 100) for i in range(700)]
    donations += [{**row, "id": 2**45 + i} for i, row in enumerate(donations[:30])]
    person_id_by_email = {
        email: generator.randrange(100, 135)
        for email in (generator.email() for _ in range(30))
    }
    org_ids = generator.sample(range(10, 90), len(ORGANIZATIONS))

    def generate_rules(table, num_rules):
        rule_numbers = generator.sample(range(-20, 1000), num_rules)
        return [
            {"rule_no": rule_no, **generator.rule(table)} for rule_no in rule_numbers
        ]

    return {
        "donor_export": [*export_rows, (5000, "all broken.json", "{")],
        "later_export": [
            (i, "later.json", text) for i, text in enumerate(later_records)
        ],
        "rule_sheets": [(2 * i, *record) for i, record in enumerate(sheet_rows)],
        "staged_people": [
            generator.person(id=2**40 + i) for i in generator.sample(range(160), 150)
        ],
        "staged_donations": generator.sample(donations, len(donations)),
        "do_not_import": [
            *generate_rules("do_not_import", 6) * 2,
            {"email": None},
            {"email": " u9@x.example"},
        ],
        "merge_candidates": generate_rules("merge_candidates", 80),
        "remap_emails": generate_rules("remap_emails", 90),
        "org_rules": generate_rules("org_rules", 160),
        "org_catalog": [
            generator.organization(*org) for org in zip(org_ids, ORGANIZATIONS)
        ],
        "registry": [generator.person(id=person_id) for person_id in range(100, 130)],
        "addresses": [row for row in person_id_by_email.items() if row[0] is not None],
        "code_lists": [
            ("GBP", "currency"),
            ("USD", "currency"),
            ("GBP", "currency"),
            ("water", "slug"),
        ],
    }
