"""The export record schema and its mapping to staging tables and columns.

A record is one wide JSON object per person. Plain keys are person attributes, ``group__column``
keys populate group tables, and three arrays hold the rows of the child tables.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from almoner.functions import json_values


@dataclass(frozen=True)
class FieldType:
    """A declared field type. A lenient type accepts any JSON value without reporting an issue."""

    name: str
    sql_type: str
    convert: Callable[[str], str]
    lenient: bool = False


TEXT = FieldType("text", "STRING", json_values.as_text)
ID = FieldType("integer", "BIGINT", json_values.as_bigint)
COUNT = FieldType("integer", "INT", json_values.as_int)
DECIMAL = FieldType("decimal", "DECIMAL(38, 9)", json_values.as_decimal)
DATE = FieldType("date", "DATE", json_values.as_date)
INSTANT = FieldType("instant", "TIMESTAMP_LTZ", json_values.as_instant)
FLAG = FieldType("flag", "BOOLEAN", json_values.as_flag, lenient=True)
UNIX_SECONDS = FieldType(
    "unix_seconds", "TIMESTAMP_LTZ", json_values.from_unix_seconds, lenient=True
)


@dataclass(frozen=True)
class Field:
    key: str
    column: str
    kind: FieldType


@dataclass(frozen=True)
class Table:
    """A staging table. ``person_column`` holds the id of the person that a row belongs to."""

    name: str
    person_column: str
    fields: tuple[Field, ...]
    array_key: str | None = None

    @property
    def record_keys(self) -> list[str]:
        """The top-level JSON keys that populate this table."""
        return (
            [self.array_key] if self.array_key else [field.key for field in self.fields]
        )

    def only(self, *columns: str) -> "Table":
        """Return a copy pruned to the given columns, so that the others are never converted."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.column in columns)
        )


GROUP_SEPARATOR = "__"

# Export names that are renamed in staging.
STAGED_GROUP_NAMES = {"donations": "donation_info"}
STAGED_COLUMN_NAMES = {"group": "group_name"}
STAGED_ELEMENT_NAMES = {"donation_timestamp": "created_at"}

# Top-level keys that hold person attributes.
PERSON_KEYS = """id source first_name last_name prefix_id suffix_id job_title gender_id birth_date
    email street_address supplemental_address_1 supplemental_address_2 supplemental_address_3
    city postal_code phone"""

# Each group's columns after entity_id, named and truncated as the legacy system exports them.
GROUP_COLUMNS = {
    "membershipstatus": """is_member trying_out_giving further_pledge comments_on_signing_up
        confirmed_will_only_enter_real_d how_much_would_they_have_given_w welcome_letter_sent_
        wishes_to_remain_anonymous skype_phone_call_set_up_ portal_user
        where_they_are_planning_to_donat influenced_giving influenced_details
        switched_to_new_pledge_if_joined trying_giving_ending_email_sent_""",
    "pledgedamounts": "pledge_percentage baseline expected_total_giving_amount baseline_currency",
    "dates": """joining_date left_date_former_members_ end_date_try_out_givers_
        start_date_trying_giving_""",
    "occupationandincome": """employment_status occupation job_title company
        current_annual_income expected_average_future_annual_i currency
        total_earning_period_years_ expected_future_earnings current_annual_income_currency""",
    "volunteering": """willing_to_volunteer when_able_to_volunteer what_are_their_skills
        what_department_are_they_volunte primary_contact""",
    "mailinglists": "loop local_events office_announcements office_chat non_members_newsletter",
    "chapters": """chapter_they_are_part_of former_chapter_membership position_within_chapter
        put_in_touch_with_nearest_chapte put_in_touch_with_other_interest
        chapter_they_would_like_to_join""",
    "education": "currently_studying_ subject school_university graduation_year_expected_",
    "givingreview": """giving_review_data market_research_contact pledge_fulfilled_for_2011
        pledge_fulfilled_for_2012""",
    "donations": """giving_id donated_pledged_amount_for_2014 donated_pledged_amount_for_2015
        records_donations_for donations_recorded_by donated_pledged_amount_for_2014_
        donated_pledged_amount_for_2015_ defaultcurrency yearstartdate yearstartmonth
        lastupdated public""",
    "outreach": """responded last_contacted_by date_started date_finished channel group outcome
        other_outcome next_contact_date do_not_contact""",
    "interaction": "first_heard interaction_since turning_point",
    "legacydata": "date_old_pledge_form_submitted physical_pledge_form_sent_",
    "onlinecontact": "facebook_name twitter_name skype_name personal_web_page",
    "diversitymonitoring": "other_gender_if_applicable_",
}

# Type overrides for person and group columns. All others default to text.
COLUMN_FIELD_TYPES = {
    "id": ID,
    "birth_date": DATE,
    "entity_id": ID,
    "is_member": FLAG,
    "trying_out_giving": FLAG,
}


def _build_record_fields(prefix: str, names: str) -> tuple[Field, ...]:
    return tuple(
        Field(
            prefix + name,
            STAGED_COLUMN_NAMES.get(name, name),
            COLUMN_FIELD_TYPES.get(name, TEXT),
        )
        for name in names.split()
    )


def _build_group_table(group: str, names: str) -> Table:
    fields = _build_record_fields(group + GROUP_SEPARATOR, f"entity_id {names}")
    return Table(STAGED_GROUP_NAMES.get(group, group), "entity_id", fields)


def _build_child_table(
    table_name: str, array_key: str, prefix: str, **field_types: FieldType
) -> Table:
    fields = tuple(
        Field(prefix + name, STAGED_ELEMENT_NAMES.get(prefix + name, name), field_type)
        for name, field_type in field_types.items()
    )
    return Table(table_name, "contact_id", fields, array_key)


PERSON_TABLE = Table("person", "id", _build_record_fields("", PERSON_KEYS))
GROUP_TABLES = tuple(
    _build_group_table(group, names) for group, names in GROUP_COLUMNS.items()
)
DONATIONS_TABLE = _build_child_table(
    "donations",
    "donations",
    "donation_",
    md5_hash=TEXT,
    contact_id=ID,
    timestamp=INSTANT,
    target=TEXT,
    currency=TEXT,
    amount=DECIMAL,
)
REPORTED_INCOME_TABLE = _build_child_table(
    "reported_income",
    "reportedIncome",
    "income_",
    contact_id=ID,
    start_date=DATE,
    end_date=DATE,
    currency=TEXT,
    amount=DECIMAL,
    pledge_percentage=TEXT,
)
RECURRING_DONATIONS_TABLE = _build_child_table(
    "recurring_donations",
    "recurringDonations",
    "recurring_donation_",
    contact_id=ID,
    start_timestamp=INSTANT,
    end_timestamp=UNIX_SECONDS,
    frequency_unit=TEXT,
    frequency=COUNT,
    target=TEXT,
    currency=TEXT,
    amount=TEXT,
)
CHILD_TABLES = (DONATIONS_TABLE, REPORTED_INCOME_TABLE, RECURRING_DONATIONS_TABLE)
DEPENDENT_TABLES = (*GROUP_TABLES, *CHILD_TABLES)
TABLES = (PERSON_TABLE, *DEPENDENT_TABLES)

RECORD_KEYS = tuple(key for table in TABLES for key in table.record_keys)
FLAG_KEYS = tuple(
    field.key for table in GROUP_TABLES for field in table.fields if field.kind is FLAG
)
