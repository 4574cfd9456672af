"""Staging load strategies: quarantine invalid rows, or reject the load if any row is invalid."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from almoner.operators.constraints import require_no_violations
from almoner.operators.frames import run_concurrently, observe_metrics
from almoner.operators.joins import mark_mostly_present
from almoner.sources.store import Store, Transaction
from almoner.staging.admission import (
    DONATION_REJECT_REASON_SQL,
    add_donation_quality_flags,
    validate_rules,
    add_donor_kept_flag,
)
from almoner.staging.cleansing import classify_people


def stage_rules(staging: Transaction, rules: Mapping[str, DataFrame]) -> None:
    """Validate and write the rule tables, routing rejected rows to ``refused_<table>``."""

    def stage_table(table: str, df: DataFrame) -> None:
        _write_by_outcome(
            staging, table, validate_rules(table, df), df.columns, refused="refusal"
        )

    run_concurrently(*(partial(stage_table, table, df) for table, df in rules.items()))


def stage_flat_tables(
    staging: Transaction,
    people: DataFrame,
    donations: DataFrame,
    rules: Mapping[str, DataFrame],
    currencies: DataFrame,
) -> None:
    """Write people, donations and rules to staging, excluding rejected and removed rows.

    Excluded rows are written to ``refused_<table>`` or ``removed_<table>`` with the reason.
    """
    rules = dict(rules)
    blocklist = {"do_not_import": rules.pop("do_not_import")}

    def stage_donors() -> None:
        stage_rules(staging, blocklist)
        classified = classify_people(people, staging["do_not_import"])
        flagged = add_donor_kept_flag(
            add_donation_quality_flags(donations, currencies), classified, donations
        )
        run_concurrently(
            lambda: _write_by_outcome(
                staging,
                "staged_people",
                classified,
                people.columns,
                removed="nullif(outcome, 'kept')",
            ),
            lambda: _write_by_outcome(
                staging,
                "staged_donations",
                flagged,
                donations.columns,
                refused=f"IF(donor_kept IS NULL, 'unknown_donor', {DONATION_REJECT_REASON_SQL})",
                removed="IF(donor_kept, NULL, 'removed_donor')",
            ),
        )

    run_concurrently(stage_donors, lambda: stage_rules(staging, rules))
    require_no_violations(
        {
            "person without email": staging["staged_people"].filter("email IS NULL"),
            "merge candidate without skip": staging["merge_candidates"].filter(
                "skip IS NULL"
            ),
        }
    )


def flag_invalid_donations(
    donations: DataFrame, people: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add an ``unsound`` flag for an unknown donor, an invalid currency or a duplicate hash."""
    flagged = add_donation_quality_flags(donations, currencies)
    with_donor_flag = mark_mostly_present(
        flagged, "contact_id", people.select("id"), "known", donations
    )
    return with_donor_flag.selectExpr(
        *donations.columns, "NOT known OR bad_currency OR repeated_hash AS unsound"
    )


@dataclass(frozen=True)
class RefreshResult:
    """Input row counts and the invalid donation count for an all-or-nothing refresh."""

    people: int
    donations: int
    unsound: int

    @property
    def published(self) -> bool:
        return self.unsound == 0


def refresh_if_valid(
    store: Store, people: DataFrame, donations: DataFrame, currencies: DataFrame
) -> RefreshResult:
    """Atomically replace staged people and donations, rolling back if any donation is invalid.

    Rows are validated during the write, so a valid load takes a single pass.
    """
    flagged, donation_metrics = observe_metrics(
        flag_invalid_donations(donations, people, currencies),
        offered="count(1)",
        unsound="count_if(unsound)",
    )
    people, people_metrics = observe_metrics(people, offered="count(1)")
    with store.transaction() as staging:
        staging.replace(staged_people=people, staged_donations=flagged.drop("unsound"))
        result = RefreshResult(
            people_metrics.get["offered"],
            donation_metrics.get["offered"],
            donation_metrics.get["unsound"],
        )
        if not result.published:
            staging.roll_back()
    return result


def _write_by_outcome(
    staging: Transaction,
    table: str,
    df: DataFrame,
    columns: list[str],
    **reason_exprs: str,
) -> None:
    """Route each row to ``<outcome>_<table>`` for the first outcome with a non-null SQL reason.

    Rows with no reason are written to ``table``.
    """
    when_clauses = " ".join(
        f"WHEN {reason_expr} IS NOT NULL THEN '{outcome}_{table}'"
        for outcome, reason_expr in reason_exprs.items()
    )
    routed = df.selectExpr(
        *columns,
        f"coalesce({', '.join(reason_exprs.values())}) AS reason",
        f"CASE {when_clauses} ELSE '{table}' END AS destination",
    )
    quarantine_columns = {
        f"{outcome}_{table}": [*columns, "reason"] for outcome in reason_exprs
    }
    staging.route(routed, {table: columns, **quarantine_columns})
