"""Dry run of the fact load that does not require person or organization resolution."""

from pyspark.sql import DataFrame

from almoner.donations.facts import with_fact_values
from almoner.operators.constraints import ConstraintViolation
from almoner.operators.frames import materialize, observe_metrics, summarize
from almoner.sources.store import Store
from almoner.staging.admission import (
    DONATION_REJECT_REASON_SQL,
    add_donation_quality_flags,
    add_donor_kept_flag,
)


def compute_load_outcomes(
    donations: DataFrame, classified_people: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return each donation's fact values and ``outcome``: 'loadable' or its first reject reason."""
    flagged = add_donor_kept_flag(
        add_donation_quality_flags(donations, currencies), classified_people, donations
    )
    outcome_expr = f"""CASE WHEN donor_kept IS NULL THEN 'unknown_donor'
        WHEN NOT donor_kept THEN 'removed_donor' ELSE coalesce({DONATION_REJECT_REASON_SQL}, 'loadable') END"""
    return with_fact_values(flagged).selectExpr(
        "id",
        "contact_id",
        "currency_code",
        "amount",
        "donation_date",
        f"{outcome_expr} AS outcome",
    )


def dry_run_load(store: Store, outcomes: DataFrame) -> DataFrame:
    """Write the rows, verify the loadable row count, roll back and return control totals."""
    destination_expr = (
        "IF(outcome = 'loadable', 'trial_facts', 'trial_rest') AS destination"
    )
    routed, metrics = observe_metrics(
        outcomes.selectExpr("*", destination_expr),
        loadable="count_if(outcome = 'loadable')",
    )
    with store.transaction() as txn:
        txn.route(
            routed, {"trial_facts": outcomes.columns, "trial_rest": outcomes.columns}
        )
        written_count = txn["trial_facts"].count()
        expected_count = metrics.get["loadable"]
        if written_count != expected_count:
            raise ConstraintViolation(
                f"the trial load holds {written_count} of {expected_count} rows"
            )
        all_rows = txn["trial_facts"].union(txn["trial_rest"])
        group_keys = ["currency_code AS currency", "outcome"]
        totals = materialize(
            summarize(all_rows, group_keys, donations="count(1)", total="sum(amount)")
        )
        txn.roll_back()
    return totals
