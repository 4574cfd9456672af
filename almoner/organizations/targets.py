"""Donation targets. All matching runs on distinct targets, never on individual donations."""

from dataclasses import replace

from pyspark.sql import DataFrame

from almoner.export.normalize import extract_table
from almoner.export.schema import RECURRING_DONATIONS_TABLE, Field, FieldType
from almoner.functions.json_values import as_text, json_type
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup, mark_mostly_present


def collect_targets_with_usage(
    donations: DataFrame, donors: DataFrame, exact: bool = False
) -> DataFrame:
    """Run ``collect_targets``, flagging a target ``in_use`` if any of ``donors`` donated to it.

    Only distinct contact ids are joined to the donors, so donations are not shuffled before they
    are aggregated.
    """
    contact_targets = donations.select("contact_id", "target")
    flagged = mark_mostly_present(
        contact_targets, "contact_id", donors.select("id"), "in_use", contact_targets
    )
    return collect_targets(flagged, exact=exact)


def collect_targets(
    donations: DataFrame, count_expr: str = "1L", exact: bool = False
) -> DataFrame:
    """Return the minimum spelling and the spelling and donation counts per ``target_key``.

    The key is the lowercased target. Targets come from all donations, before cleansing; each row
    represents ``count_expr`` donations. If the input has an ``in_use`` column, a target is in use
    when any of its donations is. With ``exact``, only those with the minimum spelling set the flag.
    """
    with_target = donations.filter("target <> ''")
    in_use_agg = {"in_use": "bool_or(in_use)"} if "in_use" in donations.columns else {}
    # min() on strings uses a sort aggregate, so deduplicate with a hash aggregate first.
    spellings = summarize(
        with_target, ["target"], donations=f"sum({count_expr})", **in_use_agg
    )
    if in_use_agg and exact:
        in_use_agg = {"in_use": "min_by(in_use, target)"}
    return summarize(
        spellings,
        ["lower(target) AS target_key"],
        donation_target="min(target)",
        spellings="count(1)",
        donations="sum(donations)",
        **in_use_agg,
    )


def target_counts(donations: DataFrame) -> DataFrame:
    """Count donations per target_key, for jobs that do not need a spelling."""
    with_target = donations.filter("target <> ''")
    return summarize(with_target, ["lower(target) AS target_key"], donations="count(1)")


def recurring_targets(export: DataFrame) -> DataFrame:
    """Return (record_no, element_no, target_key) for each recurring donation.

    The key is null unless the target is a non-empty string.
    """

    def to_target_key(value: str) -> str:
        return f"IF({json_type(value)} = 'text', nullif(lower({as_text(value)}), ''), NULL)"

    (target_field,) = RECURRING_DONATIONS_TABLE.only("target").fields
    key_field = Field(
        target_field.key, "target_key", FieldType("target", "STRING", to_target_key)
    )
    return extract_table(
        export, replace(RECURRING_DONATIONS_TABLE, fields=(key_field,))
    )


def spelling_losses(donations: DataFrame) -> DataFrame:
    """Aggregate donations that differ from the minimum spelling, per target and currency."""
    group_keys = ["lower(target) AS target_key", "target", "currency"]
    spelling_totals = materialize(
        summarize(
            donations.filter("target <> ''"),
            group_keys,
            n="count(1)",
            amount="sum(amount)",
        )
    )
    canonical_spellings = summarize(
        spelling_totals, ["target_key"], kept_spelling="min(target)", last="max(target)"
    )
    return summarize(
        lookup(
            spelling_totals,
            canonical_spellings.filter("kept_spelling <> last"),
            "target_key",
            "inner",
        ),
        ["target_key", "currency", "kept_spelling"],
        donations="sum(n)",
        lost="sum(IF(target <> kept_spelling, n, 0))",
        lost_amount="sum(IF(target <> kept_spelling, amount, NULL))",
    ).filter("lost > 0")
