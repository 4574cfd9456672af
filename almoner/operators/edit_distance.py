"""An exact similarity join on Levenshtein distance.

If a string is split into ``k + 1`` segments, at least one is unchanged after ``k`` edits and stays
near its original position (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011). That segment is
the blocking key. With it removed, the two strings are still within ``k`` edits, so an oversized
block can be split recursively.

During splitting, each row carries ``edits`` (the maximum distance) and ``rest`` (the remaining
text). Probes also carry ``longer_by``, the probe's length minus that of the entries it targets.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from almoner.functions.text import parity_sketch
from almoner.operators.blocking import BlockIndex
from almoner.operators.frames import repartition_if_small
from almoner.operators.joins import fits_broadcast
from almoner.operators.numbering import max_value


@dataclass(frozen=True)
class EditIndex:
    """A reusable string index for searches up to an edit distance of ``max_edits``."""

    blocks: BlockIndex
    max_edits: int

    @classmethod
    def build(cls, texts: DataFrame, max_edits: int) -> "EditIndex":
        """Build an index from a DataFrame with a single string column."""
        entries = (
            repartition_if_small(texts.toDF("entry").dropna(), "entry")
            .distinct()
            .selectExpr("entry", f"{_letter_sketch('entry')} AS entry_sketch")
            .selectExpr("*", f"explode(sequence(0, {max_edits})) AS edits")
            .selectExpr("*", "entry AS rest", "xxhash64(edits, length(entry)) AS block")
        )
        output_columns = ["entry", "entry_sketch"]
        blocks = BlockIndex.build(
            entries, _segment_entries, "length(rest) > edits", output_columns
        )
        return cls(blocks, max_edits)

    def bucketed(self) -> "EditIndex":
        """Return a bucketed copy of the index, so small searches read only a few files."""
        return replace(self, blocks=self.blocks.bucketed())

    @cached_property
    def _longest(self) -> int:
        return max_value(self.blocks.levels[0].selectExpr("length(entry)"))

    def search(self, probes: DataFrame) -> DataFrame:
        """Find all indexed strings within the edit limit of each distinct (text, max edits) row.

        Returns (probe, entry, distance).
        """
        probes = probes.toDF("probe", "edits").filter("probe IS NOT NULL")
        if not fits_broadcast(self.blocks.levels[0]):
            # Drop probes too long to match any entry; they would dominate the shuffle.
            probes = probes.filter(f"length(probe) - edits <= {self._longest}")
        validated_edits = f"""IF(edits BETWEEN 0 AND {self.max_edits}, CAST(edits AS INT),
            raise_error('the index allows 0 to {self.max_edits} edits'))"""
        probes = (
            repartition_if_small(probes, "probe")
            .selectExpr(
                "probe",
                f"{validated_edits} AS edits",
                f"{_letter_sketch('probe')} AS sketch",
            )
            .selectExpr("*", "explode(sequence(-edits, edits)) AS longer_by")
            .selectExpr(
                "*",
                "probe AS rest",
                "xxhash64(edits, length(probe) - longer_by) AS block",
            )
        )
        # A cheap popcount on the sketches rejects most candidates before computing Levenshtein.
        distance = """IF(bit_count(sketch ^ entry_sketch) <= 2 * edits - abs(longer_by),
            levenshtein(probe, entry, edits), -1)"""
        return (
            self.blocks.candidates(probes, _segment_probes)
            .selectExpr("probe", "entry", f"{distance} AS distance")
            .filter("distance >= 0")
            .distinct()
        )


def _letter_sketch(text: str) -> str:
    return parity_sketch(f"array_remove(split({text}, ''), '')", code="ascii")


def _segment_entries(entries: DataFrame) -> DataFrame:
    return _move_segment_to_block(
        _explode_segments(entries, "length(rest)"), "start", entries.columns
    )


def _segment_probes(probes: DataFrame) -> DataFrame:
    """Emit a block for each segment at every offset that edits around it could shift it to."""
    min_shift = "greatest(-piece, longer_by - (edits - piece))"
    max_shift = "least(piece, longer_by + (edits - piece))"
    segments = (
        _explode_segments(probes, "(length(rest) - longer_by)")
        .selectExpr(
            "*", f"explode(sequence(start + {min_shift}, start + {max_shift})) AS place"
        )
        .filter("size >= 0 AND place >= 0 AND place + size <= length(rest)")
    )
    return _move_segment_to_block(segments, "place", probes.columns)


def _explode_segments(df: DataFrame, length: str) -> DataFrame:
    """Emit one row per segment of an entry of the given length, with ``start`` and ``size``."""

    def boundary_expr(segment_index: str) -> str:
        return f"CAST({segment_index} * {length} div (edits + 1) AS INT)"

    start = boundary_expr("piece")
    end = boundary_expr("(piece + 1)")
    segments = df.selectExpr("*", "explode(sequence(0, edits)) AS piece")
    return segments.selectExpr("*", f"{start} AS start", f"{end} - {start} AS size")


def _move_segment_to_block(
    segments: DataFrame, offset: str, columns: list[str]
) -> DataFrame:
    """Remove the segment at zero-based ``offset`` from ``rest`` and hash it into ``block``."""
    return segments.selectExpr(
        *(column for column in columns if column not in ("rest", "block")),
        f"concat(left(rest, {offset}), substr(rest, {offset} + size + 1)) AS rest",
        f"xxhash64(block, piece, substr(rest, {offset} + 1, size)) AS block",
    )
