"""Parser for the bed table in a bed-status email.

Email clients flatten the table into plain text, so its rows are recovered as *segments*:
substrings that end with the ``%`` of the occupancy rate. A segment has the format ``[ward] class
beds patients rate``. Parsing is a single array expression per email and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import constant

BED_CLASSES = ("A1", "B1", "B2", "C", "ISO", "ICU", "Classless")
BED_LINES_TYPE = "array<struct<segment_no:int,ward:string,class:string,bis:int,occupied:int,bor:string>>"


@dataclass(frozen=True)
class MailLayout:
    """An email template: its table's start marker, segment count and ward name prefixes.

    ``fixed_wards`` overrides the ward, by segment number, where the template garbles it.
    """

    name: str
    anchor: str
    segments: int
    ward_words: tuple[str, ...]
    fixed_wards: Mapping[int, str] = field(default_factory=dict)


CURRENT_LAYOUT = MailLayout(
    "new", "Ward 2", 15, ("Ward", "ICU1", "ICU2"), {3: "Ward 3"}
)
LEGACY_LAYOUT = MailLayout("old", "WARD 7", 23, ("Ward", "WARD", "ICU", "ICU1", "ICU2"))


def _split_segments(body: Column, layout: MailLayout) -> Column:
    start = F.nullif(F.instr(body, layout.anchor), F.lit(0))
    segments = F.regexp_extract_all(F.substr(body, start), F.lit(r"\G[^%]*+%"), 0)
    return F.slice(segments, 1, layout.segments)


def extract_table_text(body_column: str, layout: MailLayout) -> Column:
    """Extract the table text, dropping the greeting and reply thread.

    ``parse_bed_lines`` gives the same result for this text as for the full email.
    """
    return F.array_join(_split_segments(F.col(body_column), layout), "")


def _number(token: Column, mark: str = "") -> Column:
    return F.regexp_extract(token, rf"^([0-9]{{1,9}}){mark}\z", 1).try_cast("int")


def _parse_segment(tokens: Column, index: Column, layout: MailLayout) -> Column:
    def parse_ward_name(token: Column, position: Column) -> Column:
        name = F.concat_ws(" ", token, F.get(tokens, position + 1))
        return F.when(token.isin(*layout.ward_words), name)

    beds, patients, rate = (
        F.try_element_at(tokens, F.lit(position)) for position in (-3, -2, -1)
    )
    return F.struct(
        (index + 1).alias("segment_no"),
        F.get(F.array_compact(F.transform(tokens, parse_ward_name)), 0).alias("ward"),
        F.get(F.filter(tokens, lambda token: token.isin(*BED_CLASSES)), 0).alias(
            "class"
        ),
        _number(beds, mark="[^0-9]?").alias("bis"),
        _number(patients).alias("occupied"),
        rate.alias("bor"),
    )


def _forward_fill_ward(earlier: Column, line: Column) -> Column:
    ward = F.coalesce(line["ward"], F.try_element_at(earlier, F.lit(-1))["ward"])
    return F.array_append(earlier, line.withField("ward", ward))


def parse_bed_lines(body_column: str, layout: MailLayout) -> Column:
    """Parse an email's table into a ``BED_LINES_TYPE`` array, or null if it has no table.

    A segment must have a bed count, optionally followed by one footnote marker. Missing wards are
    forward-filled. Segments without a class, such as the total, are dropped after the fill, so
    their ward still propagates.
    """
    segments = _split_segments(F.col(body_column), layout)
    tokenized = F.transform(
        segments, lambda text: F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)
    )
    parsed = F.transform(
        tokenized, lambda tokens, index: _parse_segment(tokens, index, layout)
    )
    with_beds = F.filter(parsed, lambda line: F.isnotnull(line["bis"]))
    with_wards = F.aggregate(
        with_beds, constant([], BED_LINES_TYPE), _forward_fill_ward
    )
    lines = F.filter(with_wards, lambda line: F.isnotnull(line["class"]))

    def apply_ward_overrides(line: Column) -> Column:
        ward = line["ward"]
        for segment_no, name in layout.fixed_wards.items():
            ward = F.when(line["segment_no"] == segment_no, name).otherwise(ward)
        return line.withField("ward", ward)

    return F.transform(lines, apply_ward_overrides)
