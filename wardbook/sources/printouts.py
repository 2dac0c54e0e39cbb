"""Parse the hospital system's paginated, tab-separated printouts, zipped or as plain text.

A printout has a preamble, a header, pages of lines and a one-line footer. Column order and header
spelling vary between files, so columns are resolved from each file's own header. A *record* is a
line between header and footer that holds one of this hospital's cases, which also excludes blank
lines, page titles and repeated headers. Cells are never trimmed.

A file is loaded in full or not at all. It is *broken* if it cannot be decompressed or decoded
(``unreadable``), has no header with a case column (``no_header``), or has a record with an invalid
date or number (``bad_value``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.clock import parse_day_month_year
from wardbook.functions.text import ColumnOrName, constant
from wardbook.operators.joins import join_summary
from wardbook.sources.file_tasks import TextFormat
from wardbook.sources.folders import read_line_blocks
from wardbook.sources.schemas import FEEDS, Feed
from wardbook.workspace import materialize

# The header is the first line containing "Case" within the first 51 lines.
ZIPPED_FORMAT = TextFormat(
    "iso-8859-1", zipped=True, header_marker="Case", header_within=51
)
PLAIN_FORMAT = TextFormat("utf-8", header_marker="Case", header_within=51)

# The case number column's header, and the institution code within this hospital's case numbers.
CASE_HEADER = "Case_No"
INSTITUTION_CODE = "2800"

# Alternative header names for each column, in order of preference.
COLUMN_ALIASES = {
    "referral_type": ["referral_type", "ref_type"],
    "referral_hospital": ["referral_hospital", "ref_hospital", "ref_hosp"],
    "trt_cat": ["discharge_acuity_level", "trt_cat"],
}

DELIVERY_COLUMNS = ["delivery_id", "feed", "run_no", "file_name", "prelim_flag"]
PRELIMINARY_FLAG = "Y"


def is_archive() -> Column:
    """Return whether a delivery is a zipped printout."""
    return F.col("file_name").contains(".zip") & F.col("feed").isin(*FEEDS)


def normalize_prelim_flag() -> Column:
    return F.translate("prelim_flag", ascii_lowercase, ascii_uppercase)


def is_preliminary() -> Column:
    return F.col("prelim_flag").isin(PRELIMINARY_FLAG, PRELIMINARY_FLAG.lower())


def event_date() -> Column:
    """Return each record's event date from the date column of its feed."""
    dates = (
        F.when(F.col("feed") == name, F.col(feed.event_date))
        for name, feed in FEEDS.items()
    )
    return F.coalesce(*dates)


def clean_header(header: Column) -> Column:
    """Normalize header names, e.g. ``Adm. Date`` to ``Adm_Date``, preserving case and hyphens."""
    trimmed = F.trim(
        F.regexp_replace(_replace_literal(header, ".", " "), " *\t *", "\t")
    )
    underscored = _replace_literal(_replace_literal(trimmed, " ", "_"), "__", "_")
    return _replace_literal(underscored, "/", "_")


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _find_header_index(name: Column | str) -> Column:
    """Return the first 0-based header index of ``name``, or -1 (a null cell) if it is missing."""
    return F.zeroifnull(F.array_position("names", name)).cast("int") - 1


def _read_blocks_with_header(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Read line blocks with the normalized header ``names`` and any read or header ``problem``."""
    problem = F.when(~F.col("readable"), "unreadable").when(
        F.col("case_at") < 0, "no_header"
    )
    return (
        read_line_blocks(files, text_format)
        .withColumn("header", clean_header(F.col("header")))
        .withColumn("names", F.split("header", "\t"))
        .withColumn("case_at", _find_header_index(CASE_HEADER))
        .withColumn("problem", problem)
    )


def _split_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row of ``cells`` per line; ``line_no`` is null for non-records."""
    line_no = F.col("first_line_no") + F.col("offset")
    is_record = (
        (line_no > F.col("header_no"))
        & ~line_no.eqNullSafe(F.col("last_line_no"))
        & F.get("cells", "case_at").contains(INSTITUTION_CODE)
    )
    return (
        blocks.withColumn(
            "lines", F.transform("lines", lambda line: F.split(line, "\t"))
        )
        .select("*", F.posexplode_outer("lines").alias("offset", "cells"))
        .withColumn("line_no", F.when(is_record, line_no))
    )


def _resolve_column_positions(feeds: Sequence[Feed], columns: Sequence[str]) -> Column:
    """Return the header index of each of ``columns``. Those outside the feed's schema get -1."""
    aliases_by_feed = {
        feed.name: [
            COLUMN_ALIASES.get(name, [name]) if name in feed.printed else []
            for name in columns
        ]
        for feed in feeds
    }
    feed_aliases = F.try_element_at(
        constant(aliases_by_feed, "map<string,array<array<string>>>"), "feed"
    )

    def keep_first_match(index: Column, alias: Column) -> Column:
        return F.when(index < 0, _find_header_index(alias)).otherwise(index)

    return F.transform(
        feed_aliases, lambda aliases: F.aggregate(aliases, F.lit(-1), keep_first_match)
    )


def _get_cell(column_index: int) -> Column:
    cell = f"get(cells, positions[{column_index}])"
    return F.expr(f"if({cell} = '', null, {cell})")


def _cast_cell(cell: Column, data_type: str) -> Column:
    if data_type == "date":
        return parse_day_month_year(cell, ".")
    return F.when(cell.rlike(r"^[+-]?[0-9]+\z"), cell.try_cast(data_type))


def _parse_typed_lines(
    files: DataFrame, feeds: Sequence[Feed], text_format: TextFormat
) -> DataFrame:
    """Parse records into the merged schema of ``feeds``, keeping at least one row per block."""
    schema = {
        name: data_type for feed in feeds for name, data_type in feed.printed.items()
    }
    snake_case_header = F.translate(
        "header", f"{ascii_uppercase}-", f"{ascii_lowercase}_"
    )
    blocks = (
        _read_blocks_with_header(files, text_format)
        .withColumns(
            {
                "names": F.split(snake_case_header, "\t"),
                "prelim_flag": normalize_prelim_flag(),
            }
        )
        .withColumn("positions", _resolve_column_positions(feeds, list(schema)))
    )
    lines = _split_lines(blocks).filter(
        F.isnotnull("line_no") | (F.zeroifnull("offset") == 0)
    )

    cells = {name: _get_cell(column_index) for column_index, name in enumerate(schema)}
    typed_cells = {
        name: _cast_cell(cells[name], data_type)
        for name, data_type in schema.items()
        if data_type != "string"
    }
    cast_failures = F.array(
        *(
            F.isnotnull(cells[name]) & F.isnull(typed_cells[name])
            for name in typed_cells
        )
    )
    # The lambda also keeps this wide projection out of whole-stage code generation, which would
    # produce a single method too large for the JVM to compile.
    has_bad_value = F.isnotnull("line_no") & F.exists(
        cast_failures, lambda failed: failed
    )
    problem = F.coalesce("problem", F.when(has_bad_value, "bad_value"))
    return lines.withColumns({**cells, **typed_cells, "problem": problem})


@dataclass(frozen=True)
class ParsedPrintouts:
    """Parsed printouts, materialized so that each archive is decompressed only once."""

    _lines: DataFrame

    @classmethod
    def parse(
        cls,
        files: DataFrame,
        value_columns: Sequence[ColumnOrName] = (),
        feeds: Sequence[Feed] = tuple(FEEDS.values()),
        folder: str | None = None,
        text_format: TextFormat = ZIPPED_FORMAT,
    ) -> ParsedPrintouts:
        """Validate every column of the feeds' tables and select ``value_columns`` from each record.

        ``files`` must include ``DELIVERY_COLUMNS``. The parsed rows are written under ``folder``.
        """
        lines = _parse_typed_lines(files, feeds, text_format)
        return cls(
            materialize(
                lines.select(*DELIVERY_COLUMNS, "line_no", "problem", *value_columns),
                folder,
            )
        )

    @property
    def files(self) -> DataFrame:
        """One row per file with its ``problem``, ``record_count`` and ``last_record`` line."""
        # Report the most fundamental problem, which also sorts last alphabetically.
        return self._lines.groupBy(*DELIVERY_COLUMNS).agg(
            F.max("problem").alias("problem"),
            F.count("line_no").alias("record_count"),
            F.max("line_no").alias("last_record"),
        )

    @property
    def sound_files(self) -> DataFrame:
        return self.files.filter(F.isnull("problem")).select(*DELIVERY_COLUMNS)

    @property
    def broken_files(self) -> DataFrame:
        invalid_lines = self._lines.filter(F.isnotnull("problem"))
        return invalid_lines.groupBy("feed", "run_no", "file_name").agg(
            F.max("problem").alias("problem")
        )

    @property
    def records(self) -> DataFrame:
        """The records of all valid files."""
        broken_ids = (
            self._lines.filter(F.isnotnull("problem")).select("delivery_id").distinct()
        )
        return join_summary(
            self._all_records(), broken_ids, ["delivery_id"], "left_anti"
        )

    def records_of(self, selected_files: DataFrame) -> DataFrame:
        """Join the records to ``selected_files``, which must all be valid, on ``delivery_id``."""
        return self._all_records().join(selected_files, "delivery_id")

    def _all_records(self) -> DataFrame:
        return self._lines.filter(F.isnotnull("line_no")).drop("problem")


def read_named_cells(
    files: DataFrame, text_format: TextFormat = PLAIN_FORMAT
) -> tuple[DataFrame, DataFrame]:
    """Read printouts of any layout; return one row per record and column, and the broken files.

    Unnamed columns are dropped. If a column name is duplicated, the first occurrence is kept.
    """
    blocks = materialize(_read_blocks_with_header(files, text_format))
    invalid_blocks = blocks.filter(F.isnotnull("problem"))
    broken_files = invalid_blocks.groupBy("delivery_id", "file_name").agg(
        F.max("problem").alias("problem")
    )

    def nullify_unnamed_or_duplicate(name: Column, index: Column) -> Column:
        is_named = (name != "") & ~name.rlike("(?i)^unnamed")
        return F.when(is_named & (F.array_position("names", name) == index + 1), name)

    valid_blocks = blocks.join(
        broken_files.select("delivery_id"), "delivery_id", "left_anti"
    )
    cell = F.nullif(F.get("cells", "index"), F.lit(""))
    cells = (
        _split_lines(
            valid_blocks.withColumn(
                "names", F.transform("names", nullify_unnamed_or_duplicate)
            )
        )
        .filter(F.isnotnull("line_no"))
        .select("*", F.posexplode_outer("names").alias("index", "column_name"))
        .filter(F.isnotnull("column_name"))
        .select("delivery_id", "line_no", "column_name", cell.alias("cell"))
    )
    return cells, broken_files
