"""Sequential pure-Python reference implementation of the load rules, for testing the Spark jobs."""

import io
import re
import zipfile
from datetime import date
from itertools import groupby
from operator import itemgetter

from wardbook.sources.schemas import FEEDS

TRUNCATE_LENGTHS = {
    "postal": 6,
    "postal_code": 6,
    "disch_type": 2,
    "case_end_type_code": 2,
}


class InvalidFileError(Exception):
    """Raised when a file cannot be parsed. The message is the error code."""


def split_lines(text):
    lines = re.split("\r?\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def parse_records(text):
    """Parse a tab-delimited report into ``{line_no: {normalized column name: cell}}``."""
    lines = split_lines(text)
    header_index = next(
        (index for index, line in enumerate(lines[:51]) if "Case" in line), None
    )
    column_names = [
        cell.replace(".", " ")
        .strip(" ")
        .replace(" ", "_")
        .replace("__", "_")
        .replace("/", "_")
        for cell in ([] if header_index is None else lines[header_index].split("\t"))
    ]
    if "Case_No" not in column_names:
        raise InvalidFileError("no_header")
    records = {}
    for line_no, line in enumerate(lines[header_index + 1 : -1], header_index + 2):
        record = {}
        for name, cell in zip(
            column_names, line.split("\t") + [""] * len(column_names)
        ):
            if name and not name.lower().startswith("unnamed"):
                record.setdefault(name, cell or None)
        if "2800" in (record["Case_No"] or ""):
            records[line_no] = record
    return records


def cast_cell(cell, data_type):
    if cell is None or data_type == "string":
        return cell
    try:
        if data_type == "int":
            return int(re.fullmatch(r"[+-]?\d+", cell)[0])
        day, month, year = re.fullmatch(r"(\d\d?)\.(\d\d?)\.(\d{4})", cell).groups()
        return date(int(year), int(month), int(day))
    except (AttributeError, TypeError, ValueError) as error:
        raise InvalidFileError("bad_value") from error


def records_of(file):
    """Parse a zipped report into ``{line_no: typed record}``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        text = archive.read(archive.namelist()[0]).decode("iso-8859-1")
    except zipfile.BadZipFile as error:
        raise InvalidFileError("unreadable") from error
    records = {}
    for line_no, raw_row in parse_records(text).items():
        cells = {
            name.lower().replace("-", "_"): cell
            for name, cell in reversed(raw_row.items())
        }
        for alias, name in [
            ("ref_type", "referral_type"),
            ("ref_hosp", "referral_hospital"),
            ("ref_hospital", "referral_hospital"),
            ("discharge_acuity_level", "trt_cat"),
        ]:
            if alias in cells:
                cells[name] = cells[alias]
        schema = FEEDS[file["feed"]].printed
        records[line_no] = {
            name: cast_cell(cells.get(name), dtype) for name, dtype in schema.items()
        }
    return records


def parse_archives(files):
    """Parse the zipped reports in load order, adding ``records`` and ``problem`` to each file."""
    parsed = []
    for file in sorted(files, key=itemgetter("run_no", "file_name")):
        if ".zip" in file["file_name"] and file["feed"] in FEEDS:
            file = file | {"prelim_flag": file["prelim_flag"].upper()}
            try:
                parsed.append(file | {"records": records_of(file), "problem": None})
            except InvalidFileError as error:
                parsed.append(file | {"records": {}, "problem": str(error)})
    return parsed


def get_valid_versions(files):
    """Return the valid versions of each file, oldest first, keyed by ``(feed, file_name)``."""
    versions = {}
    for file in parse_archives(files):
        if not file["problem"]:
            versions.setdefault((file["feed"], file["file_name"]), []).append(file)
    return versions


def replay(feed, initial_rows, files):
    """Replay a feed's runs in order and return its final store and ledger of loaded files."""
    store, ledger = sorted(initial_rows, key=lambda row: row.get("load_seq", 0)), set()
    feed_files = sorted(
        (file for file in files if file["feed"] == feed.name), key=itemgetter("run_no")
    )
    for _, run_files in groupby(feed_files, itemgetter("run_no")):
        pending = [
            file
            for file in parse_archives(run_files)
            if file["file_name"] not in ledger
        ]
        if pending:
            store = [row for row in store if row["prelim_flag"] != "Y"]
            store = [row for row in store if not (feed.key and row["status"] == "P")]
            for file in pending:
                metadata = {
                    "prelim_flag": file["prelim_flag"],
                    "source_file": file["file_name"],
                }
                store += [record | metadata for record in file["records"].values()]
                if not file["problem"] and file["prelim_flag"] != "Y":
                    ledger.add(file["file_name"])
            store = [
                row
                | {
                    name: row[name][:length]
                    for name, length in TRUNCATE_LENGTHS.items()
                    if row.get(name)
                }
                for row in store
            ]
        if pending or feed.key:
            first_by_key = {}
            for row in store:
                first_by_key.setdefault(
                    itemgetter(*feed.key or [*feed.printed, "prelim_flag"])(row), row
                )
            store = list(first_by_key.values())
    return store, ledger
