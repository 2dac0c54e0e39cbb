"""Test printout and queue export parsing against a pure-Python reference implementation."""

import csv
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.helpers import to_multiset, create_df, index_by_key, read_rows, write_tables
from wardbook import Tables
from wardbook.plans.ingest import queries
from wardbook.sources import printouts
from wardbook.sources.folders import read_line_blocks, list_files
from wardbook.sources.queue_exports import STEP_VALUE_COLUMNS
from wardbook.sources.schemas import FEEDS


def test_parse_zipped_extracts_returns_typed_records(spark, data_dir, tmp_path):
    archives = brute_force.parse_archives(read_rows(data_dir, "extract_files"))
    expected = [
        file
        | record
        | {
            "line_no": line_no,
            "event_date": record[FEEDS[file["feed"]].event_date],
            "patient_id": record.get("ext_pat_id") or record.get("ext_pat_no"),
        }
        for file in archives
        for line_no, record in file["records"].items()
    ]
    result = queries.parse_zipped_extracts(spark, data_dir, str(tmp_path))
    assert to_multiset(result) == to_multiset(expected, result.columns)

    invalid_files = [file for file in archives if file["problem"]]
    errors_df = spark.read.csv(str(tmp_path / "broken_archives.csv"), header=True).drop(
        "run_no"
    )
    assert to_multiset(errors_df) == to_multiset(invalid_files, errors_df.columns)
    assert {file["problem"] for file in invalid_files} == {
        "unreadable",
        "no_header",
        "bad_value",
    }


def test_parse_text_extracts_returns_cells_with_column_names(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "extract_files"):
        if file["file_name"].endswith(".txt"):
            with suppress(UnicodeDecodeError, brute_force.InvalidFileError):
                expected += [
                    file | {"line_no": line_no, "column_name": name, "cell": cell}
                    for line_no, record in brute_force.parse_records(
                        file["content"].decode()
                    ).items()
                    for name, cell in record.items()
                ]
    result = queries.parse_text_extracts(spark, data_dir)
    assert expected
    assert to_multiset(result) == to_multiset(expected, result.columns)


def test_parse_queue_exports_returns_steps(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "extract_files"):
        lines = (
            brute_force.split_lines(file["content"].decode())
            if file["feed"] == "queue"
            else []
        )
        for line_no, line in enumerate(lines[6:], 7):
            if line:
                cells = [
                    None if cell in ("", " ") else cell
                    for cell in next(csv.reader([line]))
                ]
                step = (
                    file
                    | {"line_no": line_no}
                    | dict(zip(STEP_VALUE_COLUMNS, cells[3:]))
                )
                with suppress(IndexError, TypeError, ValueError):
                    step["service_date"] = datetime.strptime(
                        cells[1], "%d/%m/%Y"
                    ).date()
                expected.append(step)
    result = queries.parse_queue_exports(spark, data_dir)
    assert expected
    assert to_multiset(result) == to_multiset(expected, result.columns)


def test_ledger_reports_outcome_for_every_delivery(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "extract_files")
    expected = {file["delivery_id"]: file | {"outcome": "ignored"} for file in files}
    ledger = set()
    for file in brute_force.parse_archives(files):
        file_key = (file["feed"], file["file_name"])
        expected_row = expected[file["delivery_id"]]
        expected_row["outcome"] = "skipped" if file_key in ledger else file["problem"]
        if not expected_row["outcome"]:
            expected_row["outcome"] = (
                "preliminary" if file["prelim_flag"] == "Y" else "final"
            )
            expected_row["record_count"] = len(file["records"])
        if expected_row["outcome"] == "final":
            ledger.add(file_key)

    result = queries.extract_file_ledger(spark, data_dir, str(tmp_path))
    assert to_multiset(result) == to_multiset(expected.values(), result.columns)
    final_files_df = spark.read.csv(str(tmp_path / "final_files.csv"), header=True)
    assert set(index_by_key(final_files_df, "feed", "file_name")) == ledger


def test_restatement_compares_final_with_last_preliminary_version(spark, data_dir):
    expected = []
    for versions in brute_force.get_valid_versions(
        read_rows(data_dir, "extract_files")
    ).values():
        final_index = next(
            (i for i, file in enumerate(versions) if file["prelim_flag"] != "Y"), 0
        )
        if final_index:
            preliminary, final = versions[final_index - 1], versions[final_index]
            before, after = (
                {tuple(record.items()) for record in file["records"].values()}
                for file in (preliminary, final)
            )
            counts = {
                "preliminary_run": preliminary["run_no"],
                "final_run": final["run_no"],
                "unchanged": len(before & after),
                "withdrawn": len(before - after),
                "added": len(after - before),
                "cases_affected": len(
                    {dict(record)["case_no"] for record in before ^ after}
                ),
            }
            expected.append(final | counts)
    result = queries.preliminary_restatement(spark, data_dir)
    assert expected
    assert to_multiset(result) == to_multiset(expected, result.columns)


def test_parsing_is_independent_of_block_size(spark, odd_dir):
    archives_df = (
        Tables(spark, odd_dir).read("extract_files").filter(printouts.is_archive())
    )
    expected, actual = (
        printouts.ParsedPrintouts.parse(
            archives_df, ["case_no"], text_format=text_format
        )
        for text_format in (
            printouts.ZIPPED_FORMAT,
            replace(printouts.ZIPPED_FORMAT, block_size=1),
        )
    )
    assert to_multiset(actual.records) == to_multiset(expected.records)
    assert to_multiset(actual.files) == to_multiset(expected.files)


def test_large_file_is_split_into_blocks(spark, tmp_path):
    lines = [f"line {number}\r\x85 é" for number in range(100_000)]
    (tmp_path / "a b%20é+[1].txt").write_text("\r\n".join(lines), "utf-8", newline="")
    blocks_df = read_line_blocks(
        list_files(spark, str(tmp_path)), printouts.PLAIN_FORMAT
    )
    blocks = blocks_df.orderBy("first_line_no").collect()
    assert len(blocks) > 4
    assert [line for block in blocks for line in block.lines] == lines
    assert [block.last_line_no for block in blocks if block.last_line_no] == [100_000]
    assert {block.file_name for block in blocks} == {"a b%20é+[1].txt"}


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Adm. Date", "Adm_Date"),
        ("  Case No. ", "Case_No"),
        ("Discharge w/in 24 hrs", "Discharge_w_in_24_hrs"),
        ("Sub-Specialty ID", "Sub-Specialty_ID"),
        ("A   B", "A__B"),
        ("A / B", "A___B"),
    ],
)
def test_header_cleaning(spark, header, name):
    header_df = create_df(
        spark, "line", [("\t".join([header, " . ", header, header]),)]
    )
    (cleaned,) = header_df.select(printouts.clean_header(F.col("line"))).first()
    assert cleaned.split("\t") == [name, "", name, name]


def test_file_validation_outcomes(spark, tmp_path):
    # These files are synthetic, and most of them are deliberately corrupted.
    def make_printout(*lines):
        return "\n".join(["Case No\tAge\tAdm Date\tLOS", *lines, "End"])

    valid_zip = made_up.zipped(make_printout(*["28001\t7\t29.2.2020"] * 500))
    cases = {
        "sound": (valid_zip, "final"),
        "bad line of another hospital": (
            made_up.zipped(make_printout("11001\tx")),
            "final",
        ),
        "bad cell of another table": (
            made_up.zipped(make_printout("28001\t\t\tx")),
            "final",
        ),
        "header is the last line": (made_up.zipped("Case No"), "final"),
        "no leap day": (
            made_up.zipped(make_printout("28001\t7\t29.2.2021")),
            "bad_value",
        ),
        "fraction": (made_up.zipped(make_printout("28001\t7.0")), "bad_value"),
        "overflow": (made_up.zipped(make_printout("28001\t2147483648")), "bad_value"),
        "title taken for header": (
            made_up.zipped("Case listing\n" + make_printout()),
            "no_header",
        ),
        "empty text": (made_up.zipped(""), "no_header"),
        "two texts": (
            made_up.zipped(make_printout(), members=("a", "b")),
            "unreadable",
        ),
        "flipped bytes": (valid_zip[:60] + b"\x00\xff" + valid_zip[62:], "unreadable"),
        "empty file": (b"", "unreadable"),
    }
    delivery = {"feed": "admissions", "run_no": 1, "prelim_flag": "n"}
    files = [
        delivery | {"file_name": f"{name}.zip", "content": content}
        for name, (content, _) in cases.items()
    ]
    input_dir = write_tables(tmp_path, extract_files=made_up.assign_delivery_ids(files))
    result = queries.extract_file_ledger(spark, input_dir).collect()
    assert {row.file_name: row.outcome for row in result} == {
        f"{name}.zip": outcome for name, (_, outcome) in cases.items()
    }
