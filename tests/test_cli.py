"""End-to-end CLI tests, from ingesting an inbox of archives to saving a report."""

import csv

import pytest

from tests import made_up
from wardbook.catalog import QUERIES
from wardbook.cli import main


def test_reports_read_from_refreshed_stores(spark, tmp_path, capsys):
    data_dir = tmp_path / "data"
    inbox = tmp_path / "inbox"
    flags_path = tmp_path / "flags.csv"
    (inbox / "ucc").mkdir(parents=True)

    def refresh(run_no, prelim_flag, *diagnoses):
        # Synthetic report extract.
        lines = [
            f"2800{case}\t3.5.2023\t{code}\tCough"
            for case, code in enumerate(diagnoses)
        ]
        text = "\n".join(
            ["Case No\tVisit Date\tPri Diag Code\tPri Diag Desc", *lines, "End"]
        )
        (inbox / "ucc" / "may.zip").write_bytes(made_up.zipped(text))
        flags_path.write_text(
            f"feed,file_name,prelim_flag\nucc,may.zip,{prelim_flag}\n"
        )
        path_args = [
            "--inbox",
            inbox,
            "--flags",
            flags_path,
            "--csv-dir",
            tmp_path / "csv",
        ]
        main(
            [
                "refresh",
                str(data_dir),
                "--feeds",
                "ucc",
                "soc",
                "--run-no",
                run_no,
                *map(str, path_args),
            ]
        )

    refresh("1", "y", "DX1", "DX1", "DX1")
    refresh("2", "n", "DX1", "DX2")
    assert list((tmp_path / "csv" / "ucc.csv").glob("*.csv"))

    report_args = ["form_f44_urgent_care_diagnoses", str(data_dir), "--end", "12/2023"]
    main([*report_args, "--save", str(tmp_path / "report"), "--format", "csv"])
    (report_path,) = (tmp_path / "report").glob("*.csv")
    rows = csv.DictReader(report_path.read_text().splitlines())
    assert {row["pri_diag_code"]: row["visits"] for row in rows} == {
        "DX1": "1",
        "DX2": "1",
        "": "2",
    }
    with pytest.raises(SystemExit, match="exists already"):
        main([*report_args, "--save", str(tmp_path / "report")])

    main(
        [
            "urgent_care_attendance",
            str(data_dir),
            "--end",
            "12/2023",
            "--wide",
            "visits",
        ]
    )
    output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert {"|sheet|code|detail|2023-05|Total|", "|diagnosis|DX2|Cough|1|1|"} <= set(
        output_lines
    )

    pivot_args = ["--wide", "visits", "--across", "month", "code"]
    main(["urgent_care_attendance", str(data_dir), "--end", "12/2023", *pivot_args])
    assert "2023-05 / DX2" in capsys.readouterr().out

    main(["superseded", str(data_dir)])
    assert "stores/ucc/data/0000000001" in capsys.readouterr().out


def test_missing_inbox_fails_without_recording_run(spark, tmp_path):
    (tmp_path / "flags.csv").write_text("feed,file_name,prelim_flag\n")
    path_args = [
        tmp_path,
        "--inbox",
        tmp_path / "typo",
        "--flags",
        tmp_path / "flags.csv",
    ]
    with pytest.raises(FileNotFoundError, match="no inbox"):
        main(["refresh", *map(str, path_args), "--run-no", "1"])
    assert not (tmp_path / "ledgers").exists()


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_invalid_month_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "new_patients_custom_window",
                "nowhere",
                "--start",
                "2018-01",
                "--end",
                "11/2021",
            ]
        )
    assert "mm/yyyy" in capsys.readouterr().err
