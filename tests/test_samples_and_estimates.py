"""Tests for queries with no single SQL equivalent: sampling, sketches, prediction and ID linkage."""

import statistics
from collections import Counter
from datetime import date

from tests.helpers import (
    to_multiset,
    connect_duckdb,
    index_by_key,
    read_rows,
    settings,
    write_tables,
)
from wardbook import Period
from wardbook.catalog import QUERIES
from wardbook.plans.scorecard.patients import PATIENT_ID_COLUMNS
from wardbook.plans.sql_statements import build_sql_statement
from wardbook.sources.csv_files import read_csv
from wardbook.sources.schemas import TABLE_SCHEMAS

SUBSIDY_CODES = {
    "SUB": "1",
    "SUBP": "1",
    "PTRF": "2",
    "PTE": "2",
    "PTEP": "2",
    "NR": "2",
}


def test_export_round_trips_and_flags_sampled_rows(spark, data_dir, tmp_path):
    visits = read_rows(data_dir, "soc_visits")
    schema = TABLE_SCHEMAS["soc_visits"]
    QUERIES["export_visits_csv"](spark, data_dir, str(tmp_path), sample_size=7, seed=2)
    result = QUERIES["export_visits_csv"](spark, data_dir, str(tmp_path))

    full_df = read_csv(spark, f"{tmp_path}/soc_visits/full.csv", schema)
    sample_df = read_csv(spark, f"{tmp_path}/soc_visits/sample.csv", schema)
    sampled_keys = {
        key for key, row in index_by_key(result, "load_seq").items() if row.in_sample
    }
    assert len(sampled_keys) == min(10_000, len(visits))
    assert to_multiset(full_df) == to_multiset(visits, schema)
    assert to_multiset(sample_df) == to_multiset(
        (visit for visit in visits if visit["load_seq"] in sampled_keys), schema
    )
    assert to_multiset(result.drop("in_sample")) == to_multiset(
        visits, result.columns[:-1]
    )


def test_waiting_time_sample_matches_source_consultations(spark, data_dir, tmp_path):
    relation = connect_duckdb(data_dir).sql(build_sql_statement("consult_waits"))
    eligible = {row[0]: dict(zip(relation.columns, row)) for row in relation.fetchall()}
    steps = {step["step_id"]: step for step in read_rows(data_dir, "queue_steps")}
    classes = {}
    for visit in sorted(
        read_rows(data_dir, "soc_visits"), key=lambda visit: visit["load_seq"]
    ):
        key = (visit["visit_date"], visit["ext_pat_id"], visit["trt_ou_id"])
        if visit["status"] != "P" and None not in key:
            classes.setdefault(key, []).append(visit["class"])

    sampled = index_by_key(
        QUERIES["waiting_time_return"](spark, data_dir, output_dir=str(tmp_path)),
        "step_id",
    )
    unit_sizes = Counter(consult["unit"] for consult in eligible.values())
    assert sorted((row.unit, row.sample_no) for row in sampled.values()) == sorted(
        (unit, i + 1) for unit, size in unit_sizes.items() for i in range(min(size, 50))
    )
    for step_id, row in sampled.items():
        for name in ("unit", "specialty_code", "wait_minutes", "prior_investigation"):
            assert row[name] == eligible[step_id][name]
        key = tuple(
            steps[step_id][name]
            for name in ("service_date", "ic_number", "treatment_ou")
        )
        assert row.subsidy_codes == [
            SUBSIDY_CODES.get(name, name) for name in classes.get(key, [])
        ]

    form_df = spark.read.parquet(str(tmp_path / "form_f41")).select("step_id")
    assert to_multiset(form_df) == {
        (key,): max(len(row.subsidy_codes), 1) for key, row in sampled.items()
    }


def test_patient_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT clinical_dept, year(visit_date) AS year, quarter(visit_date) AS quarter,
               count(*), count(DISTINCT ext_pat_id)
        FROM soc_visits
        WHERE status IS DISTINCT FROM 'P' AND trt_cat IS DISTINCT FROM 'NC'
          AND visit_type IN ('FV', 'RV', 'FW', 'RW', 'DF', 'DR', 'FD', 'RD')
          AND visit_date IS NOT NULL AND clinical_dept IS NOT NULL AND ext_pat_id IS NOT NULL
        GROUP BY ROLLUP (clinical_dept), ROLLUP (year, quarter)
    """).fetchall()
    result = QUERIES["approx_distinct_patients"](spark, data_dir)
    estimates = index_by_key(result, "clinical_dept", "year", "quarter")
    assert len(estimates) == len(exact_counts)
    for *key, visits, patients in exact_counts:
        assert estimates[tuple(key)].visits == visits
        assert abs(estimates[tuple(key)].patients - patients) <= max(3, 0.05 * patients)


def test_linked_ids_match_connected_components(spark, data_dir):
    ids_by_case, cases_by_id = {}, {}
    for table, column in PATIENT_ID_COLUMNS.items():
        for row in read_rows(data_dir, table):
            if row[column] not in (None, "UNREGISTERED"):
                ids_by_case.setdefault(row["case_no"], set()).add(row[column])
                cases_by_id.setdefault(row[column], set()).add(row["case_no"])

    expected = Counter()
    for patient_id in cases_by_id:
        ids, reachable_ids = set(), {patient_id}
        while reachable_ids != ids:
            ids = reachable_ids
            cases = set().union(*map(cases_by_id.get, ids))
            reachable_ids = set().union(*map(ids_by_case.get, cases))
        expected[patient_id, min(ids), len(ids), len(cases)] = 1
    assert to_multiset(QUERIES["link_patient_ids"](spark, data_dir)) == expected


def test_stay_model_outperforms_median_baseline_on_holdout(spark, sample_dir):
    baseline_df = QUERIES["predict_stay_length"](
        spark, sample_dir, Period(date(2000, 1, 1), date(2020, 12, 31))
    )
    untrained_rows = baseline_df.collect()
    assert {row.expected_nights for row in untrained_rows} == {0.0}
    median = statistics.median(row.nights for row in untrained_rows)

    holdout_rows = QUERIES["predict_stay_length"](spark, sample_dir).collect()
    model_mae = statistics.mean(
        abs(row.nights - row.expected_nights) for row in holdout_rows
    )
    assert model_mae < 0.9 * statistics.mean(
        abs(row.nights - median) for row in holdout_rows
    )


def test_stay_model_ignores_row_order_and_holdout_labels(
    spark, odd_rows, odd_dir, tmp_path
):
    def extend_holdout_stay(row):
        is_holdout = row["adm_date"] and row["adm_date"].year > 2020
        should_extend = (
            is_holdout and row["disch_date"] and row["disch_date"] >= row["adm_date"]
        )
        return row | {"disch_date": date(2030, 1, 1)} if should_extend else row

    original_df = QUERIES["predict_stay_length"](spark, odd_dir).drop("nights")
    input_dir = write_tables(
        tmp_path,
        admissions=[extend_holdout_stay(row) for row in odd_rows["admissions"][::-1]],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(
            QUERIES["predict_stay_length"](spark, input_dir).drop("nights")
        ) == to_multiset(original_df)
    assert all(0 <= row.expected_nights < 1000 for row in original_df.collect())


def test_stay_model_handles_identical_training_rows(spark, tmp_path):
    stay = {
        "adm_type": "EM",
        "adm_date": date(2020, 1, 1),
        "disch_date": date(2020, 1, 4),
    }
    unseen = {
        "adm_type": "TA",
        "adm_date": date(2021, 1, 1),
        "disch_date": date(2021, 1, 1),
    }
    for copies in (1, 50):
        input_dir = write_tables(
            tmp_path / str(copies), admissions=[stay] * copies + [unseen]
        )
        assert (
            QUERIES["predict_stay_length"](spark, input_dir).first().expected_nights
            == 3.0
        )
