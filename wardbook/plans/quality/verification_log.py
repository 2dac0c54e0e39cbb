"""Log of irregular cases pending manual verification.

Each check reruns all rules against the current stores, including preliminary rows, and compares
the findings with the previous check to mark each as ``new``, ``open`` or ``cleared``. This shows
reviewers which issues a refresh introduced and which were resolved by corrections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import ambulatory_rules as rules
from wardbook.operators.crosstab import union_by_name, sum_by
from wardbook.period import Period
from wardbook.plans.ambulatory import surgery
from wardbook.plans.quality.case_lists import find_irregular_rows
from wardbook.sources.reports import publish
from wardbook.sources.schemas import columns
from wardbook.sources.store import Store
from wardbook.sources.tables import Tables
from wardbook.workspace import materialize_summary, scratch_folder

FINDING_KEY = ["rule", "case_no", "found"]
LOG_SCHEMA = columns("rule case_no found rows_before:bigint rows_after:bigint state")


def findings(
    tables: Tables, period: Period, related: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the ``row_count`` of each finding. Procedures are checked from ``period.start`` on.

    Surgeons are not flagged for working in multiple departments of the same ``related`` group.
    """
    procedures = tables.read("surgeries", period.open_ended())
    is_non_surgical = F.col("sub_specialty").isin(*surgery.NON_SURGICAL_SERVICES)
    with_specialty = procedures.withColumn("specialty", rules.specialty(related))
    violations_by_rule = {
        "theatre_service": procedures.filter(rules.uses_theatre() & is_non_surgical),
        "surgeon_department": surgery.surgeon_mismatch_cases(with_specialty),
    }
    procedure_violations = (
        df.select(F.lit(rule), "case_no", "sub_specialty").toDF(*FINDING_KEY)
        for rule, df in violations_by_rule.items()
    )
    violations = union_by_name(find_irregular_rows(tables), *procedure_violations)
    return violations.groupBy(*FINDING_KEY).agg(F.count("*").alias("row_count"))


@dataclass(frozen=True)
class VerificationLog:
    """Maintains ``<folder>/irregularity_log`` and publishes ``cases_to_verify`` for each check."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return self._store.exists()

    def record(self, current_findings: DataFrame, run_label: str) -> DataFrame:
        """Record a check's findings, publish those pending verification, and return the log.

        ``run_label`` identifies what was checked. A check with the same label as the previous one
        replaces it, so reruns and restarts are idempotent as long as the stores are unchanged. A
        cleared finding is reported once and is treated as new if it recurs.
        """
        metadata = self._store.latest().note
        is_rerun = metadata.get("occasion") == run_label
        check_no = metadata.get("check_no", 0) + (not is_rerun)
        rows_before = F.col("rows_before" if is_rerun else "rows_after")
        baseline = (
            self._store.read()
            .filter(rows_before > 0)
            .select(*FINDING_KEY, rows_before.alias("rows_before"))
        )

        count_cols = ["rows_before", "rows_after"]
        combined = union_by_name(
            baseline, current_findings.withColumnRenamed("row_count", "rows_after")
        )
        state = F.when(F.isnull("rows_before"), "new").when(
            F.isnull("rows_after"), "cleared"
        )
        log = sum_by(combined, FINDING_KEY, count_cols).withColumn(
            "state", state.otherwise("open")
        )
        with scratch_folder(self.spark, "findings") as scratch_dir:
            log, name = (
                materialize_summary(log.fillna(0, count_cols), scratch_dir),
                "cases_to_verify",
            )
            pending = log.filter(F.col("state") != "cleared")
            publish(
                {name: pending},
                self.folder,
                f"check-{check_no}",
                split_by={name: "rule"},
            )
            self._store.replace(log, check_no=check_no, occasion=run_label)
        return self._store.read()

    @property
    def _store(self) -> Store:
        return Store(self.spark, f"{self.folder}/irregularity_log", LOG_SCHEMA)
