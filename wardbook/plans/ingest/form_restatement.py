"""Restate the monthly ministry forms when late-arriving or corrected rows change them.

A filing stores the originally submitted forms and the most recently issued cells::

    <folder>/submitted/<form>/period=<months>
    <folder>/reissued/<form>/period=<months>/issue=<n>/month=<month>
    <folder>/changed_cells/period=<months>
    <folder>/issued_cells_<months>

The issued cells are committed last. If a run fails before that commit, the retry reuses the same
issue number. After the commit, nothing is reissued until a cell changes.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.crosstab import (
    MONTH,
    create_placeholder_row,
    union_by_name,
    sum_by,
)
from wardbook.period import Period
from wardbook.plans.ambulatory import facts, surgery
from wardbook.plans.ambulatory.pack import build_clinic_forms
from wardbook.plans.inpatient.pack import ministry_forms, build_summaries
from wardbook.sources.reports import publish, read_published_report
from wardbook.sources.schemas import columns
from wardbook.sources.store import Store
from wardbook.sources.tables import Tables
from wardbook.workspace import (
    map_concurrently,
    materialize_summary,
    scratch_folder,
    run_concurrently,
)

log = logging.getLogger(__name__)

LEVEL_COLUMNS = ["level_1", "level_2", "level_3", "level_4"]
CELL_KEY = ["report", MONTH, *LEVEL_COLUMNS]
ISSUED_COLUMNS = columns(f"{' '.join(CELL_KEY)} count:bigint")

VISIT_LABELS = """
    month visit_tag telehealth pat_class resident_moh referral_type referral_hospital
""".split()


def build_monthly_forms(
    tables: Tables, period: Period, scratch_dir: str
) -> dict[str, DataFrame]:
    """Build all nine forms for every month of the period, scanning each feed once."""
    code_maps = tables.code_maps
    visits = facts.load_classified_visits(tables, period)
    inpatient_summaries, attendance = run_concurrently(
        tables.spark,
        lambda: build_summaries(tables, period, period, scratch_dir, by_case=False),
        lambda: materialize_summary(
            sum_by(visits, VISIT_LABELS, ["visits"]), scratch_dir
        ),
    )
    clinic_forms = build_clinic_forms(attendance, code_maps)
    return {
        **ministry_forms(inpatient_summaries, code_maps, period),
        "form_f04_referral_sources": clinic_forms["form_f04"],
        "form_f12_residency": clinic_forms["form_f12"],
        "form_f14_f15_operation_tables": surgery.procedures_by_operation_table(
            facts.procedures(tables, period)
        ),
    }


def to_form_cells(forms: Mapping[str, DataFrame]) -> DataFrame:
    """Union the non-null cells of all forms into a common schema, excluding totals."""

    def to_cells(name: str, form: DataFrame) -> DataFrame:
        *levels, measure = (column for column in form.columns if column != MONTH)
        null_padding = [F.lit(None).cast("string")] * (len(LEVEL_COLUMNS) - len(levels))
        return (
            form.dropna()
            .select(F.lit(name), MONTH, *levels, *null_padding, measure)
            .toDF(*ISSUED_COLUMNS)
        )

    return union_by_name(*(to_cells(name, form) for name, form in forms.items()))


def changed_cells(submitted: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the cells whose counts differ between two ``to_form_cells`` outputs.

    A cell missing from either side is treated as 0.
    """
    versions = {"submitted": submitted, "restated": restated}
    combined = union_by_name(
        *(cells.withColumnRenamed("count", name) for name, cells in versions.items())
    )
    compared = sum_by(combined, CELL_KEY, list(versions)).fillna(0, list(versions))
    difference = F.col("restated") - F.col("submitted")
    return compared.withColumn("difference", difference).filter(difference != 0)


@dataclass(frozen=True)
class FormFiling:
    """Tracks the forms submitted and reissued to the ministry for ``period``."""

    spark: SparkSession
    folder: str
    period: Period

    def submit(self, tables: Tables) -> None:
        """Write the initial submission from the current data. No-op if already submitted."""
        if self._issued.exists():
            return
        with scratch_folder(self.spark, "forms") as scratch_dir:
            forms = build_monthly_forms(tables, self.period, scratch_dir)
            published = publish(forms, f"{self.folder}/submitted", self.period.label)
        self._issued.replace(to_form_cells(published), issue=0)

    def restate(self, tables: Tables) -> DataFrame:
        """Reissue forms changed since the last issue; return all cells changed since submission."""
        if not self._issued.exists():
            raise FileNotFoundError(
                f"no forms for {self.period.label} are in {self.folder}"
            )
        spark = self.spark
        period_label = self.period.label
        with scratch_folder(spark, "forms") as scratch_dir:
            lazy_forms = build_monthly_forms(tables, self.period, scratch_dir)
            materialize = partial(materialize_summary, folder=scratch_dir)
            forms = dict(
                zip(
                    lazy_forms,
                    map_concurrently(spark, materialize, lazy_forms.values()),
                    strict=True,
                )
            )
            cells = materialize(to_form_cells(forms))
            self._reissue(forms, cells)
            submitted = {
                name: read_published_report(
                    form, f"{self.folder}/submitted", name, period_label
                )
                for name, form in forms.items()
            }
            changes = {"changed_cells": changed_cells(to_form_cells(submitted), cells)}
            return publish(changes, self.folder, period_label)["changed_cells"]

    def _reissue(self, forms: Mapping[str, DataFrame], cells: DataFrame) -> None:
        """Republish each form's changed months in full.

        A month with no remaining rows is written as a nil return (a single blank row).
        """

        def select_changed_months(name: str) -> DataFrame:
            months_df = create_placeholder_row(self.spark).select(
                F.explode(F.lit(changed_months[name])).alias(MONTH)
            )
            return months_df.join(forms[name], MONTH, "left").select(
                *forms[name].columns
            )

        changes = changed_cells(self._issued.read(), cells)
        changed_months = dict(
            changes.groupBy("report").agg(F.collect_set(MONTH)).collect()
        )
        if not changed_months:
            return
        issue = self._issued.latest().note["issue"] + 1
        log.info(
            "issue %d has %d monthly forms",
            issue,
            sum(map(len, changed_months.values())),
        )
        issue_label = f"{self.period.label}/issue={issue}"
        partition_by = dict.fromkeys(changed_months, MONTH)
        publish(
            {name: select_changed_months(name) for name in changed_months},
            f"{self.folder}/reissued",
            issue_label,
            partition_by,
        )
        self._issued.replace(cells, issue=issue)

    @property
    def _issued(self) -> Store:
        return Store(
            self.spark,
            f"{self.folder}/issued_cells_{self.period.label}",
            ISSUED_COLUMNS,
        )
