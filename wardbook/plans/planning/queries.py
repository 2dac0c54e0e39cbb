"""Named planning queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.period import DEFAULT_PERIOD, DEFAULT_RUN_DATE, Period
from wardbook.plans.ambulatory.facts import load_attended_visits
from wardbook.plans.inpatient.facts import load_inpatient_admissions
from wardbook.plans.planning import capacity, demand, stay_length
from wardbook.sources.tables import Tables

FOUR_YEAR_PERIOD = Period.before(DEFAULT_RUN_DATE, months=48)


def forecast_clinic_demand(
    spark: SparkSession,
    data_dir: str,
    period: Period = FOUR_YEAR_PERIOD,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each clinic's daily attendance for ``horizon_days`` days after the period."""
    visits = load_attended_visits(Tables(spark, data_dir), period)
    return demand.forecast_demand(visits, period, horizon_days)


def predict_stay_length(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return actual and predicted nights for completed stays admitted during the period.

    Predictions come from a case mix model trained on earlier admissions.
    """
    stays = stay_length.get_completed_stays(
        load_inpatient_admissions(Tables(spark, data_dir))
    )
    model = stay_length.LengthOfStayModel.fit(
        stays.filter(F.col("adm_date") < period.start)
    )
    predictions = model.with_expected_nights(stays.filter(period.covers("adm_date")))
    return predictions.select(
        "case_no", "adm_date", "adm_dept_ou", "nights", "expected_nights"
    )


def capacity_utilisation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return theatre and clinic roster utilisation per completed month, by discipline and room."""
    return capacity.capacity_utilisation(
        Tables(spark, data_dir), run_date.replace(day=1)
    )
