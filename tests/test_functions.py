"""Test column expressions and periods against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df
from wardbook import Period
from wardbook.functions import ambulatory_rules, clock, inpatient_rules, ratios, text


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against ``{input row: expected value}`` cases."""

    def assert_evaluates_to(expression, schema, cases):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        result = create_df(spark, schema, rows).select(expression).collect()
        assert dict(zip(cases, (value for (value,) in result))) == cases

    return assert_evaluates_to


def test_null_satisfies_only_negated_predicates(check):
    check(
        text.is_not_in("code", "P", "X"),
        "code",
        {"P": False, "p": True, "P ": True, None: True},
    )
    check(
        text.contains_any("code", ["EL", "A.B"]),
        "code",
        {"REL": True, "AxB": False, None: None},
    )


def test_date_parsing_requires_valid_day_month_year(check):
    valid = {"01.02.2021": date(2021, 2, 1), "29.2.2020": date(2020, 2, 29)}
    invalid = [
        "29.2.2021",
        "2021-02-01",
        "1.2.21",
        "1/2/2021",
        "1.2.2021\n",
        "1.1.0000",
        "",
        None,
    ]
    check(
        clock.parse_day_month_year("cell", "."), "cell", valid | dict.fromkeys(invalid)
    )


def test_time_parsing_requires_strict_hh_mm(check):
    invalid = dict.fromkeys(
        ["24:00", "9:00", "09:60", " ", "--:--", "09:00\n", "٠٩:٠٠", None]
    )
    check(
        clock.parse_clock_minutes("time"), "time", {"00:00": 0, "23:59": 1439} | invalid
    )


def test_theatre_time_includes_turnaround_and_crosses_midnight(check):
    cases = {
        ("09:00:00", "10:00:30"): 75.5,
        ("23:30:00", "00:30:00"): 75.0,
        ("09:00:00", "09:00:00"): 15.0,
        ("09:00", "10:00:00"): None,
    }
    check(ambulatory_rules.theatre_seconds() / 60, "ot_begin_time ot_end_time", cases)


def test_rounding_is_exact_and_half_even(check):
    schema = "top:bigint bottom:bigint"
    percents = {
        (1, 16): "6.2%",
        (3, 16): "18.8%",
        (0, 5): "0.0%",
        (25, 2): "1250.0%",
        (1, 0): None,
    }
    check(ratios.format_percent("top", "bottom"), schema, percents)
    decimals = {
        (7, 20): 0.4,
        (5, 20): 0.2,
        (10**15 + 1, 4 * 10**15): 0.3,
        (1, None): None,
    }
    check(ratios.one_decimal_ratio("top", "bottom"), schema, decimals)
    check(
        ratios.integer_ratio("top", "bottom"),
        schema,
        {(75, 30): 2, (105, 30): 4, (-75, 30): -2},
    )


def test_age_bands(check):
    bands = {
        0: "< 1",
        1: "1-4",
        4: "1-4",
        5: "5-9",
        84: "80-84",
        85: "85+",
        110: "85+",
        None: None,
    }
    check(ambulatory_rules.age_group(), "age:int", bands)


def test_isolation_takes_precedence_over_critical_care(check):
    cases = {
        ("B2", "ISO", "CCU1"): "ISO",
        ("B2", "C", "CCU1"): "ICU",
        ("B2", None, "HD2"): "HD",
        ("B2", "iso", None): "B2",
    }
    check(inpatient_rules.care_class("own", "bed", "care"), "own bed care", cases)


def test_admitting_ward_falls_back_to_current_ward(check):
    cases = {
        ("LW2", "LW3"): "LW2",
        ("LWEDTU", "LW3"): "LW3",
        ("LWASW2", "LW3"): "LWASW2",
        ("LCUCC", None): None,
        (None, "LW3"): "LW3",
    }
    check(inpatient_rules.admitting_ward(), "adm_nrs_ou current_ward", cases)


def test_finance_and_ministry_rules_group_truncated_referral_type_differently(check):
    referral_groups = F.array(
        ambulatory_rules.visit_referral_group(),
        ambulatory_rules.source_by_referral_type(),
    )
    cases = {
        ("Direct Access G", "Elsewhere"): ["Others", "GP"],
        ("Direct Access GP", " Tarnwick University Hospital"): ["TUH", "GP"],
        (None, None): ["Others", None],
    }
    check(referral_groups, "referral_type referral_hospital", cases)


def test_periods():
    assert Period.of_months(None, "2/2020") == Period(
        date(2019, 3, 1), date(2020, 2, 29)
    )
    assert Period.before(date(2022, 1, 15), 37).start == date(2018, 12, 1)
    assert Period.quarter_of(date(2021, 11, 30)) == Period.of_months(
        "10/2021", "12/2021"
    )

    period = Period.of_months("11/2021", "01/2022")
    assert period.months == ["2021-11", "2021-12", "2022-01"]
    assert (period.label, period.last_month().label) == ("2021-11_2022-01", "2022-01")
    assert period.open_ended().touches("2030-01")
    assert not period.open_ended().touches("undated")


@pytest.mark.parametrize(
    "months", [(None, "13/2021"), ("2021-01", "12/2021"), ("02/2021", "01/2021")]
)
def test_invalid_period_raises_value_error(months):
    with pytest.raises(ValueError, match="month|before it starts"):
        Period.of_months(*months)
