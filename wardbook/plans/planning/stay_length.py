"""Length of stay prediction from features known at admission.

Length of stay is skewed and its effects are multiplicative, so the model is a ridge regression of
log(1 + nights) on patient features. The back-transformed prediction estimates the typical stay for
the case mix and is robust to outliers such as year-long stays.

The model is fitted by backfitting: for one feature at a time, each category's effect is set to the
smoothed mean of the residuals from the other features. Effects are stored as lookup tables and
applied with joins, so every observed category gets one, even for high-cardinality features such
as diagnosis.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.workspace import materialize_summary, scratch_folder

# Ordered from coarsest to finest, so a rare diagnosis only fits the other features' residuals.
FEATURE_COLUMNS = (
    "adm_dept_ou adm_type adm_trt_cat age_decade adm_cls sex diagnosis_code".split()
)
NUM_ITERATIONS = 2

# Pseudo-count that shrinks each effect towards 0, as if its category had this many extra
# stays with zero residual.
SMOOTHING_WEIGHT = 5

# Decimal sums do not depend on task order, which keeps the fitted model deterministic.
_EXACT_DECIMAL_TYPE = "decimal(28, 9)"


def get_completed_stays(admissions: DataFrame) -> DataFrame:
    nights = F.datediff("disch_date", "adm_date")
    derived_cols = {"nights": nights, "age_decade": F.floor(F.col("age") / 10)}
    return admissions.filter(nights >= 0).withColumns(derived_cols)


@dataclass(frozen=True)
class LengthOfStayModel:
    """Additive model of log(1 + nights): ``intercept`` plus each feature value's ``effect``."""

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, stays: DataFrame) -> LengthOfStayModel:
        """Fit the model on the output of ``get_completed_stays``.

        Stays with identical feature values are aggregated into one weighted row.
        """
        with scratch_folder(stays.sparkSession, "stay-model") as scratch_dir:
            log_sum = F.sum(F.log1p("nights").cast(_EXACT_DECIMAL_TYPE)).alias(
                "log_sum"
            )
            case_mixes = stays.groupBy(*FEATURE_COLUMNS).agg(
                F.count("*").alias("stays"), log_sum
            )
            case_mixes = materialize_summary(case_mixes, scratch_dir)
            mean_log_nights = case_mixes.agg(
                F.sum("log_sum").cast("double") / F.sum("stays")
            ).first()[0]
            model = cls(mean_log_nights or 0.0, {})
            for folder in [scratch_dir] * (NUM_ITERATIONS - 1) + [None]:
                for feature in FEATURE_COLUMNS:
                    model = model._refitted(feature, case_mixes, folder)
        return model

    def with_expected_nights(self, stays: DataFrame) -> DataFrame:
        """Add the ``expected_nights`` prediction. Null or unseen feature values have no effect."""
        nights = F.round(F.greatest(F.expm1("log_nights"), F.lit(0.0)), 1)
        return (
            self._with_log_nights(stays)
            .withColumn("expected_nights", nights)
            .drop("log_nights")
        )

    def _with_log_nights(self, df: DataFrame) -> DataFrame:
        for feature, effects in self.effects.items():
            df = df.join(effects.toDF(feature, f"{feature}_effect"), feature, "left")
        effects = [f"{feature}_effect" for feature in self.effects]
        log_nights = sum(map(F.zeroifnull, effects), F.lit(self.intercept))
        return df.withColumn("log_nights", log_nights).drop(*effects)

    def _refitted(
        self, feature: str, case_mixes: DataFrame, folder: str | None
    ) -> LengthOfStayModel:
        other_effects = {
            name: effects for name, effects in self.effects.items() if name != feature
        }
        partial_predictions = LengthOfStayModel(
            self.intercept, other_effects
        )._with_log_nights(case_mixes)
        residual = (F.col("log_sum") - F.col("stays") * F.col("log_nights")).cast(
            _EXACT_DECIMAL_TYPE
        )
        effect = F.sum(residual).cast("double") / (F.sum("stays") + SMOOTHING_WEIGHT)
        effects = partial_predictions.groupBy(feature).agg(effect.alias("effect"))
        return LengthOfStayModel(
            self.intercept,
            other_effects | {feature: materialize_summary(effects, folder)},
        )
