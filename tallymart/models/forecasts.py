"""Forecast each buyer's repeat-purchase propensity and spend for the next month.

Both models train on month-end customer snapshots from before the scoring month, whose outcomes are
known by then. Later purchases are excluded from training and features to prevent data leakage.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tallymart.functions.customers import flag
from tallymart.functions.dates import month_diff, shift_month
from tallymart.functions.money import zero_if_null
from tallymart.months import month_end
from tallymart.operators.customer_months import monthly_spend
from tallymart.operators.masters import with_customer_profile
from tallymart.operators.purchases import with_purchase_month
from tallymart.operators.streaks import with_streak
from tallymart.sources.scratch import checkpoint_dataframe

# Rolling window lengths, in months, for the customer activity features.
_LOOKBACK_WINDOWS = (1, 3, 6, 12)
_RECENT_MONTHS = 3
_LARGEST_LOG_AMOUNT = math.log(1e21)


def _log_amount(amount: Column) -> Column:
    return log1p(greatest(amount.cast("double"), lit(0.0)))


def _features() -> list[Column]:
    """Build the feature expressions for both models from snapshot columns."""
    capped_tenure = least(col("tenure"), lit(_LOOKBACK_WINDOWS[-1]))
    return [
        *(col(f"months_{lookback}") / lookback for lookback in _LOOKBACK_WINDOWS),
        *(log1p(f"rows_{lookback}") for lookback in _LOOKBACK_WINDOWS),
        *(col(f"log_spend_{lookback}") / lookback for lookback in _LOOKBACK_WINDOWS),
        col(f"months_{_LOOKBACK_WINDOWS[-1]}") / (capped_tenure + 1),
        log1p(capped_tenure),
        log1p("loyal_months_nr"),
        flag(col("customer_group_by_age").isNotNull()),
        flag(col("active")),
        flag(col("reachable")),
    ]


def history_snapshots(
    purchases: DataFrame, customers: DataFrame, cutoff: date | str
) -> DataFrame:
    """Build a snapshot per recent buyer and month end (``as_of``), through the ``cutoff`` month.

    ``features`` summarizes the history to that date. ``returned`` and ``actual_amount`` are labels
    from the following month. The cost is linear in a customer's number of active months.
    """
    history = with_streak(
        monthly_spend(with_purchase_month(purchases, last=month_end(cutoff, 1)))
    )
    # Buyers count as recent for a few months after each active month, so add rows for those too.
    offset = col("months_later")
    activity_cols = ("purchase_rows", "usd_amount", "loyal_months_nr")
    timeline = (
        history.withColumn("months_later", explode(lit(list(range(_RECENT_MONTHS)))))
        .groupBy("customer_id", shift_month(col("part_date"), offset).alias("as_of"))
        .agg(
            *(F.max(when(offset == 0, col(name))).alias(name) for name in activity_cols)
        )
        .withColumn("month_no", month_diff(col("as_of"), lit(month_end(cutoff))))
    )

    window = Window.partitionBy("customer_id").orderBy("month_no")
    purchase_count = col("purchase_rows")
    amount = col("usd_amount")
    metrics = {
        "tenure": col("month_no") - F.min("month_no").over(window) + 1,
        "loyal_months_nr": coalesce("loyal_months_nr", lit(0)).cast("int"),
        "last_amount": zero_if_null(amount),
        "returned": count(purchase_count).over(window.rangeBetween(1, 1)).cast("int"),
        "actual_amount": zero_if_null(F.max(amount).over(window.rangeBetween(1, 1))),
    }
    for lookback in _LOOKBACK_WINDOWS:
        rolling_window = window.rangeBetween(1 - lookback, 0)
        metrics |= {
            f"months_{lookback}": count(purchase_count).over(rolling_window),
            f"rows_{lookback}": F.sum(coalesce(purchase_count, lit(0))).over(
                rolling_window
            ),
            f"log_spend_{lookback}": F.sum(_log_amount(amount)).over(rolling_window),
        }
    snapshots = timeline.withColumns(metrics).filter(col("month_no") <= 0)
    recent = with_customer_profile(
        snapshots.filter(col(f"months_{_RECENT_MONTHS}") > 0), customers
    )
    return recent.select(
        "customer_id",
        "as_of",
        "loyal_months_nr",
        "last_amount",
        "returned",
        "actual_amount",
        array_to_vector(array(*_features())).alias("features"),
    )


def _train_and_scoring_snapshots(
    purchases: DataFrame, customers: DataFrame, part_date: date | str
) -> tuple[DataFrame, DataFrame]:
    """Compute snapshots once and split them into training and scoring sets."""
    month = month_end(part_date)
    snapshots = checkpoint_dataframe(history_snapshots(purchases, customers, month))
    return snapshots.filter(col("as_of") < month), snapshots.filter(
        col("as_of") == month
    )


def _fit(
    snapshots: DataFrame, label: Column, family: str
) -> GeneralizedLinearRegressionModel:
    examples = snapshots.select(
        "features", label.cast("double").alias("label"), lit(1.0).alias("weight")
    )
    # Two low-weight dummy rows keep the fit well-defined with empty history or a constant label.
    zeros = array_to_vector(array_repeat(lit(0.0), len(_features())))
    dummies = snapshots.sparkSession.range(0, 2, 1, 1).select(
        zeros, col("id") * 1.0, lit(1e-3)
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=1e-3, weightCol="weight"
    )
    return estimator.fit(examples.union(dummies))


def _score_buyers(
    model: GeneralizedLinearRegressionModel, snapshots: DataFrame
) -> DataFrame:
    scored = model.transform(snapshots.filter(col("loyal_months_nr") > 0))
    probability = F.round("prediction", 8).alias("probability")
    return scored.select("customer_id", "loyal_months_nr", "returned", probability)


def train_return_propensity(
    purchases: DataFrame, customers: DataFrame, part_date: date | str, model_path: str
) -> DataFrame:
    """Train a model and predict the ``probability`` that the month's buyers buy again next month.

    The model is saved to ``model_path``, which must not exist yet.
    """
    train_df, scoring_df = _train_and_scoring_snapshots(purchases, customers, part_date)
    model = _fit(
        train_df.filter(col("loyal_months_nr") > 0), col("returned"), "binomial"
    )
    model.save(model_path)
    return _score_buyers(model, scoring_df)


def score_return_propensity(
    purchases: DataFrame, customers: DataFrame, part_date: date | str, model_path: str
) -> DataFrame:
    """Score the buyers of any month with a saved model, without retraining."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    snapshots = history_snapshots(purchases, customers, part_date)
    return _score_buyers(model, snapshots.filter(col("as_of") == month_end(part_date)))


def forecast_spend(
    purchases: DataFrame, customers: DataFrame, part_date: date | str
) -> DataFrame:
    """Forecast next month's USD spend for customers who bought in the last three months.

    The target is ``ln(1 + amount)``, so a few high-spending outliers do not dominate the fit.
    """
    train_df, scoring_df = _train_and_scoring_snapshots(purchases, customers, part_date)
    model = _fit(train_df, _log_amount(col("actual_amount")), "gaussian")
    clipped = least(greatest("prediction", lit(0.0)), lit(_LARGEST_LOG_AMOUNT))
    return model.transform(scoring_df).select(
        "customer_id",
        "last_amount",
        "actual_amount",
        F.round(expm1(clipped), 4).alias("predicted_amount"),
    )
