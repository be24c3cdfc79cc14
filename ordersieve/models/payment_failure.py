"""Predict payment failures with logistic regression."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.numbers import is_finite
from ordersieve.functions.rules import ORDER_RULES, Rule
from ordersieve.functions.times import micros, utc_hour
from ordersieve.operators.dedup import clean_orders
from ordersieve.operators.skew import with_group_aggregates
from ordersieve.schema import FAILED
from ordersieve.sources.workspace import materialize

SCORING_PERIOD = timedelta(hours=72)

_ORDER_COLUMNS = (
    "arrived_at",
    "event_type",
    "customer_id",
    "total_amount",
    "payment_method",
    "payment_status",
    "event_time",
)
_CATEGORICAL_FEATURES = ("payment_method", "event_type", "time_of_day")
_NUMERIC_FEATURES = ("log_amount", "amount_unknown", "customer_risk")

# Feature hashing keeps the model size fixed and handles unseen categories.
_NUM_HASH_FEATURES = 2**12

# Numeric features are quantized to bound the number of distinct training examples.
_HOURS_PER_TIME_BUCKET = 3
_LOG_AMOUNT_STEP = 0.2
_RISK_STEP = 0.02

# Smoothing: at this many payments, the customer and overall failure rates have equal weight.
_PRIOR_PAYMENTS = 15


def score_recent_payments(
    orders: DataFrame,
    period: timedelta = SCORING_PERIOD,
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Train on older clean orders and score those that arrived in the last `period`.

    Returns `event_id`, `failed` and `failure_probability`. The labels of the scored orders are
    included for evaluation, but are never used for training or features.
    """
    latest_micros = orders.agg(F.unix_micros(F.max("arrived_at"))).first()[0] or 0
    cleaned = clean_orders(orders, _ORDER_COLUMNS, rules)
    payments = materialize(
        _build_payment_features(cleaned, latest_micros - micros(period))
    )
    is_train = F.col("past")
    count, failures = (
        payments.filter(is_train).agg(F.count("*"), F.count_if("failed")).first()
    )
    overall_rate = (failures + 0.5) / (count + 1)
    if failures in (0, count):
        probability = F.lit(overall_rate).alias("failure_probability")
        return payments.filter(~is_train).select("event_id", "failed", probability)

    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    examples = _with_customer_risk(payments, overall_rate)
    # Each iteration scans the training set, so collapse identical examples into weighted rows.
    weighted = (
        examples.filter(is_train).groupBy(*hasher.getInputCols(), "failed").count()
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-5
    ).fit(
        hasher.transform(materialize(weighted)).withColumn(
            "label", F.col("failed").cast("double")
        )
    )
    scored = model.transform(hasher.transform(examples.filter(~is_train)))
    probability = vector_to_array(F.col("probability"))[1].alias("failure_probability")
    return scored.select("event_id", "failed", probability)


def _build_payment_features(orders: DataFrame, cutoff_micros: int) -> DataFrame:
    amount_known = is_finite("total_amount") & (F.col("total_amount") > 0)
    log_amount = _quantize(F.log1p("total_amount"), _LOG_AMOUNT_STEP)
    time_of_day = F.floor(utc_hour("event_time") / _HOURS_PER_TIME_BUCKET)
    return orders.select(
        "event_id",
        "customer_id",
        "payment_method",
        "event_type",
        time_of_day.cast("string").alias("time_of_day"),
        F.when(amount_known, log_amount).otherwise(0.0).alias("log_amount"),
        F.when(amount_known, 0.0).otherwise(1.0).alias("amount_unknown"),
        (F.col("payment_status") == FAILED).alias("failed"),
        (F.unix_micros("arrived_at") < cutoff_micros).alias("past"),
    )


def _with_customer_risk(payments: DataFrame, overall_rate: float) -> DataFrame:
    """Add `customer_risk`, the customer's smoothed historical failure rate minus the overall rate.

    Each training payment is excluded from its own customer's rate (leave-one-out). Otherwise the
    feature would leak the label and the model would overfit to it.
    """
    is_train = F.col("past")
    is_train_failure = F.col("past") & F.col("failed")
    with_history = with_group_aggregates(
        payments,
        ["customer_id"],
        [
            F.count_if(is_train).alias("payments"),
            F.count_if(is_train_failure).alias("failures"),
        ],
        spread_by="event_id",
    )
    other_payments = F.col("payments") - is_train.cast("int")
    other_failures = F.col("failures") - is_train_failure.cast("int")
    excess = (other_failures - overall_rate * other_payments) / (
        other_payments + _PRIOR_PAYMENTS
    )
    return with_history.withColumn("customer_risk", _quantize(excess, _RISK_STEP))


def _quantize(value: Column, step: float) -> Column:
    return F.rint(value / step) * step
