"""Detect data quality anomalies by scoring batches against a per-monitor baseline."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.quality import FLAG_COUNTERS
from ordersieve.operators.skew import with_group_aggregates

PROBLEM_COUNTERS = ("duplicate_events_count", *FLAG_COUNTERS.values())

# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349

# Approximate quantiles have a relative rank error of at most 0.1%.
_QUANTILE_ACCURACY = 1000


def score_batches(parsed_snapshots: DataFrame) -> DataFrame:
    """Compute an anomaly score from the counters of each readable, non-empty snapshot.

    Each counter is converted to a rate. Its baseline level and variance are estimated per monitor
    from quartiles, which are robust to incidents. Scores account for sampling variance, so
    smaller batches get a wider tolerance.

    `anomaly_score` is the largest absolute z-score of any counter, and `leading_counter` names
    that counter. `is_anomaly` needs no manual threshold: it flags scores above the maximum
    expected from noise alone, given the monitor's number of observations.
    """
    has_counters = (F.col("raw_record_count") > 0) & F.coalesce(
        *PROBLEM_COUNTERS
    ).isNotNull()
    batches = parsed_snapshots.filter(has_counters).distinct()
    with_baselines = with_group_aggregates(
        batches,
        ["monitor"],
        [F.count("*").alias("batches"), *map(_norm, PROBLEM_COUNTERS)],
        spread_by="snapshot_id",
    )
    scores = {f"{counter}_score": _abs_z_score(counter) for counter in PROBLEM_COUNTERS}
    max_score = F.greatest(*scores)

    def get_leading_value(value_fn: Callable[[str], Column]) -> Column:
        cases = [
            F.when(F.col(f"{c}_score") == max_score, value_fn(c))
            for c in PROBLEM_COUNTERS
        ]
        return F.coalesce(*cases)

    baseline_level = get_leading_value(lambda counter: F.col(f"{counter}_norm.level"))
    threshold = F.sqrt(2 * F.log(F.col("batches") * len(PROBLEM_COUNTERS)))
    return with_baselines.withColumns(scores).select(
        "monitor",
        "snapshot_id",
        "batch_id",
        "written_at",
        "raw_record_count",
        max_score.alias("anomaly_score"),
        get_leading_value(F.lit).alias("leading_counter"),
        (100.0 * get_leading_value(F.col) / F.col("raw_record_count")).alias(
            "observed_pct"
        ),
        (100 * F.sin(baseline_level) ** 2).alias("usual_pct"),
        (max_score > threshold).alias("is_anomaly"),
    )


def _norm(counter: str) -> Column:
    """Aggregate a counter's baseline: median `level` and `variance` in excess of sampling noise."""
    quartiles = F.percentile_approx(
        _variance_stabilized_rate(counter), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
    )
    observed_variance = ((quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR) ** 2
    sampling_variance = F.percentile_approx(
        _sampling_variance(), 0.5, _QUANTILE_ACCURACY
    )
    excess_variance = F.greatest(observed_variance - sampling_variance, F.lit(0.0))
    baseline = F.struct(quartiles[1].alias("level"), excess_variance.alias("variance"))
    return baseline.alias(f"{counter}_norm")


def _abs_z_score(counter: str) -> Column:
    baseline = F.col(f"{counter}_norm")
    return F.abs(_variance_stabilized_rate(counter) - baseline.level) / F.sqrt(
        baseline.variance + _sampling_variance()
    )


def _sampling_variance() -> Column:
    return 1 / (4.0 * F.col("raw_record_count") + 2)


def _variance_stabilized_rate(counter: str) -> Column:
    """Apply Anscombe's arcsine transform, so sampling variance depends only on batch size.

    Returns null if the counter is missing. Out-of-range counts are clamped.
    """
    batch_size = F.col("raw_record_count")
    count = F.when(
        F.isnotnull(counter), F.least(F.greatest(counter, F.lit(0)), batch_size)
    )
    return F.asin(F.sqrt((count + 3 / 8) / (batch_size + 3 / 4)))
