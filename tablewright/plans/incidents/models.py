"""Models that predict flight phase, damage and monthly counts from historical incidents.

Incidents with identical features and label are aggregated into one weighted row before training,
so each training iteration scans only the distinct examples rather than all incidents.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import number_array, parse_measurement
from tablewright.functions.text import blank_if_null, recode, parse_yes_no
from tablewright.sources.scratch import materialize, materialize_with_metrics

# Class labels of the phase model, with the usual majority class first.
PHASES = ("landing", "takeoff", "inflight")

# Sentinel for unparseable measurements. It is below all valid values, so a tree can split it off.
UNPARSEABLE_VALUE = -1

# Number of hash buckets for the damage model's features.
NUM_HASH_FEATURES = 2**16
# Midpoint of the bounded scale that speeds are mapped to, which limits the influence of typos.
MID_SPEED_KNOTS = 200

# Weight of each year relative to the following year when fitting the trend.
YEARLY_DECAY = 0.97

# Incident count at which a state's own trend and the pooled trend are weighted equally.
TREND_CREDIBILITY = 5000


def _is_dated_before(year: int) -> Column:
    return F.coalesce(F.col("incident_date") < date(year, 1, 1), F.lit(False))


def _build_weighted_examples(
    df: DataFrame, feature_cols: list[str]
) -> tuple[DataFrame, dict]:
    """Return distinct training rows with a ``weight``, plus the total weight and label range."""
    examples = (
        df.filter("trained")
        .groupBy("label", *feature_cols)
        .agg(F.count("*").alias("weight"))
    )
    return materialize_with_metrics(
        examples, total=F.sum("weight"), lowest=F.min("label"), highest=F.max("label")
    )


def predict_phase(incidents: DataFrame, train_before: int = 2018) -> DataFrame:
    """Return a ``predicted_phase`` from altitude and speed for incidents outside the training set.

    Trains a decision tree on the incidents with a known phase dated before ``train_before``.
    """
    feature_sources = {"feet": "altitude", "knots": "speed_kt"}
    label = recode(
        F.col("flight_phase"), {phase: index for index, phase in enumerate(PHASES)}
    )
    features = materialize(
        incidents.select(
            "rid",
            "flight_phase",
            label.alias("label"),
            (_is_dated_before(train_before) & label.isNotNull()).alias("trained"),
            *(
                F.coalesce(
                    parse_measurement(F.col(source)), F.lit(UNPARSEABLE_VALUE)
                ).alias(name)
                for name, source in feature_sources.items()
            ),
        )
    )
    examples, metrics = _build_weighted_examples(features, list(feature_sources))
    scored = features.filter("NOT trained")
    if metrics["lowest"] == metrics["highest"]:
        scored = scored.withColumn("prediction", F.lit(metrics["lowest"] or 0))
    else:
        assembler = VectorAssembler(
            inputCols=list(feature_sources), outputCol="features"
        )
        tree = DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=7,
            maxBins=128,
            minWeightFractionPerNode=0.002,
            seed=1,
        )
        scored = tree.fit(assembler.transform(examples)).transform(
            assembler.transform(scored)
        )
    phase = F.get(F.lit(list(PHASES)), F.col("prediction").cast("int"))
    return scored.select("rid", "flight_phase", phase.alias("predicted_phase"))


def _with_probability(
    df: DataFrame, examples: DataFrame, feature_cols: list[str], total_weight: int
) -> DataFrame:
    """Score ``df`` using a logistic regression with a standard normal prior on each coefficient."""
    # Fit in a new session: a model references the session that fitted it, and a session that has
    # observed metrics cannot be serialized to the executors.
    examples = examples.sparkSession.newSession().read.parquet(*examples.inputFiles())
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, standardization=False, tol=1e-5
    )
    scored = regression.fit(hasher.transform(examples)).transform(hasher.transform(df))
    return scored.withColumn("damage_probability", vector_to_array("probability")[1])


def predict_damage(incidents: DataFrame, train_before: int = 2018) -> DataFrame:
    """Return a ``damage_probability`` for incidents outside the training set.

    Trains a logistic regression on the incidents with a damage label dated before ``train_before``.
    """
    knots = parse_measurement(F.col("speed_kt"))
    feet = parse_measurement(F.col("altitude"))
    speed = F.round(10 * knots / (knots + MID_SPEED_KNOTS), 1)
    height = F.rint(F.log1p(feet))
    numeric_cols = {
        "speed": F.coalesce(speed - 5, F.lit(0.0)),
        "height": F.coalesce(height, F.lit(0.0)),
        "no_speed": knots.isNull().cast("double"),
        "no_height": feet.isNull().cast("double"),
    }
    categorical_cols = ["wildlife_size", "aircraft", "flight_phase", "sky_conditions"]
    damaged = parse_yes_no(F.col("damage"))
    features = materialize(
        incidents.select(
            "rid",
            damaged.cast("int").alias("label"),
            (_is_dated_before(train_before) & damaged.isNotNull()).alias("trained"),
            *(expr.alias(name) for name, expr in numeric_cols.items()),
            *(
                F.lower(F.trim(blank_if_null(name))).alias(name)
                for name in categorical_cols
            ),
        )
    )
    examples, metrics = _build_weighted_examples(
        features, [*numeric_cols, *categorical_cols]
    )
    scored = features.filter("NOT trained")
    if metrics["lowest"] == metrics["highest"]:
        probability = 0.5 if metrics["lowest"] is None else float(metrics["lowest"])
        scored = scored.withColumn("damage_probability", F.lit(probability))
    else:
        scored = _with_probability(
            scored, examples, [*numeric_cols, *categorical_cols], metrics["total"]
        )
    label = F.col("label").cast("boolean").alias("damaged")
    return scored.select("rid", label, "damage_probability")


def _compute_trend_coefficients(
    yearly_totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients that map yearly counts to a linear trend's level and projected growth.

    ``yearly_totals`` holds the incident counts of last year, the year before and so on. The trend
    is fitted by weighted least squares. A year's weight decays with age and is proportional to the
    cumulative incident count up to that year, so that a date with a mistyped century does not skew
    the fit with a hundred years of zero counts.
    """
    ages = np.arange(1, len(yearly_totals) + 1)
    weights = np.cumsum(yearly_totals[::-1])[::-1] * YEARLY_DECAY**ages
    weights /= weights.sum()
    mean_age = weights @ ages
    variance = weights @ (ages - mean_age) ** 2
    return weights, weights * (mean_age - ages) * mean_age / (variance or 1)


def forecast_monthly_counts(incidents: DataFrame, year: int = 2022) -> DataFrame:
    """Return the ``forecast`` and ``actual`` incident counts per state and month of ``year``.

    Each state's yearly total is extrapolated from a linear trend over all earlier years. The slope
    is noisy for states with few incidents, so growth is shrunk toward the pooled growth rate of all
    states. The total is then allocated to months using the pooled seasonal shares.
    """
    counts = materialize(
        incidents.filter(F.col("incident_date") <= date(year, 12, 31))
        .groupBy(
            F.lower("origin").alias("state"),
            (year - F.year("incident_date")).alias("age"),
            F.month("incident_date").cast("long").alias("month"),
        )
        .agg(F.count("*").alias("actual"))
    )
    history = counts.filter("age > 0")
    # Safe to collect: at most one row per year and month. With no history there are no states to
    # forecast, so the fallback row is arbitrary.
    monthly_totals = history.groupBy("age", "month").sum("actual").collect() or [
        (1, 1, 1)
    ]
    ages, month_numbers, totals = np.array(monthly_totals).T
    by_age = np.bincount(ages - 1, totals)
    seasonal_shares = np.bincount(month_numbers - 1, totals, 12) / totals.sum()
    level_coef, growth_coef = _compute_trend_coefficients(by_age)

    def dot_counts(coefs: np.ndarray) -> Column:
        coef = F.element_at(number_array(coefs.tolist(), "double"), F.col("age"))
        return F.sum(F.col("actual") * coef)

    credibility = F.sum("actual") / (F.sum("actual") + TREND_CREDIBILITY)
    pooled_growth = dot_counts(level_coef) * float(
        growth_coef @ by_age / (level_coef @ by_age)
    )
    expected = (
        dot_counts(level_coef)
        + credibility * dot_counts(growth_coef)
        + (1 - credibility) * pooled_growth
    )
    forecasts = (
        history.groupBy("state")
        .agg(F.greatest(expected, F.lit(0.0)).alias("expected"))
        .select("*", F.posexplode(F.lit(seasonal_shares.tolist())).alias("at", "share"))
        .select(
            "state",
            (F.col("at") + 1).cast("long").alias("month"),
            (F.col("expected") * F.col("share")).alias("forecast"),
        )
    )
    actuals = counts.filter("age = 0").drop("age")
    return forecasts.join(actuals, ["state", "month"], "left").fillna(0, ["actual"])
