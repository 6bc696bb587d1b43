"""Validate models against held-out incidents and sketches against exact counts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_measurement
from tablewright.operators.joins import lookup
from tablewright.plans.incidents import models, reports
from tablewright.plans.incidents import queries as incident_queries
from tablewright.plans.incidents.schema import EXPORT_SCHEMA
from tablewright.plans.incidents.strikes import civil_incidents
from tablewright.plans.publications import facts
from tablewright.plans.publications import queries as publication_queries
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows, collect_row_counts
from tests.samples import strike

DATED_INCIDENT_SCHEMA = "origin string, incident_date date"


@pytest.fixture(scope="module")
def incidents(spark, medium_data):
    return materialize(incident_queries.get_civil_incidents(spark, medium_data))


def _override_recent_values(incidents, column: str, value: str):
    is_recent = F.year("incident_date") >= 2018
    return incidents.withColumn(
        column, F.when(is_recent, value).otherwise(F.col(column))
    )


def test_phase_model_beats_majority_baseline_without_label_leakage(incidents):
    predictions = models.predict_phase(incidents)
    scored = predictions.toPandas()
    train_df = incidents.where(
        "incident_date < '2018-01-01' AND flight_phase != 'unknown'"
    )
    assert len(scored) == incidents.count() - train_df.count()
    assert set(scored.predicted_phase) == set(models.PHASES)
    labelled = scored[scored.flight_phase != "unknown"]
    baseline_accuracy = labelled.flight_phase.value_counts(normalize=True).max()
    assert (
        labelled.flight_phase == labelled.predicted_phase
    ).mean() >= baseline_accuracy + 0.12
    masked_predictions = models.predict_phase(
        _override_recent_values(incidents, "flight_phase", "inflight")
    )
    assert collect_row_counts(
        masked_predictions.drop("flight_phase")
    ) == collect_row_counts(predictions.drop("flight_phase"))


def test_damage_model_meets_auc_and_calibration_targets_without_label_leakage(
    incidents,
):
    scored = models.predict_damage(incidents).toPandas().set_index("rid").sort_index()
    assert scored.damage_probability.between(0, 1).all()
    labelled = scored.dropna()
    damaged = labelled.damaged.astype(bool)
    ranks = labelled.damage_probability.rank()
    area_under_curve = (ranks[damaged].mean() - (damaged.sum() + 1) / 2) / (
        ~damaged
    ).sum()
    assert area_under_curve >= 0.74
    assert labelled.damage_probability.mean() == pytest.approx(damaged.mean(), abs=0.03)
    masked_predictions = (
        models.predict_damage(_override_recent_values(incidents, "damage", "Y"))
        .orderBy("rid")
        .toPandas()
    )
    assert list(masked_predictions.damage_probability) == pytest.approx(
        list(scored.damage_probability), abs=1e-4
    )


@pytest.mark.parametrize("training_rows", [0, 1, 2])
def test_models_score_malformed_inputs_with_minimal_training_data(table, training_rows):
    rows = [strike(1, damage="N"), strike(2, flight_phase="Descent", damage="Y")][
        :training_rows
    ]
    rows += [
        strike(3, flight_date="soon", altitude_ft="low", speed_kt="NA", aircraft=None),
        strike(
            4,
            flight_date="1/1/2020",
            altitude_ft="9" * 9,
            speed_kt="9" * 9,
            wildlife_size="?",
        ),
    ]
    incidents = civil_incidents(table(rows, EXPORT_SCHEMA))
    phases = models.predict_phase(incidents).where(
        F.col("predicted_phase").isin(*models.PHASES)
    )
    probabilities = models.predict_damage(incidents).where(
        "damage_probability BETWEEN 0 AND 1"
    )
    assert_rows(phases.join(probabilities, "rid").select("rid"), [(3,), (4,)])


def test_forecast_beats_seasonal_naive_baseline(incidents):
    last_year = incidents.where("year(incident_date) = 2021").groupBy(
        F.lower("origin").alias("state"), F.month("incident_date").alias("month")
    )
    joined = models.forecast_monthly_counts(incidents).join(
        last_year.count(), ["state", "month"], "left"
    )
    joined = joined.fillna(0, ["count"]).toPandas()
    assert len(joined) == 12 * joined.state.nunique()
    assert (joined.forecast >= 0).all()
    assert ((joined.forecast - joined.actual) ** 2).sum() < (
        (joined["count"] - joined.actual) ** 2
    ).sum()


def test_forecast_extrapolates_linear_trend_and_holds_out_forecast_year(table):
    rows = [
        ("Ohio", date(2018 + offset, 6, 1))
        for offset in range(1, 4)
        for _ in range(offset)
    ]
    rows += [
        ("OHIO", date(2022, 1, 1)),
        ("Newcomer", date(2022, 1, 1)),
        ("Undated", None),
    ]
    forecast = models.forecast_monthly_counts(table(rows, DATED_INCIDENT_SCHEMA))
    assert_rows(
        forecast,
        [
            ("ohio", month, 4.0 * (month == 6), int(month == 1))
            for month in range(1, 13)
        ],
    )
    assert_rows(
        models.forecast_monthly_counts(table(rows[-3:], DATED_INCIDENT_SCHEMA)), []
    )
    assert_rows(
        models.forecast_monthly_counts(table(rows[3:6], DATED_INCIDENT_SCHEMA)).agg(
            F.sum("forecast")
        ),
        [(3.0,)],
    )


def test_forecast_uses_full_history_and_is_robust_to_outlier_year(table):
    def compute_total_forecast(rows) -> float:
        return (
            models.forecast_monthly_counts(table(rows, DATED_INCIDENT_SCHEMA))
            .agg(F.sum("forecast"))
            .first()[0]
        )

    constant_rate_rows = [
        ("Ohio", date(year, 6, 1)) for year in range(1950, 2022)
    ] * 100
    assert compute_total_forecast(
        [*constant_rate_rows, ("Ohio", date(1021, 1, 1))]
    ) == pytest.approx(100, abs=0.5)
    assert (
        compute_total_forecast(constant_rate_rows + [("Ohio", date(1960, 6, 1))] * 1000)
        < 99
    )


def test_rare_predictive_category_keeps_weight_with_high_cardinality_feature(table):
    cases = [("Small", "NY"[i % 7 == 0]) for i in range(6000)]
    cases += [("Large", "Y"), ("Medium", "N")] * 25
    rows = [
        strike(i, aircraft=f"Kind {i % 100}", wildlife_size=size, damage=damage)
        for i, (size, damage) in enumerate([*cases, ("Large", ""), ("Medium", "")])
    ]
    scored = models.predict_damage(civil_incidents(table(rows, EXPORT_SCHEMA)))
    large_probability, medium_probability = (
        row.damage_probability for row in sorted(scored.collect())
    )
    assert large_probability > 0.8 and medium_probability < 0.1


def test_altitude_quantiles_are_within_their_rank_error(incidents):
    altitudes = incidents.select(
        "flight_phase", parse_measurement(F.col("altitude")).alias("feet")
    )
    altitudes_by_phase = dict(
        iter(altitudes.dropna().toPandas().groupby("flight_phase").feet)
    )
    estimates = reports.compute_altitude_quantiles(incidents).collect()
    assert len(estimates) == 3 * len(altitudes_by_phase)
    for phase, percentile, num_values, altitude in estimates:
        values = altitudes_by_phase[phase]
        assert num_values == len(values) and (values == altitude).any()
        assert (values < altitude).sum() <= (percentile + 0.5) / 100 * num_values + 1
        assert (values <= altitude).sum() >= (percentile - 0.5) / 100 * num_values - 1


def _assert_close(df, estimate_expr: str, exact_expr: str) -> None:
    assert df.count() > 0
    assert_rows(
        df.where(
            f"(abs({estimate_expr} - {exact_expr}) <= greatest(1, {exact_expr} / 20)) IS NOT TRUE"
        ),
        [],
    )


def test_coauthor_estimates_for_large_author_list_and_single_author(spark):
    bridge = spark.range(20_002).selectExpr("least(id, 1) AS pmid", "id AS author_id")
    _assert_close(
        facts.approximate_coauthors(bridge),
        "approx_coauthors",
        "20000 * sign(author_id)",
    )


def test_journal_author_estimates(spark, medium_data):
    grain = ["issn", "journal_title", "year"]
    articles = publication_queries.loaded_articles(spark, medium_data)
    article_authors = articles.select(
        "pmid", *grain, F.explode_outer("authors").alias("author")
    )
    journal_level = article_authors.withColumns(
        {"year": F.lit(None), "level": F.lit("journal")}
    )
    exact_counts = (
        article_authors.withColumn("level", F.lit("year"))
        .unionByName(journal_level)
        .groupBy("level", *grain)
        .agg(
            F.count_distinct("pmid").alias("num_articles"),
            F.count_distinct("author").alias("exact"),
        )
    )
    estimates = publication_queries.approx_journal_authors(spark, medium_data)
    joined = lookup(estimates, exact_counts, ["level", *grain, "num_articles"], "full")
    _assert_close(joined, "approx_authors", "exact")
