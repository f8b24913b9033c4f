"""Tests for the models using dense linear algebra, holdout metrics and synthetic effects."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pageworth import Clickstream, Period, Settings
from pageworth.config import DEFAULTS
from pageworth.operators import linear_system, prediction, uplift
from pageworth.operators.regression import Feature, Scorecard
from pageworth.operators.visits import summarize_visits
from pageworth.plans import models, uncertainty
from pageworth.sources.literals import literal_rows
from pageworth.sources.logs import read_log
from tests.compare import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.made_up import cpc, view, visit, write_logs
from tests.shuffles import count_shuffled_rows

PAGE_KEY = ["page_type", "page_id"]
FIRST_SCORED_DAY = date(2016, 11, 25)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels: pd.Series, scores) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def read_sorted_views(location) -> pd.DataFrame:
    views = run_reference_sql(location, "downstream_revenue").to_pandas()
    return views.sort_values(["visit_id", "event_time", *PAGE_KEY])


def test_solver_handles_chains_cycles_and_hubs(spark, large_tables):
    rng = np.random.default_rng(1)
    size = 700
    weights = np.zeros((size, size))
    constants = np.zeros(size)
    weights[range(500), range(1, 501)] = 1.0  # Long chain with revenue only at the end
    weights[500:600, 500:600] = rng.dirichlet(np.ones(100) / 20, 100).round(2) * 0.6
    weights[501:600, 500] += 0.2  # Hub node
    weights[600:620, 600:620] = (
        rng.dirichlet(np.ones(20), 20) * 0.9995
    )  # Low exit probability
    weights[[620, 621], [621, 620]] = 1.0, 0.9999  # Two-node cycle
    weights[[622, 623, 624], [623, 624, 622]] = 1.0, 1.0, 0.999  # Three-node cycle
    weights[[630, 630, 631], [631, 632, 630]] = (
        0.4  # Component with no reachable revenue
    )
    constants[510:625:3] = rng.uniform(-1, 9, 39)

    nodes_df = literal_rows(
        spark, list(enumerate(constants.tolist())), "node int, constant double"
    )
    edge_rows = [(int(i), int(j), weights[i, j]) for i, j in zip(*weights.nonzero())]
    edges_df = literal_rows(spark, edge_rows, "source int, target int, weight double")
    solution = dict(
        linear_system.solve(nodes_df, edges_df, max_edges_per_task=50).collect()
    )
    expected = np.linalg.solve(np.eye(size) - weights, constants)
    assert [solution[node] for node in range(size)] == pytest.approx(
        expected, rel=1e-4, abs=1e-12
    )
    assert all(solution[node] == 0 for node in range(630, size))


def test_markov_values_match_dense_solution(spark, data_dir):
    location = str(data_dir / "sf0.001")
    views = read_sorted_views(location)
    views["state"] = views.groupby(PAGE_KEY).ngroup()
    next_views = views.groupby("visit_id")[["state", "downstream_revenue"]].shift(-1)
    views["own"] = views.downstream_revenue - next_views.downstream_revenue.fillna(0)
    pages = views.groupby(PAGE_KEY).own.agg(["count", "mean"])
    transitions = np.zeros((len(pages), len(pages)))
    has_next = next_views.state.notna()
    np.add.at(
        transitions, (views.state[has_next], next_views.state[has_next].astype(int)), 1
    )
    system = np.eye(len(pages)) - transitions / pages[["count"]].to_numpy()
    pages["expected"] = np.linalg.solve(system, pages["mean"])

    expected = pages.reset_index().itertuples(index=False)
    assert_same_rows(
        models.markov_page_values(spark, location), expected, tolerance=1e-5
    )


@pytest.mark.parametrize("logs", ["site", "messy_site"])
def test_removal_effect_matches_iterative_probability_propagation(spark, request, logs):
    location = request.getfixturevalue(logs)
    views = read_sorted_views(location)
    transitions = Counter()
    for _, visit_views in views.groupby("visit_id"):
        path = [
            "start",
            *visit_views.page_type,
            "paid" if visit_views.downstream_revenue.iloc[0] > 0 else "unpaid",
        ]
        transitions.update(zip(path, path[1:]))
    outgoing_counts = Counter(state for state, _ in transitions.elements())

    def compute_conversion_prob(removed_state=None) -> float:
        mass, conversion_prob = {"start": 1.0}, 0.0
        for _ in range(3000):
            next_mass = Counter()
            for (state, target), count in transitions.items():
                if target != removed_state:
                    next_mass[target] += (
                        mass.get(state, 0.0) * count / outgoing_counts[state]
                    )
            mass = next_mass
            conversion_prob = conversion_prob + next_mass["paid"]
        return conversion_prob

    baseline = compute_conversion_prob()
    probs_after_removal = {
        page_type: compute_conversion_prob(page_type)
        for page_type in set(views.page_type)
    }
    assert_same_rows(
        models.page_type_removal_effect(spark, location),
        [
            (page_type, baseline, prob, 1 - prob / baseline)
            for page_type, prob in probs_after_removal.items()
        ],
    )


def test_ridge_regression_matches_augmented_least_squares(spark, messy_site):
    timeline = run_reference_sql(messy_site, "visit_timeline").to_pandas()
    views = pd.crosstab(timeline.visit_id, timeline.page_type)
    revenue = timeline.groupby("visit_id").price.sum()[views.index]
    design = np.vstack([np.column_stack([np.ones(len(views)), views]), np.eye(8)[1:]])
    coefficients = np.linalg.lstsq(design, np.r_[revenue, np.zeros(7)], rcond=None)[
        0
    ].tolist()
    terms = ["intercept", *(f"type_{page_type}" for page_type in range(1, 8))]
    assert_same_rows(
        models.page_type_revenue_regression(spark, messy_site),
        [(term, value, len(views)) for term, value in zip(terms, coefficients)],
    )


def test_backtest_scores_holdout_visits_against_training_estimates(spark, messy_site):
    last_training_day = date(2016, 11, 15)
    training_settings = Settings(period=Period(last_visit_day=last_training_day))
    estimates = uncertainty.shrunk_page_values(
        spark, messy_site, training_settings
    ).toPandas()
    values = run_reference_sql(messy_site, "visit_page_values").to_pandas()
    holdout = values[values.day > last_training_day].merge(estimates, on=PAGE_KEY)
    holdout["support"] = 10 ** (holdout.n.astype(str).str.len() - 1)

    expected = []
    for (page_type, support), visits in holdout.groupby(["page_type", "support"]):
        errors = visits[["mean_value", "shrunk_value", "prior_value"]].sub(
            visits.visit_value, 0
        )
        counts = int(page_type), int(support), visits.page_id.nunique(), len(visits)
        expected.append((*counts, *np.sqrt((errors**2).mean())))
    assert len(expected) > 5
    assert_same_rows(uncertainty.page_value_backtest(spark, messy_site), expected)


def test_scorecard_recovers_positive_rate_per_level(spark):
    rates = {0: 0.1, 1: 0.5, None: 0.8}
    rows = [
        (level, i < rate * 3000) for level, rate in rates.items() for i in range(3000)
    ]
    training_df = literal_rows(spark, rows, "level int, hit boolean")
    model = Scorecard.fit(training_df, [Feature(F.col("level"), 3)], "hit")
    scores = dict(training_df.select("level", model.probability()).distinct().collect())
    assert scores == pytest.approx(rates, abs=0.005)


def test_propensity_model_beats_base_rate_without_label_leakage(spark, site):
    scored = models.visit_propensity_model(spark, site).toPandas()
    visits = run_reference_sql(site, "visit_summary").to_pandas().query("views > 0")
    training, holdout = (
        visits[(visits.day < FIRST_SCORED_DAY) == is_training]
        for is_training in (True, False)
    )
    outcomes = zip(holdout.visit_id, holdout.revenue > 0)
    assert sorted(zip(scored.visit_id, scored.earned)) == sorted(outcomes)
    assert scored.score.between(0, 1, inclusive="neither").all()
    assert roc_auc(scored.earned, scored.score) >= 0.65
    base_rate = (training.revenue > 0).mean()
    assert log_loss(scored.earned, scored.score) < log_loss(scored.earned, base_rate)

    summaries_df = (
        Clickstream.read(spark, site).per_user(summarize_visits).where("views > 0")
    )
    masked_revenue = F.when(
        F.col("day") < F.lit(FIRST_SCORED_DAY), F.col("revenue")
    ).otherwise(0.0)
    masked_df = summaries_df.withColumn("revenue", masked_revenue).repartition(3)
    rescored_df = prediction.score_visits(masked_df, FIRST_SCORED_DAY, DEFAULTS)
    assert collect_sorted_rows(rescored_df.drop("earned")) == collect_sorted_rows(
        zip(scored.visit_id, scored.score)
    )


def test_fraud_model_meets_auc_threshold_without_label_leakage(spark, site):
    scored = models.click_fraud_model(spark, site).toPandas()
    raw = pd.read_parquet(f"{site}/cpc_clicks.parquet")
    raw = raw.dropna(subset=["day", "eventtime", "cookie"])
    raw = raw[
        raw.day.between(date(2016, 10, 31), date(2016, 12, 2)) & (raw.cookie != "")
    ]
    raw = raw[raw.eventtime >= datetime(2016, 11, 25)]
    epoch_seconds = (raw.eventtime - datetime(1970, 1, 1, 3)) // pd.Timedelta(seconds=1)
    labels = raw["filter"].fillna(0).ne(0).groupby([raw.cookie, epoch_seconds]).any()
    assert (
        scored.set_index(["user_id", "event_time"]).flagged.to_dict()
        == labels.to_dict()
    )
    assert len(scored) == len(labels) and scored.score.between(0, 1).all()
    assert roc_auc(scored.flagged, scored.score) >= 0.85

    masked_flag = F.expr(
        "if(eventtime < TIMESTAMP_NTZ '2016-11-25 00:00:00', filter, NULL)"
    )
    masked_df = (
        read_log(spark, site, "cpc_clicks")
        .withColumn("filter", masked_flag)
        .repartition(3)
    )
    rescored_df = prediction.score_clicks(masked_df, FIRST_SCORED_DAY, DEFAULTS).drop(
        "flagged"
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        zip(scored.user_id, scored.event_time, scored.score)
    )


def test_uplift_recovers_synthetic_effect_despite_confounding(spark, tmp_path):
    # Buyers land on an offer, generate 30 in baseline revenue and usually read the review.
    # The true effect of reading it is 3.
    rng = random.Random(6)
    logs = {"visits": [], "page_views": [], "cpc_clicks": []}
    for visit_id in range(600):
        user = f"user{visit_id}"
        is_buyer = visit_id % 2 == 0
        reads_review = rng.random() < (0.9 if is_buyer else 0.1)
        logs["visits"].append(visit(visit_id, user, 0, 100))
        logs["page_views"] += [
            view(user, 0, "/offer/deal" if is_buyer else "/catalog/1"),
            view(user, 10, "/articles/review" if reads_review else "/articles/news"),
        ]
        logs["cpc_clicks"].append(
            cpc(user, 20, 100 * is_buyer + 10 * reads_review + rng.uniform(0, 4))
        )
    logs["page_views"].append(view("user0", 30, "/brands/unmatched"))

    estimates = models.situational_page_uplift(
        spark, write_logs(tmp_path, logs)
    ).collect()
    pages = {row.page_id: row for row in estimates}
    assert pages["review"].observed_value - pages["news"].observed_value > 20
    assert pages["review"].uplift == pytest.approx(3, abs=0.2)
    assert pages["news"].uplift == pytest.approx(-3, abs=0.2)
    assert 0 < pages["review"].standard_error < 0.5
    assert (pages["unmatched"].matched_visits, pages["unmatched"].uplift) == (0, None)


def test_controls_exclude_visits_exposed_to_the_page(spark, tmp_path):
    # P adds 3 to end-of-visit revenue whether viewed second or third. Every visit includes X.
    logs = {"visits": [], "page_views": [], "cpc_clicks": []}
    for visit_id, path in enumerate(["CPX", "CXP", "CXY"] * 20):
        user = f"user{visit_id}"
        logs["visits"].append(visit(visit_id, user, 0, 100))
        logs["page_views"] += [
            view(user, time, f"/offer/{page}") for time, page in enumerate(path)
        ]
        logs["cpc_clicks"].append(cpc(user, 20, 10 * ("P" in path)))
    estimates_df = models.situational_page_uplift(spark, write_logs(tmp_path, logs))
    assert collect_sorted_rows(
        estimates_df.select("page_id", "visits", "matched_visits", "uplift")
    ) == [
        ("C", 60, 0, None),
        ("P", 40, 40, 3.0),
        ("X", 60, 0, None),
        ("Y", 20, 20, -3.0),
    ]


def test_views_are_matched_only_at_similar_depth(spark, tmp_path):
    lengths = {"shopper": 8, "crawler": 500}
    logs = {
        "visits": [visit(length, user, 0, 999) for user, length in lengths.items()],
        "page_views": [
            view(user, time, f"/offer/{user}{time}")
            for user, length in lengths.items()
            for time in range(length)
        ],
    }
    estimates_df = models.situational_page_uplift(spark, write_logs(tmp_path, logs))
    matched = estimates_df.where(
        "matched_visits > 0 AND page_id LIKE 'crawler%'"
    ).collect()
    assert {row.page_id for row in matched} == {f"crawler{time}" for time in range(14)}


def test_uplift_avoids_shuffle_fan_out_across_visit_strata(spark):
    exposures_df = spark.range(2000).selectExpr(
        "id DIV 20 AS visit_id",
        "4 AS page_type",
        "string(id) AS page_id",
        "struct(id % 20 AS depth) AS situation",
        "double(id % 7) AS outcome",
    )
    assert count_shuffled_rows(uplift.matched_uplift(exposures_df)) <= 3 * 2000


def test_controls_are_exact_for_long_visits_and_popular_pages(spark, large_tables):
    rng = random.Random(3)
    views = [
        (visit_id, 4, str(page), rng.choice([None, 1, 2, 3, 4, 5]), rng.random())
        for visit_id, length in enumerate([70, 50, *[3] * 60])
        for page in {visit_id % 2, *rng.sample(range(2, 90), length)}
    ]
    schema = (
        "visit_id bigint, page_type int, page_id string, came_from int, outcome double"
    )
    exposures_df = literal_rows(spark, views, schema).withColumn(
        "situation", F.struct("came_from")
    )

    expected = []
    views_pdf = pd.DataFrame(views, columns=exposures_df.columns[:-1]).fillna(
        {"came_from": 0}
    )
    for page, treated in views_pdf.groupby("page_id"):
        controls = (
            views_pdf[~views_pdf.visit_id.isin(treated.visit_id)]
            .groupby("came_from")
            .outcome.mean()
        )
        effects = (treated.outcome - treated.came_from.map(controls)).dropna()
        expected.append((page, len(treated), len(effects), float(effects.mean())))
    estimates_df = uplift.matched_uplift(exposures_df)
    assert_same_rows(
        estimates_df.select("page_id", "visits", "matched_visits", "uplift"), expected
    )


def test_visits_are_matched_on_views_of_other_pages(spark, tmp_path):
    price_by_path = {"ap": 50, "pap": 70, "a": 10, "b": 30, "p": 900}
    logs = {"visits": [], "page_views": [], "cpc_clicks": []}
    for visit_id, (pages, price) in enumerate(price_by_path.items()):
        logs["visits"].append(visit(visit_id, pages, 0, 60))
        logs["page_views"] += [
            view(pages, time, f"/offer/{page}") for time, page in enumerate(pages)
        ]
        logs["cpc_clicks"].append(cpc(pages, 0, price))
    estimates_df = models.causal_page_uplift(
        spark, write_logs(tmp_path, logs), ["main"]
    )
    pages = {row.page_id: row for row in estimates_df.collect()}
    assert pages["p"][:8] == pytest.approx(("main", 4, "p", 3, 2, 18.0, 6.0, 12.0))
    assert pages["b"][3:] == (1, 0, None, None, None, None)


def test_both_uplift_designs_distinguish_outlet_banner_articles(spark, data_dir):
    def get_banner_articles(estimates_df):
        most_read = (
            estimates_df.where("page_type = 7").orderBy(F.desc("visits")).take(2)
        )
        return sorted(most_read, key=lambda row: row.uplift)

    location = str(data_dir / "sf0.1")
    by_visit = get_banner_articles(
        models.causal_page_uplift(spark, location, ["outlet"])
    )
    by_situation = get_banner_articles(models.outlet_page_uplift(spark, location))
    assert [row.page_id for row in by_visit] == [row.page_id for row in by_situation]
    for ineffective, effective in (by_visit, by_situation):
        assert effective.uplift > max(
            0.4 * effective.baseline_value, 3 * effective.standard_error
        )
        assert abs(ineffective.uplift) < min(
            0.2 * ineffective.baseline_value, 3 * ineffective.standard_error
        )
