"""Models that explain and predict visit revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.incremental.chain import StageChain
from pageworth.operators import paths, prediction, uplift
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.load_profile import LoadProfile
from pageworth.operators.regression import fit_ridge
from pageworth.operators.timeline import visit_events
from pageworth.runtime import run_concurrently, materialize_result, union_all
from pageworth.sources.literals import literal_rows
from pageworth.sources.logs import read_log

# By default, models score the last week of visits and train on the rest.
HELD_OUT_DAYS = 7
# Identifies the site whose log names have no prefix.
MAIN_SITE = "main"


def markov_page_values(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each page's expected revenue from a Markov chain of all users' page transitions.

    `direct_value` is the mean revenue between a view of the page and the next view.
    `expected_value` adds the expected revenue of all subsequent transitions.

    A low-traffic page therefore derives its value from the pages it leads to.
    """
    clickstream = Clickstream.read(spark, location, settings)
    return materialize_result(spark, lambda: paths.markov_values(clickstream))


def page_type_removal_effect(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of converting visits that would be lost by removing each page type.

    `paid_chance` is the probability that a visit generates revenue. `chance_without` is the same
    probability if reaching the page type ended the visit without a conversion.

    Paths are aggregated into a few dozen transition counts between page types, from which the
    Markov chain is solved.
    """
    transitions_df = Clickstream.read(spark, location, settings).per_user(
        paths.type_steps
    )
    counts = {
        row[:-1]: row[-1]
        for row in transitions_df.groupBy(*transitions_df.columns).count().collect()
    }
    baseline_prob, removal_probs = (
        paths.conversion_probabilities(counts) if counts else (0.0, {})
    )
    probs_df = literal_rows(
        spark,
        [(page_type, baseline_prob, prob) for page_type, prob in removal_probs.items()],
        "page_type int, paid_chance double, chance_without double",
    )
    return probs_df.selectExpr(
        "*", "1 - try_divide(chance_without, paid_chance) AS removal_effect"
    )


def page_type_revenue_regression(
    spark: SparkSession,
    location: str,
    penalty: float = 1.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the marginal revenue per view of each page type, holding other views constant.

    Fits a ridge regression of visit revenue on view counts per type. The coefficients measure
    association, not causation. `penalty` shrinks the coefficients of rare types toward 0.
    """
    features = {
        f"type_{rule.page_type}": rule.page_type for rule in settings.page_rules
    }

    def build_observations(cohort: Cohort) -> DataFrame:
        events_by_visit = visit_events(cohort).groupBy("visit_id", "user_id")
        return events_by_visit.agg(
            F.expr("count(page_type) AS views"),
            F.expr("coalesce(sum(amount), 0D) AS revenue"),
            *(
                F.expr(f"count_if(page_type = {code})").alias(name)
                for name, code in features.items()
            ),
        ).filter("views > 0")

    visits_df = Clickstream.read(spark, location, settings).per_user(build_observations)
    visit_count, coefficients = fit_ridge(visits_df, list(features), "revenue", penalty)
    return literal_rows(
        spark,
        [
            (term, coef, visit_count)
            for term, coef in zip(["intercept", *features], coefficients)
        ],
        "term string, coefficient double, visits bigint",
    )


def visit_propensity_model(
    spark: SparkSession,
    location: str,
    first_scored_day: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict at a visit's first view whether it will generate revenue.

    The model trains on the days before `first_scored_day`, which defaults to the start of the last
    week. Each later visit gets a predicted probability, `score`, alongside its label, `earned`.
    """
    visits_df = StageChain(spark, location, settings).visit_summaries()
    holdout_start = first_scored_day or _holdout_start_date(settings)
    return prediction.score_visits(
        visits_df.filter("views > 0"), holdout_start, settings
    )


def click_fraud_model(
    spark: SparkSession,
    location: str,
    first_scored_day: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the fraud flag from click timing, for clicks not yet labeled by a fraud filter.

    The model trains on the days before `first_scored_day`. Each later second in which a user
    clicked gets a predicted probability, `score`, alongside the label from the log, `flagged`.
    """
    holdout_start = first_scored_day or _holdout_start_date(settings)
    clicks_df = read_log(spark, location, "cpc_clicks")
    loads = LoadProfile(spark, location, settings).loads({"cpc_clicks": clicks_df})
    return prediction.score_clicks(clicks_df, holdout_start, settings, loads)


def causal_page_uplift(
    spark: SparkSession,
    location: str,
    sites: Sequence[str] = (MAIN_SITE, "outlet"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the incremental visit revenue from viewing each page of the given `sites`.

    An exposed visit is matched to control visits that never viewed the page, have the same landing
    page type, and have as many views as it has of other pages. `matched_visits` counts the exposed
    visits with at least one control. `uplift` is their mean revenue, `observed_value`, minus that
    of their controls, `baseline_value`. All three are null without a matched visit, and
    `standard_error` requires at least two.
    """

    def estimate_uplift(site: str) -> DataFrame:
        prefix = None if site == MAIN_SITE else site
        clickstream = Clickstream.read(spark, location, settings, site=prefix)
        uplift_df = uplift.visit_matched_uplift(
            clickstream.per_user(uplift.visit_pages)
        )
        return uplift_df.select(F.lit(site).alias("site"), "*")

    tasks = [partial(estimate_uplift, site) for site in dict.fromkeys(sites)]
    return materialize_result(
        spark, lambda: union_all(*run_concurrently(spark, *tasks))
    )


def situational_page_uplift(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULTS,
    site: str | None = None,
) -> DataFrame:
    """Estimate each page's revenue uplift against covariate-matched visits that never viewed it.

    The covariates are visit depth, landing page type, previous page type, any prior click and time
    of day. `uplift` is `observed_value` minus `baseline_value`, and is causal only to the extent
    that these covariates explain who reaches the page.
    """
    exposures_df = Clickstream.read(spark, location, settings, site=site).per_user(
        uplift.exposures
    )
    return materialize_result(spark, lambda: uplift.matched_uplift(exposures_df))


def outlet_page_uplift(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `situational_page_uplift` for the outlet, which shares the main site's log location."""
    return situational_page_uplift(spark, location, settings, site="outlet")


def _holdout_start_date(settings: Settings) -> date:
    return settings.period.last_visit_day - timedelta(days=HELD_OUT_DAYS - 1)
