"""Validation and cleaning of raw logs.

Every transformation is row-wise, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Pricing, Settings
from pageworth.functions.times import add_seconds, epoch_seconds
from pageworth.functions.urls import extract_page_id, url_path
from pageworth.runtime import union_all
from pageworth.sources.logs import CLICK_LOGS, period_predicate, user_column

VIEW = "access"
CPC_CLICK = "cpc click"
CPA_CLICK = "cpa click"

PAGE_KEYS = ("page_type", "page_id")


def validation_rules(log_name: str, settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the ordered predicates that a log's rows must satisfy, keyed by failure reason.

    A null result counts as a failure. Predicates compare raw columns so that they can be pushed
    down to the Parquet reader.
    """
    rules = {
        "out_of_range": F.expr(period_predicate(log_name, settings.period)),
        "no_user": F.expr(f"{user_column(log_name)} != ''"),
        "no_time": F.expr(
            "utc_start_time IS NOT NULL AND duration IS NOT NULL"
            if log_name == "visits"
            else "try_cast(eventtime AS timestamp_ntz) IS NOT NULL"
        ),
    }
    if log_name == "page_views":
        rules["bad_status"] = F.col("status") == settings.ok_status
        if settings.hour is not None:
            rules["out_of_range"] &= F.col("hour") == settings.hour
    if log_name in CLICK_LOGS:
        rules["fraud"] = F.expr("filter IS NULL OR filter = 0")
        rules["staff"] = F.expr("state = 1")
    if log_name == "cpa_clicks":
        rules["not_cart"] = F.expr("type_id IS NULL OR type_id = 0")
    return rules


def filter_valid_rows(
    df: DataFrame, log_name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows that pass all of the log's `validation_rules`."""
    predicate, *remaining_rules = validation_rules(log_name, settings).values()
    for rule in remaining_rules:
        predicate &= rule
    return df.filter(predicate)


def first_failed_rule(log_name: str, settings: Settings = DEFAULTS) -> Column:
    """Return the name of the first validation rule a row fails, or null if it passes them all."""
    rules = validation_rules(log_name, settings)
    return F.coalesce(
        *(F.when(rule, None).otherwise(name) for name, rule in rules.items())
    )


def event_time(settings: Settings = DEFAULTS) -> Column:
    """Convert the raw event timestamp to epoch seconds."""
    return epoch_seconds(F.col("eventtime"), settings.source_tz).alias("event_time")


def with_page(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each request's `path`, plus `page_type` and `page_id` from the first matching page rule.

    `page_type` and `page_id` are null if no rule matches.
    """
    rules = {f"_id{index}": rule for index, rule in enumerate(settings.page_rules)}
    when_clauses = (
        f"WHEN {name} IS NOT NULL THEN {rule.page_type:d}"
        for name, rule in rules.items()
    )
    path = F.col("path")
    # The explode generator evaluates the rules once; a projection would be inlined into each filter.
    return (
        requests.withColumn("path", url_path("request"))
        .withColumns(
            {name: extract_page_id(rule, path) for name, rule in rules.items()}
        )
        .selectExpr(
            "*",
            f"explode(array(CASE {' '.join(when_clauses)} END)) AS page_type",
            f"coalesce({', '.join(rules)}) AS page_id",
        )
        .drop(*rules)
    )


def classify_views(page_views: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid requests matching a page rule, with `event_time` and the `with_page` columns."""
    valid_df = filter_valid_rows(page_views, "page_views", settings).select(
        "*", event_time(settings)
    )
    return with_page(valid_df, settings).filter("page_type IS NOT NULL")


def cpc_price(price: Column, pricing: Pricing = DEFAULTS.pricing) -> Column:
    """Compute the revenue of a pay-per-click event, in roubles."""
    return price.cast("double") * pricing.cpc_rate / pricing.cpc_scale


def cpa_price(
    offer_price: Column, fee: Column, pricing: Pricing = DEFAULTS.pricing
) -> Column:
    """Compute the expected revenue of an add-to-cart click, in roubles."""
    return offer_price.cast("double") * fee * pricing.cpa_rate


def price_click_log(
    clicks: DataFrame, log_name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the valid rows of one click log, with the `price_clicks` columns plus `day`."""
    if log_name == "cpc_clicks":
        event = CPC_CLICK
        price = cpc_price(F.col("price"), settings.pricing)
    else:
        event = CPA_CLICK
        price = cpa_price(F.col("offer_price"), F.col("fee"), settings.pricing)
    user_id = F.col("cookie").alias("user_id")
    click_time = event_time(settings)
    valid_df = filter_valid_rows(clicks, log_name, settings)
    return valid_df.select(
        F.lit(event).alias("event"), user_id, click_time, price.alias("price"), "day"
    )


def price_clicks(
    cpc_clicks: DataFrame, cpa_clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union valid CPC and CPA clicks as `event, user_id, event_time, price`. `price` is nullable."""
    return union_all(
        price_click_log(cpc_clicks, "cpc_clicks", settings),
        price_click_log(cpa_clicks, "cpa_clicks", settings),
    ).drop("day")


def clean_visits(visits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the visits in the configured period that have a known user.

    The columns are `visit_id, user_id, day, visit_start, visit_duration, visit_end`. Visits with
    no start time or duration are retained; their `visit_end` is null, so they match no events.
    """
    rules = validation_rules("visits", settings)
    start = F.col("utc_start_time")
    duration = F.col("duration")
    return visits.filter(rules["out_of_range"] & rules["no_user"]).select(
        "visit_id",
        "user_id",
        "day",
        start.alias("visit_start"),
        duration.alias("visit_duration"),
        add_seconds(start, duration).alias("visit_end"),
    )
