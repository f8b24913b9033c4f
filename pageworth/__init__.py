"""Estimate the value of each page of a site from its clickstream using PySpark."""

from pageworth.config import PageRule, Period, Precision, Pricing, Resampling, Settings
from pageworth.operators.clickstream import Clickstream

__all__ = [
    "Clickstream",
    "PageRule",
    "Period",
    "Precision",
    "Pricing",
    "Resampling",
    "Settings",
]
