"""Tests for calibration trials against a reference simulation and closed-form results."""

import numpy as np
import pytest

from pageworth import Settings
from pageworth.plans import uncertainty
from tests.compare import collect_sorted_rows
from tests.made_up import cpc, view, visit, write_logs

# The 97.5th percentile of Student's t-distribution for each default sample size.
T_CRITICAL_VALUES = {
    10: 2.2622,
    30: 2.0452,
    100: 1.9842,
    300: 1.9679,
    1000: 1.9623,
    3000: 1.9608,
}


def approx_proportion(proportion: float):
    return pytest.approx(
        proportion, abs=0.005 + 5 * np.sqrt(proportion * (1 - proportion) / 1000)
    )


def test_constant_values_always_pass_and_results_are_partition_independent(
    spark, tmp_path, configure
):
    users = [f"user{i}" for i in range(40)]
    logs = {
        "visits": [visit(i, user, 0, 60) for i, user in enumerate(users)],
        "page_views": [
            view(user, 0, f"/offer/{i // 20}") for i, user in enumerate(users)
        ],
        "cpc_clicks": [cpc(user, 5, 1 / 3) for user in users[:21]],
    }
    site = write_logs(tmp_path, logs)
    rows = collect_sorted_rows(
        uncertainty.support_calibration(spark, site, [10], Settings(min_visits=1))
    )
    constant_rates, sparse_rates = (row[5:] for row in rows)
    assert constant_rates == (1, 1, 0)
    # One visit in 20 has revenue, so 0.95**10 of trials sample only zeros and falsely look precise.
    assert sparse_rates == (
        approx_proportion(1 - 0.95**10),
        approx_proportion(0.95**10),
        sparse_rates[1],
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_df = uncertainty.support_calibration(
        spark, site, [2, 10, 10], Settings(min_visits=1)
    )
    assert [
        row[5:] for row in collect_sorted_rows(rerun_df.filter("sample_size = 10"))
    ] == [constant_rates, sparse_rates]
