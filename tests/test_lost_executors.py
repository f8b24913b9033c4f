"""Tests that stages recomputed after executor loss produce the same results."""

import pytest

from pageworth import Settings
from pageworth.plans import uncertainty
from tests.compare import assert_same_rows

HOT_CRAWLER_SETTINGS = Settings(min_visits=3, max_user_rows=5000)


def drop_all_shuffle_output(spark) -> None:
    """Simulate the loss of a local session's only executor by unregistering its map outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def count_executed_stages(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return sum(stage.numCompletedTasks > 0 for stage in stages if stage)


@pytest.mark.parametrize(
    "job",
    [
        uncertainty.page_t_intervals,
        uncertainty.page_value_percentiles,
        uncertainty.replicate_means,
        uncertainty.resample_visit_values,
    ],
    ids=lambda job: job.__name__,
)
def test_recomputed_shuffles_produce_same_rows(spark, messy_site, large_tables, job):
    result_df = job(spark, messy_site, HOT_CRAWLER_SETTINGS)
    original_rows = result_df.collect()
    drop_all_shuffle_output(spark)

    spark.sparkContext.setJobGroup(job.__name__, "after the loss")
    recomputed_rows = result_df.collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_executed_stages(spark, job.__name__) > 1
    assert original_rows
    assert_same_rows(recomputed_rows, original_rows, tolerance=1e-12)
