"""Tests comparing job output with the reference SQL."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from barotick.catalog import get_jobs, build_standalone_sql
from tests.compare import assert_same_rows, run_sql

# These jobs are approximate, randomized or iterative. Each has dedicated tests.
JOBS_WITHOUT_SQL = {
    "approx_active_markets",
    "approx_move_size_quantiles",
    "cumulative_drift_moves",
    "move_probability_model",
    "robust_price_pressure_fit",
    "scatter_pairs_sample",
    "weather_regime_clusters",
}


@pytest.mark.parametrize(
    "name", ["gold_incremental_refresh", "stream_move_distribution"]
)
def test_results_match_sql_after_shuffle_output_loss(spark, data_dirs, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: get_jobs()[name](spark, data_dirs["odd"]).toArrow()
        )
        # Inject one fewer failure than Spark's maximum number of stage attempts.
        for _ in range(3):
            wait([future], timeout=1.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(
            future.result(), run_sql(build_standalone_sql(name), data_dirs["odd"])
        )
