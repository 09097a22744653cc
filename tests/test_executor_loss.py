"""Test that results are unchanged when an executor is lost mid-job."""

from contextlib import contextmanager

import pytest

from gridlark.operators import kmeans
from gridlark.operators.matrices import reduce_blocks
from gridlark.plans.traffic import queries as traffic
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


def simulate_executor_loss(spark):
    """Drop the only executor's shuffle outputs and cached partitions, as Spark does on executor failure."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def executor_loss_before_each_pass(spark, module):
    def reduce_after_loss(*args):
        simulate_executor_loss(spark)
        return reduce_blocks(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "reduce_blocks", reduce_after_loss)
        yield


def test_kmeans_recovers_from_executor_loss(spark, awkward_dir):
    expected = traffic.cluster_assignments(spark, awkward_dir).collect()
    with executor_loss_before_each_pass(spark, kmeans):
        assert_rows_equal(traffic.cluster_assignments(spark, awkward_dir), expected)
