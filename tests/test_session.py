from __future__ import annotations

from types import SimpleNamespace

import pytest

from pagetide.session import (
    apply_defaults,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from tests.builders import settings


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes needed to resolve the checkpoint directory."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path = new_scratch_path(cluster_session, "step")
    second_path = new_scratch_path(cluster_session, "step")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/pagetide/step-"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert "pagetide-" in new_scratch_path(make_stub_session("local[2]", {}), "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", {}), "step")


def test_defaults_do_not_override_user_config(spark):
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        apply_defaults(spark)
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_materialized_dataframe_is_read_from_files(spark):
    df = materialize(spark.range(10), "numbers")
    assert df.count() == 10 and all("/numbers-" in path for path in df.inputFiles())


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_partition_discovery_parallelism_is_not_overridden(spark):
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )
