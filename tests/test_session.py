from unittest.mock import Mock

import pytest

from tabflow.errors import ConfigurationError
from tabflow.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    make_scratch_path,
    get_shared_dir,
)


def make_mock_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_use_configured_shared_dir(spark):
    assert make_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )
    assert (
        get_shared_dir(make_mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///work"}))
        == "hdfs:///work"
    )


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
