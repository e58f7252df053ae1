import threading
from unittest.mock import Mock

import pytest

from cardwatch.session import run_concurrently, new_scratch_path


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    mock_attrs = {
        "conf.get.return_value": checkpoint_dir,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})


def test_scratch_path_is_under_checkpoint_dir():
    assert new_scratch_path(
        make_mock_session("yarn", "hdfs:///shared/"), "test"
    ).startswith("hdfs:///shared/cardwatch/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session(master, None), "test")


def test_run_concurrently_raises_only_after_all_steps_finish(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [fail, lambda: results.append(failure_event.wait(10))])
    assert results == [True]
