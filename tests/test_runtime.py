"""Test scratch storage and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from tests.support import to_multiset
from tieout.runtime.scratch import materialize, scratch_scope, get_shared_folder
from tieout.runtime.threads import map_concurrently


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file(_) -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file(None)
    with scratch_scope():
        scoped_files = map_concurrently(spark, write_scratch_file, range(2))
        assert all(
            file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and file.exists()
            for file in scoped_files
        )
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_local_session_gets_shared_folder_without_modifying_conf():
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert (
        Path(urlparse(get_shared_folder(local_session)).path).is_dir()
        and not local_session.conf
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: 6 // n, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 6 // n, [1, 0, 3])
