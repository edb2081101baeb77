from types import SimpleNamespace

import pytest

from pacelake.workspace import scratch_folder, shared_folder


def session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    cluster_session = session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/scratch/"}
    )
    assert scratch_folder(cluster_session, "x").startswith(
        "hdfs://shared/scratch/pacelake/x-"
    )
    assert scratch_folder(cluster_session, "x") != scratch_folder(cluster_session, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master, {}))
