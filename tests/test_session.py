"""Where jobs store their tables when the session does or does not name a folder."""

from __future__ import annotations

import os

import pytest

from toxlens.session import checkpoint_root, job_dir


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, conf_value=None):
        self.conf, self.sparkContext = _Conf(conf_value), _Context(master)


def test_named_folder_is_used():
    s = _Session("spark://cluster:7077", "hdfs://shared/ckpt/")
    assert checkpoint_root(s) == "hdfs://shared/ckpt"
    assert job_dir(s, "job", "run1") == "hdfs://shared/ckpt/toxlens/job/run1"


def test_cluster_session_without_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_session_without_folder_gets_one_and_keeps_it():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert os.path.isdir(root) and s.sparkContext.getCheckpointDir() == root
    assert checkpoint_root(s) == root
