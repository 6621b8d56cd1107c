"""The shared work folder: read from the session, never a driver-local folder on a cluster."""

from __future__ import annotations

import os

import pytest

from cropscope.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint_dir = None

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, conf=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master)


def test_configured_folder_is_used_as_is():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work/"})
    assert shared_dir(session) == "hdfs:///shared/work"
    assert session.sparkContext.checkpoint_dir is None


def test_unset_folder_on_a_cluster_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://head:7077"))


def test_unset_folder_in_local_mode_gets_a_fresh_one():
    session = _Session("local[2]")
    folder = shared_dir(session)
    assert os.path.isdir(folder) and session.sparkContext.checkpoint_dir == folder
