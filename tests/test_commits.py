"""Tests that commits apply exactly once despite crashes and stay fast as the log grows."""

from unittest import mock

import pytest

from docketry.storage.commits import CommitLog
from docketry.storage.files import Folder
from tests.support import Stopped, inject_crash


def list_commit_names(log: CommitLog) -> list[str]:
    return [entry.name.rpartition(".")[0] for entry in log.newest_first()]


@pytest.mark.parametrize("call", [1, 2, 3])
def test_interrupted_commit_is_ignored_and_retry_is_idempotent(folder, call):
    log = CommitLog(folder)
    first = log.commit("first", Folder.make)
    with inject_crash(Folder, "create_file", call), pytest.raises(Stopped):
        log.commit("second", Folder.make)
    assert log.find("second") is None and log.newest().path == first.path

    second = log.commit("second", Folder.make)
    assert log.commit("second", pytest.fail).path == log.newest().path == second.path
    assert list_commit_names(log) == ["0000000001.second", "0000000000.first"]


def test_commit_avoids_listing_entire_log(folder):
    log = CommitLog(folder)
    assert log.newest() is None
    for i in range(40):
        assert log.commit(f"batch_{i}", Folder.make).path == log.newest().path

    with mock.patch.object(
        Folder, "_matches", autospec=True, side_effect=Folder._matches
    ) as spy:
        log.commit("batch_40", Folder.make)
    assert sum(Folder.count(*call.args) for call in spy.call_args_list) <= 12
    assert list_commit_names(log) == [f"{i:010d}.batch_{i}" for i in range(40, -1, -1)]
