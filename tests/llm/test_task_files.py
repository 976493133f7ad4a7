"""Tests that task file writes are atomic on failure and idempotent on retry."""

import pytest

from moodwire.llm.task_files import created_whole


def test_failed_attempt_commits_no_file_and_retries_are_idempotent(tmp_path):
    def read_committed_files():
        return {path.name: path.read_bytes() for path in tmp_path.glob("[!_]*")}

    with pytest.raises(ConnectionError), created_whole(
        f"file:{tmp_path}", "part-0"
    ) as stream:
        stream.write(b"ha")
        raise ConnectionError
    assert read_committed_files() == {}
    for _ in range(2):
        with created_whole(f"file:{tmp_path}", "part-0") as stream:
            stream.write(b"whole")
    assert read_committed_files() == {"part-0": b"whole"}
