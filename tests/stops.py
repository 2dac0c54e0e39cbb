"""Fault injection that crashes a job after it writes data but before it commits."""

import itertools
from unittest import mock

from wardbook.filesystem import HadoopPath


class Stopped(Exception):
    """Raised to simulate termination of the job's process."""


def stop_before_commit(successful_commits):
    """Return a patch that allows ``successful_commits`` commits, then raises ``Stopped`` on the rest."""
    original_commit = HadoopPath.create_text
    attempts = itertools.count()

    def commit_or_raise(path, text):
        if next(attempts) >= successful_commits:
            raise Stopped
        original_commit(path, text)

    return mock.patch.object(HadoopPath, "create_text", commit_or_raise)
