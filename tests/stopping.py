"""Fault injection helpers for testing that a job can be safely restarted."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from skyledger.storage.table import Table

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Allow ``number`` table commits to succeed, then fail the next one after its files have been written."""
    commit_counter = count()
    original_publish = Table._publish

    def publish_or_fail(table, version):
        if next(commit_counter) == number:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_publish(table, version)

    with mock.patch.object(Table, "_publish", publish_or_fail):
        yield


def stopped_at_every_commit(job: Callable[[], object]) -> None:
    """Retry ``job``, injecting a failure one commit later each time. Once it succeeds, rerun it to test idempotency."""
    for allowed_commits in count():
        try:
            with stop_before_commit(allowed_commits):
                job()
        except Exception as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
        else:
            assert allowed_commits > 0, "the job never committed anything"
            job()
            return
