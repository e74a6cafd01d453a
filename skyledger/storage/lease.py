"""Leases that give one run exclusive access to a table. They expire, so a killed run leaves no permanent lock."""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from skyledger.storage.files import StoragePath

LEASE_SECONDS = 120.0

# The holder stops at this fraction of the lease, so an in-flight commit can finish before another run takes over.
_LEASE_SAFETY_FACTOR = 0.8
_RENEWALS_PER_LEASE = 8

_log = logging.getLogger(__name__)


class LeaseHeldError(RuntimeError):
    """Another run holds the lease."""


class LeaseExpiredError(RuntimeError):
    """This run failed to renew its lease in time, so another run may have acquired it."""


class LeaseClaim:
    """A run's claim file in the lease folder. An expired claim cannot be renewed."""

    def __init__(self, file: StoragePath, duration: float):
        self.file = file
        self._duration = duration
        self._write()

    def verify(self) -> None:
        """Raise ``LeaseExpiredError`` unless this run is guaranteed to be the only lease holder."""
        if time.time() > self._safe_until or not self.file.exists():
            raise LeaseExpiredError(f"The claim {self.file} has lapsed")

    def renew_until(self, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(self._duration / _RENEWALS_PER_LEASE)
            and time.time() < self._safe_until
        ):
            try:
                self._write()
            except (Py4JError, OSError):
                _log.warning(
                    "Could not renew the claim %s; trying again",
                    self.file,
                    exc_info=True,
                )

    def _write(self) -> None:
        started_at = time.time()
        self.file.write_text("")
        self._safe_until = started_at + self._duration * _LEASE_SAFETY_FACTOR


@contextmanager
def lease(
    folder: StoragePath, wait: float = 0.0, duration: float = LEASE_SECONDS
) -> Iterator[LeaseClaim]:
    """Hold the lease in ``folder`` for a ``with`` block, waiting up to ``wait`` seconds to acquire it.

    A run writes its own claim file and proceeds if it then finds no other active claim. It renews the
    claim in the background, so the claim of a killed run expires after ``duration`` seconds.
    """
    claim = _acquire(folder, time.monotonic() + wait, duration)
    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=claim.renew_until, args=[stop_event], name="lease-renewal", daemon=True
    )
    renewal_thread.start()
    try:
        yield claim
    finally:
        stop_event.set()
        renewal_thread.join()
        claim.file.remove()


def _acquire(folder: StoragePath, deadline: float, duration: float) -> LeaseClaim:
    claim_id = uuid.uuid4().hex
    while True:
        claim = LeaseClaim(folder / claim_id, duration)
        renewal_times = folder.modification_times()
        now = renewal_times.pop(claim_id)
        if all(now - renewed_at > duration for renewed_at in renewal_times.values()):
            return claim
        claim.file.remove()
        if time.monotonic() >= deadline:
            raise LeaseHeldError(f"Another run holds the lease in {folder}")
        time.sleep(random.uniform(0.2, 1.0))
