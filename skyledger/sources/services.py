"""HTTP client for the two weather services. This is the only module that makes network requests."""

import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import UTC, datetime

from skyledger.sources.responses import MASK

ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
CURRENT_URL = "https://api.openweathermap.org/data/2.5/weather"
TIMEOUT_SECONDS = 10.0

# (url, parameters, timeout in seconds) -> (HTTP status, body); raises if no response is received.
Transport = Callable[[str, Mapping[str, object], float], tuple[int, str]]


def http_get(
    url: str, parameters: Mapping[str, object], timeout: float
) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP errors such as 429 are returned, not raised."""
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(
            f"{url}?{urllib.parse.urlencode(parameters)}", timeout=timeout
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        while chunk := response.read1(1 << 16):
            if time.monotonic() > deadline:
                raise TimeoutError(f"the answer of {url} took more than {timeout:g} s")
            body += chunk
        return response.status, body.decode(errors="replace")


@dataclass(frozen=True)
class ServiceClient:
    """Weather service client. The API key is added here, so it never appears in a table or a plan.

    Only the current-conditions service needs a key. At most ``tasks * threads`` requests run concurrently;
    the default is one task per cluster core. Responses are landed in batches sized by ``visits_per_task``,
    which limits the requests that must be repeated after a lost task or an interrupted run.
    """

    api_key: str = field(default="", repr=False)
    transport: Transport = http_get
    archive_url: str = ARCHIVE_URL
    current_url: str = CURRENT_URL
    timeout: float = TIMEOUT_SECONDS
    tasks: int | None = None
    threads: int = 4
    visits_per_task: int = 5000

    def call(self, request: Mapping[str, object]) -> dict[str, object]:
        """Send one request from ``plan_requests``; return its ``status``, ``body``, ``error`` and ``fetched_at``."""
        status = body = error = None
        try:
            status, body = self._within_timeout(*self._address(request))
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        return {
            "status": status,
            "body": self._masked(body),
            "error": self._masked(error),
            "fetched_at": utc_now(),
        }

    def _address(self, request: Mapping[str, object]) -> tuple[str, dict[str, object]]:
        if request["feed"] == "current":
            base_params = {
                "lat": request["latitude"],
                "lon": request["longitude"],
                "appid": self.api_key,
            }
            return self.current_url, base_params | {
                name: request[name] for name in ("units", "lang")
            }
        names = ("latitude", "longitude", "start_date", "end_date", "timezone")
        return self.archive_url, {name: request[name] for name in names} | {
            request["feed"]: request["variables"]
        }

    def _within_timeout(
        self, url: str, parameters: dict[str, object]
    ) -> tuple[int, str]:
        """Run the transport in a separate thread, so the timeout applies even if it hangs."""
        future: Future = Future()

        def send_request() -> None:
            try:
                future.set_result(self.transport(url, parameters, self.timeout))
            except Exception as exc:
                future.set_exception(exc)

        thread = threading.Thread(target=send_request, daemon=True)
        thread.start()
        thread.join(self.timeout)
        if not future.done():
            raise TimeoutError(f"no answer from {url} within {self.timeout:g} s")
        return future.result()

    def _masked(self, text: str | None) -> str | None:
        if text and self.api_key:
            for key_variant in (
                urllib.parse.quote_plus(self.api_key),
                urllib.parse.quote(self.api_key),
                self.api_key,
            ):
                text = text.replace(key_variant, MASK)
        return text


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
