"""Scorers for ``score_messages``: a hosted model client and a checksum stub for test runs."""

import http.client
import json
import os
import random
import threading
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from urllib.parse import urlsplit, urlunsplit

from moodwire.schemas import EMOTIONS

API_KEY_ENV_VAR = "MOODWIRE_API_KEY"

_CHECKSUM_TEXT_LIMIT = 500
_CONFIG_ERROR_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


class ScorerUnusable(RuntimeError):
    """Raised when a scorer cannot score any message. Always fails the job."""


class HttpStatusError(OSError):
    """Raised for a non-200 response. Holds the status and the ``Retry-After`` delay in seconds."""

    def __init__(self, status: int, retry_after: float = 0) -> None:
        super().__init__(f"HTTP {status}")
        self.status = status
        self.retry_after = retry_after


@dataclass(frozen=True)
class Prompt:
    """The system prompt and chat-completion settings used to score each message."""

    model: str = "gpt-3.5-turbo"
    max_tokens: int = 100
    temperature: float = 0
    instruction: str = (
        "You rate the mood of one line of live chat. Reply with a single JSON object and nothing "
        'else. Set "sentiment" to a number from -1 (very negative) to 1 (very positive), and '
        f'"emotion" to exactly one of: {", ".join(EMOTIONS)}.'
    )

    def settings(self) -> dict[str, str | float]:
        """Return the request fields other than ``messages``."""
        return {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
        }


class HttpEndpoint:
    """Posts requests to a chat-completion URL, using one persistent connection per thread.

    The API key is read from the executor's environment, which keeps it out of query plans and
    checkpoints.
    """

    def __init__(self, url: str, timeout_seconds: float = 30) -> None:
        self._address = urlsplit(url)
        self._timeout_seconds = timeout_seconds
        if self._address.scheme not in ("http", "https"):
            raise ValueError(f"{url} is not an HTTP address")
        self._per_thread = threading.local()

    def __reduce__(self) -> tuple:
        return type(self), (self._address.geturl(), self._timeout_seconds)

    def __call__(self, request: dict) -> dict:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            headers["Authorization"] = f"Bearer {api_key}"
        connection = self._connection()
        target = urlunsplit(("", "", *self._address[2:4], ""))
        try:
            connection.request("POST", target, json.dumps(request).encode(), headers)
            response = connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException) as error:
            # A closed connection reconnects automatically on the next request.
            connection.close()
            raise ConnectionError(f"no answer from {self._address.hostname}") from error
        if response.status != HTTPStatus.OK:
            retry_after = _parse_retry_after(response.getheader("Retry-After", ""))
            raise HttpStatusError(response.status, retry_after)
        return json.loads(body)

    def _connection(self) -> http.client.HTTPConnection:
        if not hasattr(self._per_thread, "connection"):
            is_https = self._address.scheme == "https"
            conn_cls = (
                http.client.HTTPSConnection if is_https else http.client.HTTPConnection
            )
            self._per_thread.connection = conn_cls(
                self._address.netloc, timeout=self._timeout_seconds
            )
        return self._per_thread.connection


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after.isdecimal():
        return int(retry_after)
    with suppress(ValueError):
        return max(parsedate_to_datetime(retry_after).timestamp() - time.time(), 0)
    return 0


@dataclass(frozen=True)
class HostedScorer:
    """Scores text with a hosted language model, retrying on rate limits, outages and timeouts.

    Exhausting the retries fails the job, so the batch is scored after a restart instead of being
    stored without scores.
    """

    endpoint: Callable[[dict], dict]
    prompt: Prompt = Prompt()
    retries: int = 6
    first_pause_seconds: float = 0.5

    def __call__(self, text: str) -> tuple[float, str]:
        turns = [("system", self.prompt.instruction), ("user", text)]
        messages = [{"role": role, "content": content} for role, content in turns]
        response = self._send({**self.prompt.settings(), "messages": messages})
        scores = json.loads(response["choices"][0]["message"]["content"])
        return float(scores["sentiment"]), scores["emotion"]

    def _send(self, request: dict, attempt: int = 0) -> dict:
        try:
            return self.endpoint(request)
        except OSError as error:
            http_error = error if isinstance(error, HttpStatusError) else None
            if http_error and http_error.status in _CONFIG_ERROR_STATUSES:
                raise ScorerUnusable(f"{error}: check URL, model and key") from error
            if (
                http_error
                and http_error.status not in _RETRYABLE_STATUSES
                and http_error.status < 500
            ):
                raise
            if attempt == self.retries:
                raise ScorerUnusable(
                    f"the model is still unavailable: {error}"
                ) from error
        # Add jitter to the exponential backoff so thousands of tasks don't retry at the same time.
        backoff = self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5)
        time.sleep(backoff + (http_error.retry_after if http_error else 0))
        return self._send(request, attempt + 1)


def no_model(text: str) -> tuple[float, str]:
    """Fail every call, leaving the text unscored. Used when no endpoint is configured."""
    raise LookupError("no model endpoint is configured")


def checksum_scorer(text: str) -> tuple[float, str]:
    """Return deterministic dummy scores. Raises on long text to demonstrate error handling."""
    if len(text) > _CHECKSUM_TEXT_LIMIT:
        raise ValueError(f"text is longer than {_CHECKSUM_TEXT_LIMIT} characters")
    checksum = sum(text.encode())
    return (checksum % 9 - 4) / 4, EMOTIONS[checksum % len(EMOTIONS)]
