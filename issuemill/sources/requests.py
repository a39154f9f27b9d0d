"""Retry logic for functions that send requests to the tracker."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import Any

from issuemill.functions.json_scanner import load_json_with_fallback

# HTTP status and body. With no response, the status is None and the body is None or the error.
HttpResponse = tuple[int | None, str | None]


def with_retries(
    request: Callable[..., HttpResponse],
    is_valid: Callable[[dict[str, Any]], bool],
    max_attempts: int,
    backoff_seconds: float,
    final_statuses: tuple[int, ...] = (),
) -> Callable[..., tuple[int | None, str | None, dict[str, Any] | None]]:
    """Wrap `request` so that it never raises and also returns the parsed body, if valid.

    The request is retried with exponential backoff until it returns one of `final_statuses`, or
    status 200 with a valid JSON object. The body is validated because proxies also send error pages
    and truncated bodies with status 200. The wrapper is a plain closure, so executors can run it
    without this library installed.
    """

    def request_once(
        *args: Any,
    ) -> tuple[int | None, str | None, dict[str, Any] | None]:
        try:
            status, body = request(*args)
        except Exception as error:
            return None, repr(error), None
        try:
            payload = load_json_with_fallback(body) if status == 200 else None
        except (TypeError, ValueError):
            payload = None
        return (
            status,
            body,
            payload if isinstance(payload, dict) and is_valid(payload) else None,
        )

    def request_with_retries(
        *args: Any,
    ) -> tuple[int | None, str | None, dict[str, Any] | None]:
        status, body, payload = request_once(*args)
        for n_retries in range(max_attempts - 1):
            if payload or status in final_statuses:
                break
            time.sleep(backoff_seconds * 2**n_retries)
            status, body, payload = request_once(*args)
        return status, body, payload

    return request_with_retries
