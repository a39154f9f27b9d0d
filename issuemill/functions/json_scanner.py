"""Fallback parser for JSON that Spark rejects or would parse with loss of precision.

Unlike JSON, VARIANT limits size, nesting depth, key length and numeric precision. This scanner has
no such limits because it uses an explicit stack and never builds Python values. It validates the
input and produces a normalized, VARIANT-compatible form of each value (`Value.fitted`). Values that
exceed the limits are listed by path with their raw text (`misfits`), so they can be stored
alongside the normalized value.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits for normalized values.
_MAX_DEPTH = 500
_MAX_NAME_LENGTH = 10_000
_MAX_DIGITS = 38
# An entry with at most this many opening brackets cannot exceed the depth limit.
_FAST_PATH_MAX_BRACKETS = 480

_WHITESPACE = r"[ \t\n\r]*"
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*'
_STRING = (
    rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*"'
)
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?P<exponent>[eE][-+]?[0-9]+)?"
_MEMBER_NAME = re.compile(rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_VALUE = re.compile(
    rf"{_WHITESPACE}({_STRING}|(?P<opens>[\[{{])|(?P<number>{_NUMBER})|true|false|null)"
)
_CLOSING_BRACKET = re.compile(rf"{_WHITESPACE}[\]}}]")
_COMMA_OR_CLOSING_BRACKET = re.compile(rf"{_WHITESPACE}([,\]}}])")
_END_OF_INPUT = re.compile(rf"{_WHITESPACE}\Z")


class Value:
    """A JSON node with its key or array index (`name`), source span and normalized text (`fitted`).

    `parts` maps keys to the children that exceed a limit or have a descendant that does.
    """

    def __init__(self, name: str | int, start: int, fitted: str) -> None:
        self.name = name
        self.start = start
        self.end = start + len(fitted)
        self.fitted = fitted
        self.is_exact = True
        self.parts: dict[str | int, Value] = {}

    @property
    def has_long_name(self) -> bool:
        return isinstance(self.name, str) and len(self.name) > _MAX_NAME_LENGTH

    def fit_parts(self, is_too_deep: bool) -> None:
        """Serialize the children into `fitted` and prune `parts` to those `misfits` must visit."""
        children, (opener, closer) = self.parts.values(), self.fitted
        included = (
            []
            if is_too_deep
            else [child for child in children if not child.has_long_name]
        )
        self.is_exact = len(included) == len(children) and all(
            child.is_exact for child in included
        )
        if opener == "[" or is_too_deep:
            fragments, self.parts = [child.fitted for child in included], {}
        else:
            fragments = [
                f"{json.dumps(child.name)}:{child.fitted}" for child in included
            ]
            self.parts = {
                child.name: child
                for child in children
                if child.has_long_name or not child.is_exact
            }
        self.fitted = f"{opener}{','.join(fragments)}{closer}"


def _build_limit_checker() -> json.JSONDecoder:
    """Build a decoder that raises `ValueError` on keys or numbers that may need normalizing."""

    def check_keys(pairs: list[tuple[str, Any]]) -> None:
        keys = dict(pairs)
        if len(keys) < len(pairs):
            raise ValueError("a name is repeated")
        # encode() also raises on a lone surrogate.
        if (
            len("".join(keys).encode()) > _MAX_NAME_LENGTH
            and max(map(len, keys)) > _MAX_NAME_LENGTH
        ):
            raise ValueError("a name is too long")

    def check_number(number: str) -> None:
        if len(number) > _MAX_DIGITS or number.strip("-.0123456789"):
            raise ValueError("a number is not plain")

    number_hooks = dict.fromkeys(
        ["parse_int", "parse_float", "parse_constant"], check_number
    )
    return json.JSONDecoder(object_pairs_hook=check_keys, **number_hooks)


def _find_end_within_limits(
    checker: json.JSONDecoder, text: str, start: int
) -> int | None:
    """Return the end offset of the value at `start`, or None if it may exceed VARIANT limits."""
    try:
        _, end = checker.raw_decode(text, start)
    except (RecursionError, ValueError):
        return None
    return (
        end
        if sum(text.count(opener, start, end) for opener in "[{")
        <= _FAST_PATH_MAX_BRACKETS
        else None
    )


def scan(text: str, open_levels: int = 0, verbatim: bool = False) -> Value:
    """Parse `text`, raising `ValueError` unless it is exactly one valid JSON value.

    For duplicate keys, the last value is kept. Containers in the top `open_levels` levels are split
    rather than normalized: `fitted` contains only their brackets and `parts` contains all their
    entries. `verbatim` enables a much faster path that copies entries already within the limits
    unchanged.
    """
    checker = _build_limit_checker() if verbatim else None
    stack: list[Value] = []
    pos = 0

    def consume(pattern: re.Pattern[str]) -> re.Match[str]:
        nonlocal pos
        if not (token := pattern.match(text, pos)):
            raise ValueError(f"not JSON from character {pos} on")
        pos = token.end()
        return token

    while True:
        name: str | int = len(stack[-1].parts) if stack else 0
        if stack and stack[-1].fitted == "{":
            name = (
                json.loads(consume(_MEMBER_NAME)[1]).encode(errors="replace").decode()
            )
        token = consume(_VALUE)
        value = Value(name, token.start(1), token[1])
        if stack:
            stack[-1].parts[name] = value
        try_fast_path = checker and token["opens"] and len(stack) == open_levels
        if try_fast_path and (
            end := _find_end_within_limits(checker, text, value.start)
        ):
            value.fitted, value.end, pos = text[value.start : end], end, end
        elif token["opens"]:
            stack.append(value)
            if not _CLOSING_BRACKET.match(text, pos):
                continue
        elif token["exponent"] or len(token["number"] or "") > _MAX_DIGITS:
            value.fitted, value.is_exact = (
                f"{float(token[1]):.17e}".replace("inf", "1e999"),
                False,
            )

        while stack and (delimiter := consume(_COMMA_OR_CLOSING_BRACKET)[1]) != ",":
            value = stack.pop()
            value.fitted, value.end = value.fitted + delimiter, pos
            if value.fitted not in ("[]", "{}"):
                raise ValueError(f"the bracket before character {pos} closes nothing")
            if len(stack) >= open_levels:
                value.fit_parts(is_too_deep=len(stack) >= _MAX_DEPTH)
        if not stack:
            consume(_END_OF_INPUT)
            return value


def misfits(value: Value, text: str) -> Iterator[dict[str, Any]]:
    """Yield the values altered or dropped by normalization, each with its key `path`.

    The raw `text` is included for numbers and for affected containers up to two keys deep. A field
    dropped because its key is too long also includes its own normalized value as `fitted`.
    """
    stack: list[tuple[list[str], Value]] = [] if value.is_exact else [([], value)]
    while stack:
        path, node = stack.pop()
        stack += [([*path, name], child) for name, child in node.parts.items()]
        if len(path) <= 2 or node.has_long_name or node.fitted[0] not in "[{":
            fitted = node.fitted if node.has_long_name else None
            yield {"path": path, "text": text[node.start : node.end], "fitted": fitted}


def load_json_with_fallback(text: str) -> Any:
    """Deserialize JSON, normalizing it first if it exceeds the limits of Python's parser."""
    try:
        return json.loads(text)
    except (RecursionError, ValueError):
        return json.loads(scan(text).fitted)
