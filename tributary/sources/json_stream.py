"""Incrementally extract an array from a JSON document that is too large to fit in memory."""

import json
import re
from collections.abc import Iterator
from typing import NoReturn, TextIO

PIECE_CHARACTERS = 1 << 20

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# A value that ends or fails to parse this close to the end of the buffer may just be truncated.
_LOOKAHEAD_CHARS = 16
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class InvalidJsonError(ValueError):
    """Raised when the input is not a single valid JSON value."""


def refuse_constant(name: str) -> NoReturn:
    raise InvalidJsonError(f"JSON has no {name}")


class JsonStreamReader:
    """Streaming JSON reader that buffers only one chunk of input and the value being parsed."""

    def __init__(self, text: TextIO) -> None:
        self._text = text
        self._held = ""
        self._at = 0
        self._has_more = True
        self._decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=refuse_constant
        )

    def arrays(self, key: str) -> Iterator[Iterator[str] | None]:
        """Yield an iterator of raw JSON elements for each top-level occurrence of ``key``.

        Yields ``None`` if the value is not an array. The entire document is validated, including
        elements that the caller does not consume.
        """
        if self._next_sign() != "{":
            self._skip()
        else:
            for name in self._members():
                if name == key and self._next_sign() == "[":
                    members = self._members()
                    yield (self._value() for _ in members)
                    for _ in members:
                        self._skip()
                    continue
                self._skip()
                if name == key:
                    yield None
        if self._next_sign():
            raise InvalidJsonError("There is more after the end of the document")

    def _members(self) -> Iterator[str | None]:
        """Advance to each value of the current object or array and yield its key, if any."""
        closing_bracket = _CLOSING_BRACKETS[self._take("[{")]
        delimiter = (
            self._take(closing_bracket) if self._next_sign() == closing_bracket else ","
        )
        while delimiter == ",":
            key = None
            if closing_bracket == "}":
                if self._next_sign() != '"':
                    raise InvalidJsonError("Expected a key")
                key = json.loads(self._value())
                self._take(":")
            yield key
            delimiter = self._take("," + closing_bracket)

    def _skip(self) -> None:
        """Validate and skip a value, recursing into containers that extend past the buffer."""
        if self._next_sign() not in _CLOSING_BRACKETS:
            self._value()
        elif (end := self._end_of_value()) is not None:
            self._at = end
        else:
            for _ in self._members():
                self._skip()

    def _value(self) -> str:
        self._next_sign()
        while (end := self._end_of_value()) is None:
            self._read_on()
        value, self._at = self._held[self._at : end], end
        return value

    def _end_of_value(self) -> int | None:
        """Return the end offset of the current value, or ``None`` if more input is needed."""
        lookahead_start = len(self._held) - _LOOKAHEAD_CHARS
        try:
            end = self._decoder.raw_decode(self._held, self._at)[1]
        except json.JSONDecodeError as error:
            is_truncated = error.pos > lookahead_start or error.msg.startswith(
                "Unterminated string"
            )
            if self._has_more and is_truncated:
                return None
            raise InvalidJsonError(error.msg) from error
        return None if self._has_more and end > lookahead_start else end

    def _next_sign(self) -> str:
        """Skip whitespace and peek at the next character. Return an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._held, self._at).end()
            if self._at < len(self._held) or not self._has_more:
                return self._held[self._at : self._at + 1]
            self._read_on()

    def _take(self, allowed_chars: str) -> str:
        if not (char := self._next_sign()) or char not in allowed_chars:
            raise InvalidJsonError(f"Expected one of {allowed_chars}")
        self._at += 1
        return char

    def _read_on(self) -> None:
        """Discard consumed input and refill the buffer.

        The unconsumed portion at least doubles in size, which amortizes the cost of reparsing.
        """
        remaining = self._held[self._at :]
        chunk = self._text.read(max(PIECE_CHARACTERS, len(remaining)))
        self._held, self._at, self._has_more = remaining + chunk, 0, bool(chunk)
