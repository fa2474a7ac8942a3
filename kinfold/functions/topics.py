"""Parse the JSON-encoded intent signals sent by the web tracker."""

from kinfold.functions.sql import literal

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPE_PATTERN = (
    rf'\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{{XDigit}}{{4}}|{_SURROGATE_PAIR_PATTERN}'
)
_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+"{_WHITESPACE_PATTERN}'
_STRING_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}(?:,{_WHITESPACE_PATTERN}{_STRING_PATTERN})*+)?\]{_WHITESPACE_PATTERN}\z"


def parse_topics(signals: str) -> str:
    """Parse and deduplicate a JSON array of strings; empty unless the input is strictly valid.

    ``from_json`` alone would also accept numbers, single quotes and trailing text.
    """
    topics = f"array_distinct(from_json({signals}, 'ARRAY<STRING>'))"
    return f"IF({signals} RLIKE {literal(_STRING_ARRAY_PATTERN)}, {topics}, array())"
