"""Chat template formatting and parsing, with escaping to prevent special token injection.

A conversation is formatted as ``<s>[SYS]...[/SYS][INST]...[/INST][ANSWER]...</s>``. Any other role, such as ``tool``,
is formatted as ``[ROLE]tool[TEXT]...[/ROLE]``.
"""

import re
from typing import NamedTuple

BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = "[ROLE]", "[TEXT]", "[/ROLE]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    *_CUSTOM_ROLE_MARKERS,
)

_SPECIAL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")"
)
_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    r"""Double each backslash and insert one after the first character of each special token, as in ``[\INST]``."""
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def format_turn_segments(turn: Turn, is_first: bool) -> list[str]:
    """Format a turn as special tokens and escaped text segments. The turn's text is the second-to-last segment."""
    if turn.role in _ROLE_MARKERS:
        *opening, closing = _ROLE_MARKERS[turn.role]
    else:
        opening = [_CUSTOM_ROLE_MARKERS[0], escape(turn.role), _CUSTOM_ROLE_MARKERS[1]]
        closing = _CUSTOM_ROLE_MARKERS[2]
    return [*[BOS_TOKEN] * is_first, *opening, escape(turn.text), closing]


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns."""
    segments = _SPECIAL_TOKEN_PATTERN.split(formatted)
    turns = []
    role = ""
    for marker, content in zip(segments[1::2], segments[2::2]):
        if marker == _CUSTOM_ROLE_MARKERS[0]:
            role = unescape(content)
        elif marker == _CUSTOM_ROLE_MARKERS[1] or marker in _ROLE_BY_OPENING_MARKER:
            turns.append(
                Turn(_ROLE_BY_OPENING_MARKER.get(marker, role), unescape(content))
            )
    return turns
