r"""Chat template for formatting turns as training text and parsing them back.

A turn is ``### <role>:``, a newline, its text, ``</turn>`` and a newline. Backslashes and the two
markers are escaped in the text as ``\b``, ``\h`` and ``\e``, so content can't inject a turn.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_START, HEADER_END, TURN_END = "### ", ":\n", "</turn>\n"

# Applied in this order and undone in reverse. Every output backslash starts an escape sequence.
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", r"\n"))

_Escapes = Sequence[tuple[str, str]]


def escape_markers(text: Column, escapes: _Escapes = _TEXT_ESCAPES) -> Column:
    """Escape any substring that could be mistaken for a template marker."""
    for literal, escape_sequence in escapes:
        text = F.replace(text, F.lit(literal), F.lit(escape_sequence))
    return text


def unescape_markers(text: Column, escapes: _Escapes = _TEXT_ESCAPES) -> Column:
    """Restore the original text by reversing ``escape_markers``."""
    for literal, escape_sequence in reversed(escapes):
        text = F.replace(text, F.lit(escape_sequence), F.lit(literal))
    return text


def header(role: Column) -> Column:
    """Build the role header that precedes a turn's text."""
    return F.concat(
        F.lit(HEADER_START), escape_markers(role, _ROLE_ESCAPES), F.lit(HEADER_END)
    )


def format_turn(role: Column, text: Column) -> Column:
    """Format a complete turn using the chat template."""
    return F.concat(header(role), escape_markers(text), F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(HEADER_START) + 1))
        return F.struct(
            unescape_markers(role, _ROLE_ESCAPES).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    raw_turns = F.array_remove(F.split(formatted, TURN_END), "")
    return F.transform(
        F.transform(raw_turns, lambda turn: F.split(turn, HEADER_END, 2)), parse_turn
    )
