"""Text column expressions: case folding, the two tokenisers and line splitting.

Two tokenisers exist on purpose and give different words for the same line:

* ``normalized_tokens`` lower-cases the line (full Unicode mapping with the final-sigma rule,
  as the JVM's root-locale ``toLowerCase`` does) and splits on *runs* of the six ASCII
  whitespace characters, dropping empty tokens.  Used for final word counts.
* ``raw_tokens`` keeps case and splits at *every single* whitespace character.  Trailing
  whitespace is cut first, so trailing empty tokens never appear, while leading and inner empty
  tokens are words.  An empty line yields one empty token; a non-empty line holding only
  whitespace yields none.  Used for per-record running counts.

Only space, tab, LF, VT, FF and CR count as whitespace; U+00A0, U+3000 and every other character
stay inside tokens.  No Unicode normalisation is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
TRAILING_WHITESPACE = WHITESPACE_RUN + r"\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c) -> Column:
    """Full Unicode lower-casing (``İ`` becomes ``i`` + U+0307, a word-final ``Σ`` becomes ``ς``)."""
    return F.lower(_col(c))


def normalized_tokens(c) -> Column:
    """Array of lower-cased tokens split on whitespace runs, with empty tokens removed."""
    parts = F.split(lower_text(c), WHITESPACE_RUN, -1)
    return F.filter(parts, lambda t: F.length(t) > 0)


def trim_trailing_whitespace(c) -> Column:
    return F.regexp_replace(_col(c), TRAILING_WHITESPACE, "")


def raw_tokens(c, trimmed: Column | None = None) -> Column:
    """Array of case-preserving tokens split at each whitespace character (see module doc).

    ``trimmed`` may pass the line with trailing whitespace already cut, computed once upstream.
    """
    line = _col(c)
    trimmed = trim_trailing_whitespace(line) if trimmed is None else trimmed
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def lines_of(c) -> Column:
    """Array of the lines of a text, cut at LF only; a CR before the LF stays in its line."""
    return F.split(_col(c), "\n", -1)
