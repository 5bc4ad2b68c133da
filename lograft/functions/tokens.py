"""Tokenizers for text lines, as array-valued column expressions.

Six modes give different answers on purpose; each works on one line:

* ``whitespace``    - runs of whitespace separate tokens; case and punctuation kept.
* ``ascii_lower``   - whitespace tokens, keeping only A-Z/a-z lower-cased; a token
                      without ASCII letters becomes the empty word.
* ``no_punct``      - delete ASCII punctuation and all non-ASCII characters,
                      lower-case, then split on whitespace.
* ``letters``       - split on every single space; keep only Unicode letters,
                      case kept; empty pieces become the empty word.
* ``letters_lower`` - lower-case the line, then as ``letters``.
* ``delimiters``    - maximal runs of characters other than space, tab, double
                      quote, comma, parentheses and asterisk; optionally lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("whitespace", "ascii_lower", "no_punct", "letters", "letters_lower", "delimiters")

_WS_TOKEN = r"\S+"
_DELIMITED_TOKEN = r'[^ \t",()*]+'


def tokens(line: Column, mode: str, lower: bool = False) -> Column:
    """Array of the tokens of ``line`` under ``mode``.

    ``lower`` lower-cases the line first in ``delimiters`` mode.
    """
    if mode == "whitespace":
        return F.regexp_extract_all(line, F.lit(_WS_TOKEN), 0)
    if mode == "ascii_lower":
        return F.transform(
            F.regexp_extract_all(line, F.lit(_WS_TOKEN), 0),
            lambda t: F.lower(F.regexp_replace(t, r"[^A-Za-z]", "")),
        )
    if mode == "no_punct":
        cleaned = F.lower(F.regexp_replace(line, r"[\p{Punct}]|[^\x00-\x7F]", ""))
        return F.regexp_extract_all(cleaned, F.lit(_WS_TOKEN), 0)
    if mode in ("letters", "letters_lower"):
        text = F.lower(line) if mode == "letters_lower" else line
        return F.transform(F.split(text, " "), lambda t: F.regexp_replace(t, r"[^\p{L}]", ""))
    if mode == "delimiters":
        text = F.lower(line) if lower else line
        return F.regexp_extract_all(text, F.lit(_DELIMITED_TOKEN), 0)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


def whitespace_count(line: Column) -> Column:
    """Number of whitespace-separated tokens in a line."""
    return F.regexp_count(line, F.lit(_WS_TOKEN))
