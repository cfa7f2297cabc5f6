"""Column expressions for cleaning and tokenizing post text.

All of them are built-in Spark expressions (regular expressions, arrays and
higher-order functions), so they run inside the JVM and whole-stage code
generation; no Python runs per row.

Tokenizing rules:

* A short link, ``http://t.co/...`` or ``https://t.co/...`` followed by ASCII
  letters and digits, becomes a space.  The dot in ``t.co`` is a regular
  expression dot and matches any character, newlines included.
* Every remaining character other than ASCII letters, digits, ``@`` and ``#``
  becomes a space, so ``café`` gives ``caf`` and ``@a_b`` gives ``@a`` and
  ``b``.
* Each run of ``#`` collapses to one ``#``; runs of ``@`` are kept.
* Tokens are the maximal runs of non-space characters, in text order.
* Hashtags (mentions) are the non-overlapping matches of ``#`` (``@``)
  followed by non-space characters, so ``x#y#z`` yields ``#y#z`` and
  ``bob@mail.test`` yields ``@mail``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the cleaning pipeline, applied in this order.
SHORT_LINK_PATTERN = r"(?s)http[s]?://t.co/[A-Za-z0-9]+"
NON_TOKEN_CHAR_PATTERN = r"[^A-Za-z0-9@#]"
HASH_RUN_PATTERN = r"#+"

TOKEN_PATTERN = r"[^ ]+"
HASHTAG_PATTERN = r"#[^ ]+"
MENTION_PATTERN = r"@[^ ]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column, short_link_pattern: str = SHORT_LINK_PATTERN) -> Column:
    """The cleaned text: links blanked, other characters blanked, hash runs collapsed.

    Null stays null.  Cleaning a cleaned text changes nothing.
    """
    t = F.regexp_replace(_col(text), short_link_pattern, " ")
    t = F.regexp_replace(t, NON_TOKEN_CHAR_PATTERN, " ")
    return F.regexp_replace(t, HASH_RUN_PATTERN, "#")


def _matches(clean: str | Column, pattern: str) -> Column:
    found = F.regexp_extract_all(_col(clean), F.lit(pattern), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def split_tokens(clean: str | Column) -> Column:
    """All tokens of a cleaned text in order, repeats kept; [] for null."""
    return _matches(clean, TOKEN_PATTERN)


def extract_hashtags(clean: str | Column) -> Column:
    """Hashtags of a cleaned text in order, ``#`` included; [] for null."""
    return _matches(clean, HASHTAG_PATTERN)


def extract_mentions(clean: str | Column) -> Column:
    """Mentions of a cleaned text in order, ``@`` included; [] for null."""
    return _matches(clean, MENTION_PATTERN)


def lower_ascii(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(_col(c), _UPPER, _LOWER)


def without_stop_words(tokens: str | Column, stop_words: Iterable[str]) -> Column:
    """Keep the tokens whose lower-case form is not a stop word.

    Order, case and repeats of the kept tokens are preserved (unlike
    ``array_except``, which would also drop repeats).
    """
    stops = sorted(set(stop_words))
    if not stops:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stops))
