"""Column expressions for tokens, initials and white space.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage generated code with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token is a maximal run of ASCII letters; every other character splits.
TOKEN_PATTERN = "[a-zA-Z]+"

# The nine initial letters the letter-count job counts.
COUNTED_LETTERS = tuple("afjghcmus")

# The characters Python's str.strip() treats as white space: tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000 (a Java regex character class). U+FEFF is not included.
WHITESPACE_CLASS = "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def tokens(text: Column | str) -> Column:
    """Array of the word tokens of ``text`` in order, case kept; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_initials(text: Column | str, letters: tuple[str, ...] | None = None) -> Column:
    """Array of the lower-cased first letters of the tokens of ``text``.

    With ``letters`` the array keeps only those letters. The pattern finds the
    first letter of each token directly (an ASCII letter not preceded by one), so
    the tokens themselves are never materialised.
    """
    if letters:
        cls = "".join(sorted({c for l in letters for c in (l.lower(), l.upper())}))
        pattern = f"(?<![A-Za-z])[{cls}]"
    else:
        pattern = "(?<![A-Za-z])[A-Za-z]"
    return F.transform(F.regexp_extract_all(_col(text), F.lit(pattern), 0), lambda c: F.lower(c))


def initials_string(text: Column | str, letters: tuple[str, ...]) -> Column:
    """The lower-cased first letters of the tokens of ``text`` whose letter is in ``letters``, as one string."""
    cls = "".join(sorted({c for l in letters for c in (l.lower(), l.upper())}))
    found = F.regexp_extract_all(_col(text), F.lit(f"(?<![A-Za-z])[{cls}]"), 0)
    return F.lower(F.array_join(found, ""))


def count_char(text: Column, char: str) -> Column:
    """Occurrences of the single character ``char`` in ``text`` (plain string functions, no lambdas)."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def is_blank(text: Column | str) -> Column:
    """True when ``text`` is empty or only white space (Python ``not s.strip()``); null stays null."""
    return _col(text).rlike(f"^{WHITESPACE_CLASS}*\\z")


def strip_whitespace(text: Column | str) -> Column:
    """Remove white space from both ends, with Python's definition of white space.

    The trailing match may only start where a white-space run starts (lookbehind),
    so long runs inside a line are scanned once rather than from every position.
    """
    return F.regexp_replace(_col(text), f"^{WHITESPACE_CLASS}+|(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}+\\z", "")


def has_ascii_letter(text: Column | str) -> Column:
    return _col(text).rlike("[A-Za-z]")


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(_col(text)).cast("long")


def json_quoted(text: Column | str) -> Column:
    """The string as a JSON string literal: quotes and backslashes escaped, non-ASCII kept."""
    wrapped = F.to_json(F.struct(_col(text).alias("k")))  # {"k":"..."}
    return F.substring(wrapped, F.lit(6), F.length(wrapped) - 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
