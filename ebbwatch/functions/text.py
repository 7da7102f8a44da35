"""Whitespace handling and text normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from ebbwatch.functions.sql import literal

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim only strips U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace. The result is never null."""
    return f"({text} IS NULL OR {strip_whitespace(text)} = '')"


def normalize_text(text: str) -> str:
    """Remove all whitespace and lowercase ASCII letters, e.g. 'Thumbs Up' becomes 'thumbsup'."""
    return f"translate({text}, {literal(ascii_uppercase + WHITESPACE)}, '{ascii_lowercase}')"
