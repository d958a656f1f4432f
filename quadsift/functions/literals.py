"""Column expressions over literals: their text with escapes decoded, and its words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadsift.functions.terms import after_bytes, col_of, first_bytes

# Escapes of N-Quads that stand for one character each, by the letter after the backslash.
ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}

# Runs of \uXXXX that are characters, surrogates only in pairs; \UXXXXXXXX of a character; any other escape; plain text.
_SHORT = r"\\u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}|\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
_LONG = r"\\U(?:0000(?![dD][89a-fA-F])[0-9A-Fa-f]{4}|000[1-9A-Fa-f][0-9A-Fa-f]{4}|0010[0-9A-Fa-f]{4})"
_PARTS = rf"(?s)(?:{_SHORT})++|{_LONG}|\\.|[^\\]++|\\"

# A word: letters, marks and digits of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def literal_text(term: str | Column) -> Column:
    """What lies between the first and last quote of a literal, as written; NULL for other terms."""
    t = col_of(term)
    last = F.octet_length(t) - F.octet_length(F.substring_index(t, '"', -1)) - F.lit(1)
    return F.when(t.startswith('"') & (last >= 1), first_bytes(after_bytes(t, F.lit(1)), last - F.lit(1)))


def unescaped(text: str | Column) -> Column:
    """Text with its N-Quads escapes decoded; an escape that names no character stays as written."""
    t = col_of(text)

    def decoded(part: Column) -> Column:
        digits = F.regexp_replace(part, r"\\[uU]", "")
        plain = F.coalesce(*(F.when(part == "\\" + letter, F.lit(c)) for letter, c in ESCAPES.items()), part)
        return (F.when(~part.startswith("\\"), part)
                .when(part.rlike(rf"^(?:{_SHORT})"), F.decode(F.unhex(digits), "UTF-16BE"))
                .when(part.rlike(rf"^{_LONG}$"), F.decode(F.unhex(digits), "UTF-32"))
                .otherwise(plain))

    return F.when(t.contains("\\"), F.array_join(F.transform(F.regexp_extract_all(t, F.lit(_PARTS), F.lit(0)), decoded), "")).otherwise(t)


def words_of(text: str | Column) -> Column:
    """All words of a text from left to right, in lower case, accents kept.

    ASCII letters are lowered all at once; others word by word, as the small form
    of some depends on where the word ends.
    """
    t = col_of(text)
    words = lambda of: F.regexp_extract_all(of, F.lit(WORD_PATTERN), F.lit(0))
    return F.when(F.octet_length(t) == F.length(t), words(F.lower(t))).otherwise(F.transform(words(t), F.lower))
