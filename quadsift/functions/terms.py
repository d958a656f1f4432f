"""Column expressions that read the parts of an N-Quads line.

A raw line is ``subject predicate object <graph> .``.  The only structure the
jobs rely on is the line's last ``<`` and the last ``>`` after it: the text in
between names the page (the *graph*) the statement was extracted from.  The
text before that ``<``, less the one separating character, is the *triple*.
Everything is built from native Spark string functions so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a page IRI: after a leading "scheme://" (a letter, then letters,
# digits, '+', '-', '.'), skip "userinfo@" found before any '/', '?' or '#',
# then keep a bracketed IPv6 literal whole or the text before '/', '?', '#', ':'.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"

# Host of a linked IRI: text after "scheme://" and any "userinfo@", up to the
# first '/', '?', '#' or ':' (no special case for bracketed addresses).
LINK_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

# Subject (an IRI through its first '>', or any text before the first space),
# one space, the predicate IRI through its first '>', one space, the object.
SPO_PATTERN = r"(?s)^(<[^>]*>|(?!<)[^ ]*) (<[^>]*>) (.*)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tail(line: Column) -> Column:
    """Text after the line's last '<' (the whole line when it has none)."""
    return F.substring_index(line, "<", -1)


def has_graph(line: str | Column = "line") -> Column:
    """True when the line has a '<' followed later by a '>'."""
    line = col_of(line)
    return F.coalesce(line.contains("<") & _tail(line).contains(">"), F.lit(False))


def graph_of(line: str | Column = "line") -> Column:
    """The graph: text between the last '<' and the last '>' after it, else NULL."""
    line = col_of(line)
    tail = _tail(line)
    inner = F.left(tail, F.length(tail) - F.length(F.substring_index(tail, ">", -1)) - F.lit(1))
    return F.when(has_graph(line), inner)


def _chars_before_last_lt(line: Column) -> Column:
    return F.length(line) - F.length(_tail(line)) - F.lit(1)


def is_quad(line: str | Column = "line") -> Column:
    """A line with a graph and at least two characters before the graph's '<'."""
    line = col_of(line)
    return has_graph(line) & (_chars_before_last_lt(line) >= 2)


def triple_of(line: str | Column = "line") -> Column:
    """The triple: text before the graph's '<' minus one character; NULL for non-quads."""
    line = col_of(line)
    return F.when(is_quad(line), F.left(line, _chars_before_last_lt(line) - F.lit(1)))


def render_line(triple: str | Column = "triple", graph: str | Column = "graph") -> Column:
    """Normalised N-Quads text with exactly one space before the final dot."""
    return F.concat(col_of(triple), F.lit(" <"), col_of(graph), F.lit("> ."))


def host_of(graph: str | Column = "graph") -> Column:
    """Website of a page IRI; '' when the IRI has no 'scheme://'. Case is kept."""
    return F.regexp_extract(col_of(graph), HOST_PATTERN, 1)


def link_host_of(iri: str | Column) -> Column:
    """Website of a bare IRI (no brackets) as used by the link reports."""
    return F.regexp_extract(col_of(iri), LINK_HOST_PATTERN, 1)


# The subject and predicate with their trailing spaces: the prefix of a
# triple that SPO_PATTERN requires before the object.
SPO_PREFIX_PATTERN = r"^(<[^>]*>|(?!<)[^ ]*) (<[^>]*>) "


class SpoParts:
    """Subject, predicate and object of a triple, by the rules of ``SPO_PATTERN``.

    Only the prefix up to the object is matched (anchored at the start), so a
    long literal object is never scanned by the regular expression; the
    object is the substring after that prefix.
    """

    def __init__(self, triple: str | Column = "triple"):
        t = col_of(triple)
        self.valid = F.coalesce(t.rlike(SPO_PREFIX_PATTERN), F.lit(False))
        self.subject = F.when(self.valid, F.regexp_extract(t, SPO_PREFIX_PATTERN, 1))
        self.predicate = F.when(self.valid, F.regexp_extract(t, SPO_PREFIX_PATTERN, 2))
        prefix_len = F.length(F.regexp_extract(t, SPO_PREFIX_PATTERN, 0))
        self.object = F.when(self.valid, F.substring(t, prefix_len + F.lit(1), F.lit(2147483647)))


def first_bytes(text: str | Column, n: Column) -> Column:
    """The first ``n`` bytes of a text, which must end between two characters."""
    return F.substring(col_of(text).cast("binary"), F.lit(1), n).cast("string")


def after_bytes(text: str | Column, n: Column) -> Column:
    """A text without its first ``n`` bytes, which must end between two characters."""
    return F.substring(col_of(text).cast("binary"), n + F.lit(1), F.lit(2147483647)).cast("string")


def first_term(text: str | Column) -> Column:
    """What ``text`` begins with: an IRI through its first '>', else the text before the first space.

    Where that end is missing, the result is at least as long as the text, so nothing follows it.
    """
    t = col_of(text)
    return F.when(t.startswith("<"), F.concat(F.substring_index(t, ">", 1), F.lit(">"))).otherwise(F.substring_index(t, " ", 1))


def is_spo(triple: str | Column = "triple") -> Column:
    return SpoParts(triple).valid


def subject_of(triple: str | Column = "triple") -> Column:
    return SpoParts(triple).subject


def predicate_of(triple: str | Column = "triple") -> Column:
    return SpoParts(triple).predicate


def object_of(triple: str | Column = "triple") -> Column:
    return SpoParts(triple).object


def blank_subject_of(triple: str | Column = "triple") -> Column:
    """Blank-node label ('_:...' before the first space) of a triple, else NULL."""
    t = col_of(triple)
    return F.when(t.startswith("_:"), F.substring_index(t, " ", 1))


def is_iri_term(term: str | Column) -> Column:
    t = col_of(term)
    return t.startswith("<") & t.endswith(">")


def iri_text(term: str | Column) -> Column:
    """An IRI term without its angle brackets."""
    t = col_of(term)
    return F.substring(t, F.lit(2), F.length(t) - F.lit(2))
