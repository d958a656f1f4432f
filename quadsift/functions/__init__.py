"""Column expressions over N-Quads text: line parts, hosts and place tests."""

from quadsift.functions.place import (
    DEFAULT_COUNTRY,
    DEFAULT_KEYWORDS,
    DEFAULT_POSTAL_PREFIXES,
    VCARD_COUNTRY,
    contains_keyword,
    country_needle,
    has_postal_prefix,
    mentions_place,
    states_country,
)
from quadsift.functions.terms import (
    blank_subject_of,
    graph_of,
    has_graph,
    host_of,
    iri_text,
    is_iri_term,
    is_quad,
    is_spo,
    link_host_of,
    object_of,
    predicate_of,
    render_line,
    subject_of,
    triple_of,
)

__all__ = [
    "DEFAULT_COUNTRY",
    "DEFAULT_KEYWORDS",
    "DEFAULT_POSTAL_PREFIXES",
    "VCARD_COUNTRY",
    "blank_subject_of",
    "contains_keyword",
    "country_needle",
    "graph_of",
    "has_graph",
    "has_postal_prefix",
    "host_of",
    "iri_text",
    "is_iri_term",
    "is_quad",
    "is_spo",
    "link_host_of",
    "mentions_place",
    "object_of",
    "predicate_of",
    "render_line",
    "states_country",
    "subject_of",
    "triple_of",
]
