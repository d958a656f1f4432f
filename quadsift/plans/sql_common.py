"""DuckDB statements shared by the jobs' own tests.

Each job that has a closed-form result carries a DuckDB SQL statement of that
result next to its plan; the tests run it over the same Parquet tables
(registered as views under their table names) and compare.  The SQL states
the rules independently of the Spark expressions: regular expressions over
the raw line instead of string offsets.
"""

# One row per line_id of the corpus with its graph (NULL when the line has no
# '<' followed by a later '>') and its triple (NULL unless at least two
# characters precede the graph's '<'; the last of them is dropped).
UNIQUE_LINES_CTE = r"""
parsed AS (
  SELECT line_id, file_id, line_no, line,
         CASE WHEN regexp_matches(line, '<[^<]*>[^<>]*$')
              THEN regexp_extract(line, '<([^<]*)>[^<>]*$', 1) END AS graph,
         CASE WHEN regexp_matches(line, '(?s)^(.+).<[^<]*>[^<>]*$')
              THEN regexp_extract(line, '(?s)^(.+).<[^<]*>[^<>]*$', 1) END AS triple
  FROM quad_lines
),
uniq AS (
  SELECT DISTINCT line_id, file_id, line_no, line, graph, triple FROM parsed
),
quads AS (
  SELECT * FROM uniq WHERE triple IS NOT NULL
)
"""

# Website of a graph IRI: after 'scheme://' and any 'userinfo@' (before '/?#'),
# a bracketed IPv6 literal whole or the text up to '/', '?', '#' or ':'.
HOST_SQL = r"""regexp_extract({g}, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)"""

# A line mentions Nantes by keyword or by a postal code starting with 44.
PLACE_SQL = """(contains({l}, 'Nantes') OR contains({l}, 'postalCode> "44') OR contains({l}, 'postal-code> "44'))"""

# A triple states the country France through the vCard country-name predicate.
FRANCE_SQL = """contains({t}, '<http://www.w3.org/2006/vcard/ns#country-name> "France"')"""

# Subject, predicate and object of a triple, when it has that shape.
SPO_CTE = r"""
spo AS (
  SELECT q.*,
         regexp_extract(triple, '(?s)^(<[^>]*>|[^< ][^ ]*|) (<[^>]*>) (.*)$', 1) AS subject,
         regexp_extract(triple, '(?s)^(<[^>]*>|[^< ][^ ]*|) (<[^>]*>) (.*)$', 2) AS predicate,
         regexp_extract(triple, '(?s)^(<[^>]*>|[^< ][^ ]*|) (<[^>]*>) (.*)$', 3) AS object
  FROM quads q
  WHERE regexp_matches(triple, '(?s)^(<[^>]*>|[^< ][^ ]*|) (<[^>]*>) (.*)$')
)
"""


def host(expr: str) -> str:
    return HOST_SQL.format(g=expr)


def place(expr: str = "line") -> str:
    return PLACE_SQL.format(l=expr)


def france(expr: str = "triple") -> str:
    return FRANCE_SQL.format(t=expr)


def with_quads(select: str, *more_ctes: str) -> str:
    """``WITH`` the unique-line CTEs (and any more), then ``select``."""
    ctes = ",\n".join([UNIQUE_LINES_CTE.strip(), *[c.strip() for c in more_ctes]])
    return f"WITH {ctes}\n{select}"
