"""quadsift: find what a web crawl says about a place in large RDF N-Quads dumps.

DataFrame-in, DataFrame-out jobs on Apache Spark: find the pages that mention a
place, extract their statements, index them per page, keep pages that state a
country, and report statements per website, plus corpus profiling, quality,
link-graph, incremental and streaming jobs over the same data.
"""

__version__ = "0.1.0"
