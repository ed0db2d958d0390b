"""visitflow: web-analytics ETL and reporting on Apache Spark.

The library cleans raw visit (session) and on-site event (hit) exports,
labels conversions and organic traffic, merges daily JSON drop files into
curated warehouse tables, and reports campaign performance. Every step is a
DataFrame-to-DataFrame function; input and output stay at the edges.
"""

__version__ = "0.1.0"
