"""pairloom: keyed-data and text transformations expressed as Spark DataFrame plans.

Every operator is a plain function from DataFrame(s) to a DataFrame, so it composes with
``df.transform`` and leaves physical planning (pushdown, pruning, partial aggregation,
join strategy, adaptive re-planning) to Catalyst.

Subpackages:

- ``sources``: driver-side collections, line-oriented text files and Parquet tables.
- ``functions``: column expressions (single-space split, text templates, token cleanup).
- ``operators``: map/filter/flat-map, grouping, reducing, sorting, joins, cogroup, caching,
  sinks, user-function surface, sketches, graph and learning jobs.
- ``plans``: the named jobs over the school, text and number tables.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
