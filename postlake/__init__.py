"""postlake: Spark jobs for archives of social-media posts.

The library reads JSON-lines archives of posts (one file per minute), turns
complete posts into a day-partitioned document collection, searches it by words
and start day, summarises who reposted whom, and keeps derived tables (postings,
key-value snapshots, reports) current in batch or streaming jobs.

Subpackages:

* ``functions``: column expressions (time, tokens, JSON, typed record access).
* ``sources``: archive files and named tables.
* ``operators``: DataFrame-to-DataFrame steps (records, aggregates, search,
  graph, reports, sketches, quality checks, language model).
* ``sinks``: writing and versioning tables (document collection, snapshots).
* ``plans``: jobs binding operators to a data folder.
* ``streaming``: Structured Streaming versions of the ingest and upkeep jobs.
"""

__version__ = "0.1.0"
