"""lexiflow: exact term-frequency reports over large text collections on Spark.

The library turns a catalog of text files and their delivered lines into word
counts and deterministic top-k rankings, per file, per group and for the whole
corpus.  Every step is a DataFrame transformation, so Spark plans, partitions
and scales the work.

Layout:

* ``functions`` - column expressions (case folding, token rules, rank order).
* ``sources``   - typed readers for the catalog tables, folders of text files,
  saved word/count lists, and the tab-separated sinks.
* ``operators`` - DataFrame-to-DataFrame steps (selection of current files,
  line staging, tokenizing, filtering, counting, ranking, sketches, similarity).
* ``plans``     - the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
