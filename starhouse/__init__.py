"""starhouse: a star-schema warehouse for football transfer data, built on Spark DataFrames.

The library ingests and validates the raw scraper tables, builds dimensions and facts with
deterministic keys, writes them as CSV, Parquet and Avro, declares them as catalog tables, and
answers the ranking, peer-comparison, money-flow and data-quality questions asked of them.

Layout:

* ``sources``    reading raw tables, file formats, the catalog and partition-replacing writes
* ``functions``  column expressions (text matching, lenient parsing) and dense key assignment
* ``operators``  generic DataFrame operators (top-k, rank, group statistics, graph, quality checks)
* ``plans``      the warehouse jobs and analytic queries, one function per question
* ``streaming``  Structured Streaming versions of the incremental aggregates
"""

__version__ = "0.1.0"
