"""Order analytics, constraint-checked table maintenance and change-history replay on Spark.

The package is a set of functions from DataFrames to DataFrames, grouped as:

* ``sources``    - declared table schemas, typed reads, table creation, snapshot export and restore.
* ``functions``  - column expressions: keyed random draws, rounding rules, money and time helpers.
* ``operators``  - reusable relational building blocks: constraint checks, mutations, exact sampling,
  dense key assignment, series generation and change replay.
* ``plans``      - the shop's reports, generators, maintenance and load jobs, recovery planning,
  monitoring and table layout, each runnable against a folder of Parquet tables.
* ``streaming``  - Structured Streaming jobs: change archiving, a replicated table copy, sign-up merges,
  log parsing and windowed rates.
"""

__version__ = "0.1.0"
