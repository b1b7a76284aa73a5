"""tidyload: load messy records into clean tables with Spark.

The library is a set of plain functions from DataFrames to DataFrames.
Bad data never raises: it becomes a value in an error column and, later, a
row of the dead-letter table.  Bugs in the job itself (a missing column, a
broken expression) still raise, because Spark fails the plan.

Subpackages:

* ``functions``  - column expressions: field checks, idempotency keys,
  failure classes, JSON member and character decoding helpers.
* ``sources``    - table readers, reader choice by source name, partner
  file decoding, line splitting, CSV and JSON-lines parsing.
* ``operators``  - validate, normalize, rules, latest version, upsert,
  dead letters, replay, checkpoints, reconciliation, profiling.
* ``plans``      - whole jobs over a folder of input tables.
* ``streaming``  - the same jobs as restartable Structured Streaming runs.
"""

__version__ = "0.1.0"
