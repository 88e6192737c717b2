"""Star-schema loading and reporting on Spark.

Subpackages:

- ``functions``: column expressions that clean raw text cells (NA tokens, edge white
  space, tolerant integers, money, day-first dates, code normalisation).
- ``sources``: table and CSV readers and writers.
- ``operators``: reusable relational building blocks (hierarchy expansion, first-wins
  deduplication, dense surrogate keys, member upserts, saved-filter matching).
- ``plans``: the finance ledger load, the shop sales load, the finance report and the
  analyses built on them. Every public plan function takes DataFrames (or a data folder)
  and returns DataFrames; nothing is collected to the driver.
- ``streaming``: file-stream variants of the loads, restartable through checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
