"""streamlens: event and text analytics as composable Spark DataFrame operators.

The same operators serve stored tables (batch) and Structured Streaming.
Subpackages:

* ``sources``   - readers for the line, transaction and lookup tables (batch and stream)
* ``functions`` - column expressions: tokenizing, integer validation, name folding, reports
* ``operators`` - DataFrame -> DataFrame building blocks (windows, ranking, ordered scans, lookups)
* ``plans``     - ready-made batch jobs over a folder of tables, one function per job
* ``streaming`` - restartable streaming jobs and exactly-once sinks
* ``session``   - shipping this package to the executors that run its Python

``python -m streamlens`` lists the batch jobs and runs one over a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
