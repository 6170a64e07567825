"""driftcast: track many growing counts and predict when each reaches its target, on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators and ``Column -> Column``
functions, plus jobs that compose them over stored tables:

* ``functions``  - column expressions: date arithmetic, date parsing, page and feed text extraction.
* ``operators``  - series operators (resampling, interpolation, lags, rolling means, forecasts),
  relational helpers (dedup, merge, ordinals, sorts) and data-quality checks.
* ``sources``    - readers and writers for tables, delimited history files and exports.
* ``plans``      - the jobs a data team runs: forecast, report, ingest, load, validate, backtest.
* ``streaming``  - incremental forms of the ingest, registry and forecast jobs.
"""

__version__ = "0.1.0"
