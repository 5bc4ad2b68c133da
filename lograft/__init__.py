"""lograft: web-log, geolocation, text and record analytics on Spark DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the scans
and plans the shuffles.  The packages are:

* ``functions`` - column expressions (log-line parsing, time columns, IPv4
  arithmetic, tokenizers, CSV and money parsing);
* ``sources``   - readers and writers for raw line files, delimited files,
  keyed JSON lines and staged tables;
* ``operators`` - the reusable table operations (joins, aggregations, top-k,
  geolocation, sketches, user-function hooks);
* ``streaming`` - Structured Streaming and incremental (file-ledger) jobs;
* ``plans``     - the named reports, each a function of ``(spark, base_dir)``
  that reads the raw tables under ``base_dir`` and returns a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
