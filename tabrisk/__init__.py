"""tabrisk: risk modelling on large tables with a rare binary outcome, on Spark.

The package profiles, validates and cleans a patient table, encodes and scales
its features, splits and rebalances it reproducibly, trains and tunes
classifiers with MLlib, evaluates them, and scores, tiers and ranks records in
batch or as a stream.  Every operator takes and returns DataFrames (or
Columns), so Catalyst plans the work and nothing large passes through the
driver.

Layout:

* ``functions``  Column expressions (hashing, parsing, risk extraction, tiers).
* ``sources``    Readers and sinks (Parquet tables, CSV exports, JSON bodies).
* ``operators``  DataFrame operators (cleaning, profiling, features, sampling,
                 metrics, ranking, neighbours, statistics, requests).
* ``models``     MLlib estimators and pipelines, tuning, persistence.
* ``plans``      End-to-end jobs over a folder of tables, one per report.
* ``streaming``  Structured Streaming jobs for arriving requests.
"""

__version__ = "0.1.0"
