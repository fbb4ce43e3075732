"""eventmap: located, time-stamped news events on Spark.

Daily export files are box-filtered, converted to typed point features and
stored as Parquet partitioned by load, day and Z-order cell.  The stored
features answer spatial queries (buffers, boxes, radius and nearest-feature
searches) from DataFrames or SQL, and Structured Streaming carries text and
feature topics with restartable state.

Sub-packages:

* ``functions`` - column expressions (geometry, field parsing, tokens, codecs)
  and their SQL registration.
* ``sources``   - export files, the feature store and message topics.
* ``operators`` - DataFrame-to-DataFrame jobs (conversion, ingest, spatial
  joins, profiles, word counts).
* ``streaming`` - Structured Streaming jobs over topics and folders.
* ``plans``     - ready-made jobs over a folder of tables, one per query.
"""

__version__ = "0.1.0"
