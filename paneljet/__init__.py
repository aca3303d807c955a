"""paneljet: entity-by-month panel analytics on Apache Spark.

The library cleans and aligns periodic dose counts, weekly sensor readings and
event records on a shared monthly calendar; derives lags, ratios, drop labels
and event-exposure windows; fills gaps from neighbouring, group and global
means; trains and cross-validates a stacked classifier with Spark MLlib; and
reports model metrics, tree-path attributions and association tests.

Every operator takes and returns Spark DataFrames and is parameterised by
column names, so the same plans run on a laptop session or a large cluster.

Layout:

* ``functions``  - column expressions (names, dates, IEEE arithmetic, rounding)
* ``sources``    - declared table schemas, CSV and workbook sources and sinks
* ``operators``  - DataFrame -> DataFrame building blocks (windows, joins, ...)
* ``plans``      - the domain plans built from operators (doses, weather, panel)
* ``models``     - feature matrices, splits, MLlib learners, stacking, metrics
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``jobs``       - entry points of the form ``job(spark, data_dir)``
"""

__version__ = "0.1.0"
