"""Water-network analytics on Spark.

Cleans and joins meter readings, fault reports, census population and
borough areas into zone- and account-grain master tables; segments them with
k-means, flags outliers with an isolation forest, estimates expected
consumption by least squares, and turns the results into risk levels,
rankings, dashboard metrics and stored analysis runs.

Sub-packages:

* ``sources``   - declared schemas, readers and writers for the stored tables
* ``functions`` - column expressions (zone-name keys, local time, display text, risk rule)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that read a data folder and return a result
* ``streaming`` - Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
