"""modelrank: Spark-native model comparison, profiling and bus-log sessionization.

The package turns raw tables and vehicle-position logs into ranked comparisons of
``pyspark.ml`` models.  Every table operator is a plain function from DataFrame to
DataFrame built on the DataFrame API, so Catalyst plans it and the work runs on the
cluster; only bounded results (statistics, vocabularies, scores) reach the driver.

Sub-packages:

* ``sources``   -- reading and writing tables, raw logs, CSV, text and saved models
* ``functions`` -- column expressions: field splitting, time parsing, hash buckets
* ``operators`` -- table operators: log cleaning, sessions, profiling, features,
  evaluation and model candidates
* ``plans``     -- end-to-end jobs that read named tables from a data folder
* ``streaming`` -- the continuous and daily-merge versions of the stop-visit job
"""

__version__ = "0.1.0"
