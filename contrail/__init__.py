"""contrail: Spark-native cleaning, profiling, feature selection and forest
training for airline on-time data, plus data-quality, feed and streaming jobs
around it.

Every operator takes and returns DataFrames; the ``plans`` package composes
them into the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
