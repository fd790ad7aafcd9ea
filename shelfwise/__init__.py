"""shelfwise: Spark-native feature engineering and model selection for a product
catalogue and its customer reviews.

The package is organised by layer:

* ``sources``   - declared table schemas, readers and report/table writers;
* ``functions`` - ``Column -> Column`` helpers built from Spark SQL expressions;
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (profiling, nested
  flattening, relationship aggregates, imputation, sketches, encoding, text,
  regression, validation, deduplication);
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)`` that
  reads the tables it needs and returns its result as a DataFrame;
* ``streaming`` - incremental versions of the review jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
