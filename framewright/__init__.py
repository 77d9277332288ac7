"""framewright: table preparation and regression analysis as Spark jobs.

The package turns the usual single-machine modelling workflow (acquire,
profile, clean, encode, split, scale, select features, fit, evaluate and
summarise for charts) into DataFrame-to-DataFrame functions that run on a
Spark cluster.  Anything that learns from data is split into a *fit* step,
a Spark aggregate that returns a small model whose size depends only on the
number of columns, levels or landmarks, and a *transform* step made of
native column expressions.

Subpackages
-----------
``sources``    reading and writing tables (Parquet, CSV, JDBC, cached extracts,
               seeded synthetic tables)
``functions``  column-expression helpers (quoting, safe ratios, hashing,
               number parsing, the inverse normal CDF)
``operators``  reusable operators: cleaning, profiling, quantiles, splits,
               encoders, scalers, linear models, feature selection, metrics,
               table-wide ranking and chart summaries
``plans``      end-to-end jobs over the property register, the subscriber
               tables and the restaurant bills, and single-step jobs that
               run one operator alone, each a function of ``(spark, data_dir)``
``streaming``  the incremental sold-homes extract on Structured Streaming
"""

__version__ = "0.1.0"
