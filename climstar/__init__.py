"""climstar: a Spark-native warehouse for monthly land temperature series.

The package loads city, country and global temperature readings incrementally,
cleans them, builds a star schema with stable surrogate keys, appends it to a
warehouse and answers climate questions over it.  All data work is expressed
with the DataFrame API so that Catalyst and adaptive query execution choose the
physical plan.

Layout:

* ``sources``    readers and writers (Parquet tables, CSV, JDBC, landing areas)
* ``functions``  column expressions (exact means, signed coordinates, parsing)
* ``operators``  reusable table operators (imputation, dense keys, series, pairs)
* ``plans``      jobs built from operators (cleaning, star schema, reports, ...)
* ``streaming``  Structured Streaming forms of the feed jobs
* ``jobs``       one function per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
