"""logloom: web-log analytics and table loading on Apache Spark.

The package turns raw access logs into clean, partitioned tables, reports
unique visitors, top pages and traffic shares, analyses database-profiler
records, and loads, updates and compacts tables across text, Avro, Parquet,
ORC, JDBC and keyed targets -- all as DataFrame, Spark SQL and Structured
Streaming jobs.

Layout:
    sources/    readers for raw lines, delimited exports and stores
    functions/  column expressions (URL cleaning, time parsing, lock maths)
    operators/  DataFrame -> DataFrame transforms (parse, prepare, aggregate)
    sinks/      writers and table maintenance (partitioned, bucketed, keyed, JDBC)
    plans/      end-to-end jobs over a folder of source tables
    streaming/  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
