"""clicklens: click-stream and log analytics as Spark DataFrame jobs.

Layout:
    sources    readers and writers (declared-schema tables, text, XML rows,
               sequence files, JDBC, partitioned sinks, task result store)
    functions  column-level helpers built from Spark built-in expressions
    operators  DataFrame -> DataFrame building blocks (sessions, pages,
               products, skew-aware joins, words, traffic, cells, ads, logs)
    plans      named queries over a folder of tables: (spark, root, **params)
    streaming  Structured Streaming jobs over the ad-click feed and text lines
"""

__version__ = "0.1.0"
