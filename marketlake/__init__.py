"""marketlake: a Spark-native market-data lake and warehouse.

Price bars for stocks, currency pairs and indices are collected through a
pluggable provider, landed in a day-partitioned CSV lake, and loaded into a
Parquet star schema (a date dimension, an instrument dimension and a fact
table partitioned by instrument type and day).  On top of the lake the
package offers bar rollups, return series and data-quality audits.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can prune columns, push filters into the
scan and plan the shuffles.  I/O sits at the edges (``sources``, ``sinks``);
end-to-end jobs live in ``plans``; streaming variants in ``streaming``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
