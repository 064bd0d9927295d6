"""dimforge: dimensional ETL and analytics on Spark.

Raw song metadata, activity logs, arrival records and their reference files are
read with declared schemas, cleaned with native column expressions, shaped into
star and snowflake schemas and keyed lookup tables, loaded under explicit
conflict rules (append, replace, insert-if-absent, upsert, incremental) and
checked for data quality.  Everything is expressed with the DataFrame, SQL and
Structured Streaming APIs so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
