"""clickwise: Spark-native analytics for advertising event logs.

Ad events (one view or click of a banner) arrive as tab-separated text from
Kafka or dropped files, are parsed into a typed, day-partitioned Parquet lake,
and are summarised into engagement, reach and audience reports.  Every job is
a plain DataFrame program so that Catalyst plans it and the same functions
serve batch runs and Structured Streaming.
"""

__version__ = "0.1.0"
