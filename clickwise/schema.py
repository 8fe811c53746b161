"""Field layout of one ad event.

An event travels as 25 tab-separated positions with no header, quoting or
escaping.  The list below gives, in wire order, each position's column name and
Spark type.  The lake stores the same 25 columns plus the UTC (or chosen time
zone) day of ``time_log`` as ``year``, ``month`` and ``day``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire positions 0..24 of an ad event, in order, with their stored types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("time_log", T.LongType()),
    ("ip", T.StringType()),
    ("user_agent", T.StringType()),
    ("guid_time", T.StringType()),
    ("banner_id", T.StringType()),
    ("view_count", T.IntegerType()),
    ("guid", T.StringType()),
    ("domain", T.StringType()),
    ("tp", T.LongType()),
    ("cov", T.LongType()),
    ("zone_id", T.LongType()),
    ("campaign", T.StringType()),
    ("channel_id", T.LongType()),
    ("guid_is_new", T.LongType()),
    ("referer", T.StringType()),
    ("location", T.IntegerType()),
    ("transaction_id", T.StringType()),
    ("lsn", T.IntegerType()),
    ("item_info", T.IntegerType()),
    ("tpn", T.IntegerType()),
    ("rid", T.StringType()),
    ("sspz", T.LongType()),
    ("adc_cpa", T.StringType()),
    ("pgl", T.IntegerType()),
    ("dl", T.IntegerType()),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
PARTITION_COLUMNS: list[str] = ["year", "month", "day"]
LAKE_COLUMNS: list[str] = EVENT_COLUMNS + PARTITION_COLUMNS

# Numeric positions: their text is read leniently (see functions.numbers).
NUMERIC_POSITIONS: list[int] = [
    i for i, (_, dtype) in enumerate(EVENT_FIELDS) if not isinstance(dtype, T.StringType)
]

# A header line, as some dropped files carry it: the column names joined by tabs.
HEADER_LINE: str = "\t".join(EVENT_COLUMNS)

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
LAKE_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS]
)

# Raw Kafka record as delivered by the Kafka source (and as kept in archives).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)
MESSAGE_ID: list[str] = ["topic", "kafka_partition", "kafka_offset"]

# One line of a dropped text file.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
