"""Declared schemas and the fixed value domains of the trip logs."""

from pyspark.sql import types as T

# Transport modes that a plan can carry, and display ranks of a plan list.
MODES = list(range(1, 12))
RANKS = list(range(7))
# Classes predicted by the recommender: 0 means "no click", 1..11 are modes.
CLASSES = list(range(12))
# Anonymous user id used where a profile row is needed for null pid.
ANONYMOUS_PID = -1
N_PROFILE_ATTRIBUTES = 66

QUERIES = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("pid", T.LongType()),
    T.StructField("req_time", T.TimestampNTZType()),
    T.StructField("o", T.StringType()),
    T.StructField("d", T.StringType()),
])

PLANS = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("plan_time", T.TimestampNTZType()),
    T.StructField("plans", T.StringType()),
])

CHOICES = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("click_mode", T.IntegerType()),
])

PROFILE_COLUMNS = [f"p{i}" for i in range(N_PROFILE_ATTRIBUTES)]

PROFILES = T.StructType(
    [T.StructField("pid", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in PROFILE_COLUMNS]
)

SIDE_DOCUMENTS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("doc", T.StringType()),
])

# One element of a plan list as written in the JSON text.  Fields are read as
# text so that quoted numbers and empty prices survive parsing; they are cast
# to integers afterwards.
PLAN_ELEMENT_JSON = "struct<distance:string,price:string,eta:string,transport_mode:string>"
