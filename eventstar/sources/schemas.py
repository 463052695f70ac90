"""Declared schemas of the four delivered sources.

Ids arrive as BIGINT and the build turns them into text; times are epoch
milliseconds; ``ingested_at`` is the time of the daily load that delivered a row.
"""

from pyspark.sql import types as T

RSVP = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("when", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.IntegerType()),
])

MEMBERSHIP = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("joined", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("rsvp_limit", T.IntegerType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rsvps", T.ArrayType(RSVP)),
    T.StructField("ingested_at", T.TimestampType()),
])

GROUPS = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("created", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("hometown", T.StringType()),
    T.StructField("memberships", T.ArrayType(MEMBERSHIP)),
    T.StructField("ingested_at", T.TimestampType()),
])

VENUES = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SOURCE_SCHEMAS = {
    "events_raw": EVENTS,
    "groups_raw": GROUPS,
    "users_raw": USERS,
    "venues_raw": VENUES,
    "pages": PAGES,
    "documents": DOCUMENTS,
}
