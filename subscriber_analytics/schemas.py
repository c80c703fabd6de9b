"""Declared schemas of the seven input tables and of the raw billing feed.

Reading with a declared schema keeps types fixed whatever the files hold and
lets streaming sources start without inference.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(17, 2)

OFFERS = StructType([
    StructField("offer_id", LongType()),
    StructField("description", StringType()),
    StructField("list_price", MONEY),
    StructField("launched_on", DateType()),
])

SUBSCRIBERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("sex", StringType()),
    StructField("province", StringType()),
    StructField("country", StringType()),
    StructField("signup_date", DateType()),
])

INVOICES = StructType([
    StructField("customer_id", LongType()),
    StructField("offer_id", LongType()),
    StructField("amount", MONEY),
    StructField("invoice_date", DateType()),
])

# The billing batch as delivered: every business field is text.
INVOICE_FEED = StructType([
    StructField("record_id", LongType()),
    StructField("source_file", StringType()),
    StructField("customer_id", StringType()),
    StructField("offer_id", StringType()),
    StructField("amount", StringType()),
    StructField("invoice_date", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

USAGE_DAILY = StructType([
    StructField("customer_id", LongType()),
    StructField("line_id", StringType()),
    StructField("usage_date", DateType()),
    StructField("data_mb", LongType()),
    StructField("sms", LongType()),
    StructField("mobile_min", LongType()),
    StructField("landline_min", LongType()),
    StructField("received_at", TimestampNTZType()),
])

SUBSCRIBER_CHANGES = StructType([
    StructField("change_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("op", StringType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("sex", StringType()),
    StructField("province", StringType()),
    StructField("country", StringType()),
])

ACQUIRED_SUBSCRIBERS = StructType([
    StructField("acquired_id", LongType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("sex", StringType()),
    StructField("province", StringType()),
    StructField("joined_on", DateType()),
])

TABLE_SCHEMAS = {
    "offers": OFFERS,
    "subscribers": SUBSCRIBERS,
    "invoices": INVOICES,
    "invoice_feed": INVOICE_FEED,
    "usage_daily": USAGE_DAILY,
    "subscriber_changes": SUBSCRIBER_CHANGES,
    "acquired_subscribers": ACQUIRED_SUBSCRIBERS,
}

USAGE_MEASURES = ("data_mb", "sms", "mobile_min", "landline_min")
SUBSCRIBER_ATTRIBUTES = ("name", "age", "sex", "province", "country")
