"""Column lists and schemas of the listing warehouse.

A *listing* is one flat row of the feed with fifteen fields.  The history adds
three validity columns.  The star keeps seven event columns in ``dim_event``
and seven venue columns in ``dim_venue``.
"""

from pyspark.sql import types as T

# The fifteen listing fields, in the order the CSV snapshot and staging use.
LISTING_COLUMNS = [
    "id", "name", "url", "date", "time", "timezone", "datetime",
    "venue", "city", "country", "postal_code", "latitude", "longitude",
    "address", "promotor_id",
]
KEY = "id"
# The fourteen non-key columns the merge compares.
TRACKED_COLUMNS = LISTING_COLUMNS[1:]
EVENT_COLUMNS = ["id", "name", "url", "date", "time", "timezone", "datetime"]
VENUE_COLUMNS = ["venue", "city", "country", "postal_code", "latitude",
                 "longitude", "address"]
VALIDITY_COLUMNS = ["effective_start_date", "effective_end_date", "is_current"]
HISTORY_COLUMNS = LISTING_COLUMNS + VALIDITY_COLUMNS

_TYPES = {
    "date": T.DateType(),
    "datetime": T.TimestampType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
}

LISTING_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in LISTING_COLUMNS])

LISTING_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])


def history_schema(listing: T.StructType = LISTING_SCHEMA) -> T.StructType:
    """The listing schema extended by the three validity columns."""
    return T.StructType(list(listing.fields) + [
        T.StructField("effective_start_date", T.TimestampType(), True),
        T.StructField("effective_end_date", T.TimestampType(), True),
        T.StructField("is_current", T.BooleanType(), True),
    ])


HISTORY_SCHEMA = history_schema()

# Raw JSON result page.  Leaves are read as text and typed later, because
# from_json turns a quoted number into NULL for a numeric field.
_VENUE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("postalCode", T.StringType()),
    T.StructField("city", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("country", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("countryCode", T.StringType())])),
    T.StructField("address", T.StructType([T.StructField("line1", T.StringType())])),
    T.StructField("location", T.StructType([
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType())])),
])
_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("dates", T.StructType([
        T.StructField("timeZone", T.StringType()),
        T.StructField("start", T.StructType([
            T.StructField("localDate", T.StringType()),
            T.StructField("localTime", T.StringType()),
            T.StructField("dateTime", T.StringType())])),
    ])),
    T.StructField("promoter", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("_embedded", T.StructType([
        T.StructField("venues", T.ArrayType(_VENUE))])),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("_embedded", T.StructType([
        T.StructField("events", T.ArrayType(_RECORD))])),
])
