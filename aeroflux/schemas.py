"""Column names and types of the flight, event, message and statistics tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a raw on-time flight record, in file order (the CSV header).
FLIGHT_FIELDS = [
    "FL_DATE", "UNIQUE_CARRIER", "AIRLINE_ID", "CARRIER", "FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN_AIRPORT_SEQ_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN",
    "DEST_AIRPORT_ID", "DEST_AIRPORT_SEQ_ID", "DEST_CITY_MARKET_ID", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON",
    "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED",
    "CANCELLATION_CODE", "DIVERTED", "DISTANCE",
]

# A CSV line needs at least this many fields to be a flight row; the last five
# (arrival delay onwards) may be missing.
MIN_FLIGHT_FIELDS = 22

# Clock columns: converted in the origin's zone, then in the destination's.
ORIGIN_CLOCKS = ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF"]
DEST_CLOCKS = ["WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]
CLOCKS = ORIGIN_CLOCKS + DEST_CLOCKS
# Clocks moved a day forward when they fall before the actual departure.
ROLLOVER_CLOCKS = ["WHEELS_OFF", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]

MEASURES = ["DEP_DELAY", "TAXI_OUT", "TAXI_IN", "ARR_DELAY", "DISTANCE"]
SEQ_IDS = ["ORIGIN_AIRPORT_SEQ_ID", "DEST_AIRPORT_SEQ_ID"]

_S, _L, _D, _TS, _DT = (T.StringType(), T.LongType(), T.DoubleType(),
                        T.TimestampType(), T.DateType())


def _type_of(name: str) -> T.DataType:
    if name == "FL_DATE":
        return _DT
    if name in SEQ_IDS:
        return _L
    if name in CLOCKS:
        return _TS
    if name in MEASURES:
        return _D
    return _S


# Corrected flight: the 27 typed fields plus coordinates and UTC offsets.
AIRPORT_FIELDS = [
    "DEP_AIRPORT_LAT", "DEP_AIRPORT_LON", "DEP_AIRPORT_TZOFFSET",
    "ARR_AIRPORT_LAT", "ARR_AIRPORT_LON", "ARR_AIRPORT_TZOFFSET",
]
CORRECTED_SCHEMA = T.StructType(
    [T.StructField(c, _type_of(c)) for c in FLIGHT_FIELDS]
    + [T.StructField(c, _D) for c in AIRPORT_FIELDS]
)
CORRECTED_FIELDS = CORRECTED_SCHEMA.fieldNames()

# Stored event table: corrected flight, event type and time, JSON payload.
EVENT_SCHEMA = T.StructType(
    CORRECTED_SCHEMA.fields
    + [T.StructField("EVENT_TYPE", _S), T.StructField("EVENT_TIME", _TS),
       T.StructField("EVENT_DATA", _S)]
)
EVENT_FIELDS = EVENT_SCHEMA.fieldNames()

EVENT_TYPES = ["departed", "wheelsoff", "arrived"]

# Fields not yet known at each event, hidden from it (arrived hides nothing).
HIDDEN_AT = {
    "departed": ["TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME",
                 "ARR_DELAY", "DISTANCE"],
    "wheelsoff": ["WHEELS_ON", "TAXI_IN", "ARR_TIME", "ARR_DELAY", "DISTANCE"],
    "arrived": [],
}

# Broker message as stored or streamed.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", _L),
    T.StructField("topic", _S),
    T.StructField("value", T.BinaryType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("event_time_stamp", _S),
])

# Per-airport delay statistics of one time window.
STATS_SCHEMA = T.StructType([
    T.StructField("AIRPORT", _S),
    T.StructField("WINDOW_START", _TS),
    T.StructField("WINDOW_END", _TS),
    T.StructField("AVG_ARR_DELAY", _D),
    T.StructField("AVG_DEP_DELAY", _D),
    T.StructField("NUM_FLIGHTS", _L),
    T.StructField("START_TIME", _TS),
    T.StructField("END_TIME", _TS),
])
STATS_FIELDS = STATS_SCHEMA.fieldNames()

# Timestamp text inside event payloads (UTC, second precision).
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
