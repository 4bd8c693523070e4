"""The data model shared by all jobs: message schema, key columns and domain constants."""

MESSAGE_SCHEMA = """
    snapshot_ts BIGINT,
    station_uri STRING,
    payload STRUCT<
        uri: STRING,
        time: BIGINT,
        stops: ARRAY<STRUCT<
            uri: STRING,
            routes: ARRAY<STRUCT<
                uri: STRING,
                name: STRING,
                stop_times: ARRAY<STRUCT<departure_timestamp: BIGINT, shape: STRING>>
            >>
        >>
    >
"""

# Key columns for a topic record, a station-route pair (one series of departures), a platform,
# a single departure, and a listing (one occurrence of a departure in a snapshot).
RECORD_KEY = ("partition_id", "msg_offset")
PAIR_KEY = ("station_uri", "route_uri")
PLATFORM_KEY = (*PAIR_KEY, "stop_uri")
DEPARTURE_KEY = (*PLATFORM_KEY, "dep_ts", "shape")
LISTING_KEY = ("station_uri", "snapshot_ts", "stop_uri", "route_uri", "dep_ts", "shape")

# Route URI suffixes that identify the mode of transport.
SUBWAY_SUFFIXES = ("_subway",)
SURFACE_SUFFIXES = ("_bus", "_streetcar")

LOCAL_ZONE = "America/Toronto"

# Number of preceding headways used for rolling statistics.
ROLLING_WINDOW_SIZE = 10

# A headway more than this many standard deviations from its mean is an anomaly.
ANOMALY_Z = 3

# Waits longer than this are treated as line closures rather than service gaps.
CLOSURE_SEC = 10800
