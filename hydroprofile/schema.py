"""Column names, table schemas and analysis constants."""

ID = "obs_id"
PLATFORM = "platform_number"
TIME = "time"
LATITUDE = "latitude"
LONGITUDE = "longitude"
PRESSURE = "pres_adjusted"
TEMPERATURE = "temp_adjusted"

MESSAGE_ID = "message_id"
SENT_AT = "sent_at"

BAND = "depth_range"
DEPTH = "depth_approx"
MONTH = "year_month"
LABEL = "label"
SPLIT = "split"

MEASURES = (LATITUDE, LONGITUDE, PRESSURE, TEMPERATURE)
CORE = (TIME, *MEASURES)

# Composite key that identifies a vertical profile.
PROFILE = (TIME, LATITUDE, LONGITUDE)

# Quality flag columns and the values that mark a good reading.
FLAGS = ("pres_adjusted_qc", "temp_adjusted_qc")
GOOD_FLAGS = ("1",)

# Depth band labels from shallow to deep, and their pressure boundaries in dbar.
BAND_LABELS = (
    "Surface (<100)",
    "Mid (100-500)",
    "Deep (500-1000)",
    "Very Deep (>1000)",
)
BAND_EDGES = (100, 500, 1000)

# Model feature columns, in feature vector order.
REGRESSION_FEATURES = (LATITUDE, LONGITUDE, PRESSURE)
CLASSIFICATION_FEATURES = (*REGRESSION_FEATURES, DEPTH)

# Default seed for all random operations, and default training split fraction.
SEED = 42
TRAIN_FRACTION = 0.7

_RAW_COLUMNS = ", ".join(f"{name} string" for name in (*CORE, *FLAGS))
ARCHIVE_SCHEMA = f"{ID} bigint, {_RAW_COLUMNS}"
FEED_SCHEMA = (
    f"{MESSAGE_ID} bigint, {ID} bigint, {SENT_AT} timestamp_ntz, {_RAW_COLUMNS}"
)
CLEAN_SCHEMA = ", ".join([f"{TIME} string", *(f"{name} double" for name in MEASURES)])

_SHORT_NAMES = {PRESSURE: "pres", TEMPERATURE: "temp", DEPTH: "depth"}


def prefixed(prefix: str, column: str) -> str:
    """Build a derived column name, such as ``avg_temp`` or ``z_latitude``."""
    return f"{prefix}_{_SHORT_NAMES.get(column, column)}"
