"""Input schemas, code lists and table definitions for the incident database."""

from tablewright.sources.database import Table
from tablewright.sources.ledger import Ledger

# Maps each sky condition to its id.
SKY_CONDITIONS = {"No Cloud": 1, "Some Cloud": 2, "Overcast": 3}

# Maps each reported flight phase to the coarser phase that is stored.
FLIGHT_PHASES = {
    "Take-off run": "takeoff",
    "Climb": "takeoff",
    "Descent": "inflight",
    "Approach": "landing",
    "Landing Roll": "landing",
}
UNKNOWN_PHASE = "unknown"

# Allowed values of pilot_warned_flag.
WARNING_FLAGS = ("Y", "N")

# Lowercase airline name that identifies the flights to purge.
MILITARY = "military"

MAX_TEXT_LENGTH = 255

# Export columns used by the load, followed by the pass-through columns.
LOADED_COLUMNS = (
    "rid",
    "aircraft",
    "airport",
    "flight_date",
    "airline",
    "origin",
    "flight_phase",
    "sky_conditions",
    "pilot_warned_flag",
    "altitude_ft",
)
OTHER_COLUMNS = ("speed_kt", "wildlife_size", "damage", "remarks")
LENGTH_LIMITED_COLUMNS = ("airline", "aircraft", "altitude_ft")
EXPORT_SCHEMA = "line_no bigint, " + ", ".join(
    f"{c} string" for c in LOADED_COLUMNS + OTHER_COLUMNS
)

REQUEST_SCHEMA = """
    seq bigint, requested_at timestamp_ntz, aircraft string, airport string, flight_year bigint,
    flight_month bigint, flight_day bigint, airline string, origin string, flight_phase string,
    sky_conditions string, pilot_warned_flag string, altitude_ft string
"""
REQUIRED_ARGUMENTS = (
    "aircraft",
    "airport",
    "airline",
    "origin",
    "sky_conditions",
    "altitude_ft",
)

CONDITIONS = Table(
    "conditions",
    "condition_id bigint not null, condition_name string not null, explanation string",
    key=("condition_id",),
)
AIRPORTS = Table(
    "airports",
    """airport_id bigint not null, airport_name string not null, state string not null,
    airport_code string""",
    key=("airport_id",),
)
# request_seq identifies the request that added an incident, and is null for rows from the export.
INCIDENTS = Table(
    "incidents",
    """rid bigint not null, incident_date date, airport_id bigint not null,
    airline string not null, aircraft string not null, flight_phase string not null,
    altitude string not null, condition_id bigint not null, warning boolean not null,
    request_seq bigint""",
    key=("rid",),
    foreign_keys=(("airport_id", AIRPORTS), ("condition_id", CONDITIONS)),
)
STRIKE_REJECTS = Table(
    "strike_rejects", f"{EXPORT_SCHEMA}, reason string", key=("line_no",)
)
REQUEST_REJECTS = Table(
    "request_rejects", f"{REQUEST_SCHEMA}, reason string", key=("seq",)
)
# Tracks every processed request (added or rejected), even if its incident was later purged.
HANDLED_REQUESTS = Ledger.of("handled_requests", "seq")
ACCEPTED_REQUESTS = Table("accepted_requests", REQUEST_SCHEMA, key=("seq",))

TOP_AIRLINES = Table(
    "incident_top_airlines", "place bigint, airline string, num_incidents bigint"
)
BUSY_PHASES = Table("incident_busy_phases", "flight_phase string, num_incidents bigint")
PEAK_MONTH = Table("incident_peak_month", "month bigint, num_incidents bigint")
YEARLY_COUNTS = Table("incident_yearly_counts", "year bigint, num_incidents bigint")

DATA_TABLES = (CONDITIONS, AIRPORTS, INCIDENTS, STRIKE_REJECTS, REQUEST_REJECTS)
REPORT_TABLES = (TOP_AIRLINES, BUSY_PHASES, PEAK_MONTH, YEARLY_COUNTS)
