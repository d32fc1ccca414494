"""Schemas of the tables that the library reads, and the names of their id columns.

An *enrollment* (a case) belongs to a program and has *events* (visits). An event belongs to a stage
and holds one string *value* per *element* (field). An event is *live* when ``deleted`` is false, not
null. A *stamp* is a ``lastupdated`` timestamp. All timestamps are timezone-naive.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

PROGRAM = "programid"
STAGE = "programstageid"
ELEMENT = "dataelementid"
ENROLLMENT = "programinstanceid"
EVENT = "programstageinstanceid"
VALUE_KEY = [EVENT, ELEMENT]

# The author recorded on every value that a rule computes.
RULE_AUTHOR = "auto-generated"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns with their SQL types, and its primary key.

    An ``optional`` table reads as empty until something is written to it. Jobs range-partition a large table by the
    first column of ``filed_by``, which is never null, so that a lookup by any of those columns skips most other data.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: bool = False
    filed_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def twin(self, name: str, **overrides) -> "Table":
        """Return an optional, initially empty table with the same schema."""
        return replace(self, name=name, optional=True, **overrides)


PROGRAMS = Table("programs", {PROGRAM: "bigint", "uid": "string"}, (PROGRAM,))
STAGES = Table("programstage", {STAGE: "bigint", "uid": "string"}, (STAGE,))
ELEMENTS = Table("dataelement", {ELEMENT: "bigint", "code": "string"}, (ELEMENT,))
ENROLLMENTS = Table(
    "programinstance", {ENROLLMENT: "bigint", PROGRAM: "bigint"}, (ENROLLMENT,)
)
EVENTS = Table(
    "programstageinstance",
    {
        EVENT: "bigint",
        ENROLLMENT: "bigint",
        STAGE: "bigint",
        "executiondate": "timestamp_ntz",
        "created": "timestamp_ntz",
        "lastupdated": "timestamp_ntz",
        "deleted": "boolean",
    },
    (EVENT,),
    filed_by=(ENROLLMENT, EVENT, "lastupdated"),
)
# Exports may repeat a row; rows with the same key are exact duplicates. Partitioned by the event's enrollment.
VALUES = Table(
    "trackedentitydatavalue",
    {
        EVENT: "bigint",
        ELEMENT: "bigint",
        "value": "string",
        "flag": "boolean",
        "storedby": "string",
        "created": "timestamp_ntz",
        "lastupdated": "timestamp_ntz",
    },
    (EVENT, ELEMENT),
    filed_by=(ENROLLMENT, EVENT),
)
TRACKER_TABLES = (PROGRAMS, STAGES, ELEMENTS, ENROLLMENTS, EVENTS, VALUES)

# Change feed rows can be duplicated and arrive out of order; ``changeid`` defines the order in which they apply.
EVENT_FEED = Table(
    "event_feed",
    {"changeid": "bigint", "received": "timestamp_ntz", **EVENTS.columns},
    ("changeid",),
)
VALUE_FEED = Table(
    "value_feed",
    {
        "changeid": "bigint",
        "received": "timestamp_ntz",
        "op": "string",
        EVENT: "bigint",
        ELEMENT: "bigint",
        "value": "string",
        "storedby": "string",
        "created": "timestamp_ntz",
        "lastupdated": "timestamp_ntz",
    },
    ("changeid",),
)

RUN_LOG = Table(
    "rule_executions", {"id": "bigint", "executiondate": "timestamp_ntz"}, optional=True
)
RUN_MARKERS = Table(
    "run_settings", {"name": "string", "value": "string"}, optional=True
)
