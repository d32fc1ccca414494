"""Build small tracker exports. All records are synthetic test data."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caseloom import schema
from caseloom.schema import Table
from caseloom.sources.parquet import file_name

INDIVIDUAL, GROUP = 1, 2
INTAKE = 1
CONSULTATION = 2
CLOSURE = 3
GROUP_SESSION = 4
GROUP_CLOSURE = 5
STAGE_UIDS = ["FirstVisit1", "IndConsult1", "IndClosure1", "GrpSession1", "GrpClosure1"]
# Element n has the code TK_MHn, and element 200 + n the code TK_GRn.
UNCODED_ELEMENT = 300

ALL_TABLES = (
    *schema.TRACKER_TABLES,
    schema.EVENT_FEED,
    schema.VALUE_FEED,
    schema.RUN_LOG,
    schema.RUN_MARKERS,
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(moment: str | None) -> datetime | None:
    """Parse a timestamp in 2024, such as ``at("01-31")`` or ``at("01-31 23:00")``."""
    return moment and datetime.fromisoformat(f"2024-{moment}")


def write_rows(path: Path, table: Table, rows: list[tuple]) -> None:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], arrow_schema
    )
    # Spark skips hidden files, so a running stream never reads a partially written file.
    temp_path = path.with_name(f".{path.name}")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(path)


class Records:
    """In-memory rows for each table, initialized with metadata only."""

    def __init__(self):
        self._rows: dict[str, list[tuple]] = defaultdict(list)
        self[schema.PROGRAMS].extend(
            [(INDIVIDUAL, "IndivCare01"), (GROUP, "GroupCare01")]
        )
        self[schema.STAGES].extend(enumerate(STAGE_UIDS, start=1))
        self[schema.ELEMENTS].extend(
            (number, f"TK_MH{number}") for number in range(1, 101)
        )
        self[schema.ELEMENTS].extend(
            (200 + number, f"TK_GR{number}") for number in range(1, 6)
        )
        self[schema.ELEMENTS].append((UNCODED_ELEMENT, None))

    def __getitem__(self, table: Table) -> list[tuple]:
        return self._rows[table.name]

    def visit(
        self,
        event_id: int,
        stage_id: int,
        event_date: str | None,
        values: dict[int, str | None] | None = None,
        *,
        case: int = 1,
        stamp: str | None = None,
        deleted: bool | None = False,
    ) -> "Records":
        """Add an individual care event and its values, last updated at ``stamp`` (default: ``event_date``)."""
        if (case, INDIVIDUAL) not in self[schema.ENROLLMENTS]:
            self[schema.ENROLLMENTS].append((case, INDIVIDUAL))
        created_at = at(event_date)
        updated_at = at(stamp or event_date)
        self[schema.EVENTS].append(
            (event_id, case, stage_id, created_at, created_at, updated_at, deleted)
        )
        for element_id, text in (values or {}).items():
            self[schema.VALUES].append(
                (event_id, element_id, text, True, "nurse", created_at, updated_at)
            )
        return self

    def export(self, base_dir: Path, without: tuple[Table, ...] = ()) -> str:
        """Write the tables into ``base_dir / "export"`` and return that path."""
        for table in ALL_TABLES:
            if table not in without:
                write_rows(base_dir / "export" / file_name(table), table, self[table])
        return str(base_dir / "export")


def make_example_case() -> Records:
    """Build one complete case that is small enough to verify by hand."""
    return (
        Records()
        .visit(10, INTAKE, "01-01 23:00", {5: "F32", 6: "E1"}, stamp="01-02")
        .visit(
            11,
            CONSULTATION,
            "01-05",
            {10: "1", 11: "2", 12: "20", 13: "5", 17: "false", 53: "true"},
        )
        .visit(
            12,
            CONSULTATION,
            "01-12",
            {12: "15", 13: "4", 17: "true", 53: "false", 61: "2.1"},
        )
        .visit(13, CONSULTATION, "01-20", {12: "12", 13: "2", 14: "2", 53: "true"})
        .visit(14, CONSULTATION, "01-25", {12: "99", 67: "5"}, deleted=True)
        .visit(15, CLOSURE, "02-01 01:00", {1: "old", 36: "30", 58: "9"}, stamp="02-02")
    )
