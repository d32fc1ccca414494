"""Generate random tracker records with frequent edge cases: ties, nulls, duplicates, orphans and malformed values.

All data is synthetic, including the deliberately corrupted numbers and strings.
"""

from datetime import datetime, timedelta
from random import Random

from caseloom import schema
from tests.records import (
    CLOSURE,
    CONSULTATION,
    GROUP,
    GROUP_CLOSURE,
    GROUP_SESSION,
    INDIVIDUAL,
    INTAKE,
    UNCODED_ELEMENT,
    Records,
)

WALK_IN_CASE = 2**40
UNKNOWN_ID = 999
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "D01",
        "d01",
        " padded ",
        "NULL",
        "null",
        "\\N",
        "\\",
        "\\\\n",
        "end\\",
        '"',
        '""',
        'a "b", c',
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "\r",
        "\t",
        "\0",
        "#remark",
        "﻿mark",
        "é",
        "é",
        "🙂 لو",
        "x" * 50_000,
    ),
]
_PLAIN_NUMBERS = ["0", "0", "1", "1", "2", "3", "4", "7", "8", "14", "15", "30"]
_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "00",
        "-0",
        "+3",
        "-2",
        " 4",
        "5 ",
        "3.0",
        "2.50",
        "-0.5",
        "0.000001",
        "128",
        "999999999",
    ),
    *(
        "-999999999",
        "1234567890",
        "1.1234567",
        "4\n",
        "\t4",
        ".5",
        "5.",
        "1e2",
        "٣",
        "n/a",
    ),
]
_NUMBERS = _PLAIN_NUMBERS * 4 + _EDGE_CASE_NUMBERS
_BOOLEANS = ["true", "true", "false", "false", "TRUE", " true", "", None]
_TEXTS_BY_ELEMENT = {
    **dict.fromkeys(
        [12, 13, 14, 21, 23, 24, 36, 38, 39, 52, 54, 58, 67, 74, 75, 76, 87, 95, 100],
        _NUMBERS,
    ),
    **dict.fromkeys([201, 204, 205], _NUMBERS),
    **dict.fromkeys([17, 53, 72], _BOOLEANS),
    **dict.fromkeys(
        [1, 5, 6, 10, 11, 202, UNCODED_ELEMENT, UNKNOWN_ID], EDGE_CASE_TEXTS
    ),
    61: ["2.1", "2.10", "1", "", None],
}
# Daylight saving time starts here in New York, so the following hour does not exist in that time zone.
_EPOCH = datetime(2024, 3, 10, 2)


def generate_messy_records(seed: int, num_cases: int = 60) -> Records:
    builder = _MessyRecordsBuilder(Random(seed))
    for case_id in [WALK_IN_CASE, *range(-2, num_cases)]:
        builder.add_case(case_id)
    builder.add_feeds(changes=3 * num_cases)
    builder.add_run_log()
    return builder.repeated_and_shuffled()


class _MessyRecordsBuilder:
    def __init__(self, rng: Random):
        self.random = rng
        self.records = Records()
        self.event_ids = iter(rng.sample(range(2**33, 2**33 + 100_000), 10_000))

    def add_case(self, case_id: int) -> None:
        choose = self.random.choice
        program = (
            INDIVIDUAL
            if case_id == WALK_IN_CASE
            else choose([*[INDIVIDUAL] * 9, *[GROUP] * 3, UNKNOWN_ID, None])
        )
        if program:
            self.records[schema.ENROLLMENTS].append((case_id, program))
        session, closure = (
            (GROUP_SESSION, GROUP_CLOSURE)
            if program == GROUP
            else (CONSULTATION, CLOSURE)
        )
        event_counts = {
            INTAKE: choose([0, 1, 1, 1, 2]),
            session: 90 if case_id == WALK_IN_CASE else choose([0, 1, 2, 2, 3, 4, 7]),
            closure: choose([0, 1, 1, 2, 3]),
            choose(
                [UNKNOWN_ID, GROUP_SESSION if program != GROUP else CONSULTATION]
            ): choose([0, 0, 1]),
        }
        for stage_id, count in event_counts.items():
            for _ in range(count):
                self._add_event(case_id, stage_id)

    def add_feeds(self, changes: int) -> None:
        """Add change feeds skewed toward a few events and keys. A change may move an event to another case or stage."""
        choose = self.random.choice
        existing_events = self.records[schema.EVENTS]
        events = self.random.sample(existing_events, changes // 6)
        events += [
            (next(self.event_ids), *choose(existing_events)[1:])
            for _ in range(changes // 12)
        ]
        for change_id in self.random.sample(range(-50, 10**6), changes // 3):
            event = choose(events)
            parent_ids = choose([event, event, choose(existing_events)])[1:3]
            self.records[schema.EVENT_FEED].append(
                (change_id, self._arrival(), event[0], *parent_ids, *self._details())
            )
        hot_keys = [(choose(events)[0], 12), choose(self.records[schema.VALUES])[:2]]
        for change_id in self.random.sample(range(-50, 10**6), 3 * changes):
            event, element = choose(
                [
                    *hot_keys,
                    *[(choose(events)[0], choose([5, 13, 14, 53, 58, UNKNOWN_ID]))] * 9,
                ]
            )
            op = choose([*["upsert"] * 12, *["delete"] * 5, "UPSERT", None])
            text, _, *audit_fields = self._entry(element)
            self.records[schema.VALUE_FEED].append(
                (change_id, self._arrival(), op, event, element, text, *audit_fields)
            )

    def add_run_log(self) -> None:
        run_times = [
            None,
            datetime(1999, 5, 5),
            _EPOCH,
            _EPOCH,
            _EPOCH + timedelta(seconds=10),
        ]
        run_times += [_EPOCH + timedelta(days=days) for days in (1, 3, 40, 140)]
        self.records[schema.RUN_LOG].extend(
            enumerate(self.random.sample(run_times, len(run_times)))
        )
        self.records[schema.RUN_MARKERS].extend(
            [("mhos_correction", "Done"), (None, "Done")]
        )

    def repeated_and_shuffled(self) -> Records:
        self.records[schema.VALUES].append((UNKNOWN_ID, 12, *self._entry(12)))
        for table in (schema.VALUES, schema.EVENT_FEED, schema.VALUE_FEED):
            rows = self.records[table]
            rows += self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 30
            self.random.shuffle(rows)
        return self.records

    def _add_event(self, case_id: int, stage_id: int) -> None:
        """Add an event and its values, occasionally duplicating them under new event IDs."""
        details = self._details()
        fill_rate = self.random.choice([0, 0.5, 0.8, 0.8, 0.95])
        entries = [
            (element, *self._entry(element))
            for element in _TEXTS_BY_ELEMENT
            if self.random.random() < fill_rate
        ]
        for _ in range(
            self.random.choice([*[1] * 20, 2, 3, 14 if case_id == WALK_IN_CASE else 1])
        ):
            event_id = next(self.event_ids)
            self.records[schema.EVENTS].append((event_id, case_id, stage_id, *details))
            self.records[schema.VALUES].extend((event_id, *entry) for entry in entries)

    def _details(self) -> tuple:
        return (
            self._time(),
            self._time(),
            self._time(),
            self.random.choice([*[False] * 10, True, None]),
        )

    def _entry(self, element: int) -> tuple:
        choose = self.random.choice
        author = choose(["nurse", "doctor", schema.RULE_AUTHOR, "", None])
        return (
            choose(_TEXTS_BY_ELEMENT[element]),
            choose([True, False, None]),
            author,
            self._time(),
            self._time(),
        )

    def _time(self) -> datetime | None:
        choose = self.random.choice
        typical = _EPOCH + timedelta(
            days=choose([-400, -70, 0, 0, 1, 3, 40, 140, self.random.randrange(150)]),
            minutes=choose([0, 0, 30, 1319]),
            microseconds=choose([0, 0, 0, 1]),
        )
        return choose(
            [
                *[typical] * 40,
                *[None] * 5,
                datetime(1970, 1, 1),
                datetime(2000, 1, 1),
                datetime(2031, 7, 1),
            ]
        )

    def _arrival(self) -> datetime:
        """Return an arrival time in 20-second steps, so many are exactly a minute apart, or a microsecond more."""
        return _EPOCH + timedelta(
            seconds=20 * self.random.randrange(-9, 9),
            microseconds=self.random.choice([0, 0, 1]),
        )
