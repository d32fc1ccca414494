"""Tests that a stream reads the current source values without rescanning already ingested files."""

import os
from pathlib import Path

import pytest

from caseloom.plans.refresh import run_pack
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.schema import ELEMENT, EVENT, EVENTS, VALUES
from caseloom.sources.parquet import file_name
from caseloom.sources.ranges import filing_column
from caseloom.sources.store import Draft, Snapshot
from caseloom.streaming.refresh import follow_events
from caseloom.streaming.runner import StreamSetup
from caseloom.streaming.source_values import (
    VALUES_BY_FILE,
    record_copied_files,
    read_current_values,
)
from caseloom.streaming.standing import ENTERED_VALUES
from tests.compare import assert_same_rows
from tests.records import CONSULTATION, Records, make_example_case, write_rows

LOOKUP_IDS = (0, 399, 400, 799, 800, 10**9)


def corrupt_file(path: Path) -> None:
    """Zero out a file but preserve its size and timestamps, so it looks unchanged and any scan of it fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class ChangingSource:
    """A mutable directory of value files that tracks their expected rows in memory."""

    def __init__(self, spark, base_dir: Path, output: str):
        self._draft = lambda: Draft(spark, self._export, output)
        self._export = Records().export(base_dir / "night shift", without=(VALUES,))
        self._rows = {}

    def path(self, name: str) -> Path:
        return Path(self._export, file_name(VALUES), f"{name}.parquet")

    def write(
        self, name: str, event_ids: range, value: str = "1", element: int = 12
    ) -> "ChangingSource":
        self._rows[name] = [
            (event_id, element, value, None, None, None, None) for event_id in event_ids
        ]
        write_rows(self.path(name), VALUES, self._rows[name] * 2)
        return self

    def remove(self, name: str) -> "ChangingSource":
        del self._rows[name]
        self.path(name).unlink()
        return self

    def first_batch(self) -> None:
        draft = self._draft()
        record_copied_files(draft)
        draft.link(ENTERED_VALUES, VALUES)
        draft.hold(ENTERED_VALUES)
        draft.commit()

    def check_batch(self, commit: bool = True) -> Snapshot:
        draft = self._draft()
        event_keys = KeySet.of(
            draft.spark.sql(
                f"SELECT bigint(col) AS {EVENT} FROM explode(array{LOOKUP_IDS})"
            )
        )
        expected = {
            row for rows in self._rows.values() for row in rows if row[0] in LOOKUP_IDS
        }
        assert_same_rows(read_current_values(draft, event_keys), list(expected))
        return draft.commit() if commit else draft.base


@pytest.fixture
def source(spark, tmp_path, output) -> ChangingSource:
    return ChangingSource(spark, tmp_path, output)


@pytest.mark.usefixtures("as_if_large")
def test_new_file_is_scanned_by_two_batches_and_copied_file_is_not_rescanned(source):
    source.write("first", range(400)).first_batch()
    corrupt_file(source.path("first"))
    source.write("second", range(399, 800))
    os.utime(source.path("second"), (0, 1000))
    source.check_batch()
    source.check_batch(commit=False)
    assert filing_column(*source.check_batch().parts(VALUES_BY_FILE)) == EVENT
    corrupt_file(source.path("second"))
    source.write("third", range(800, 801)).check_batch()
    assert len(source.check_batch().parts(VALUES_BY_FILE)) == 2


def test_rewriting_or_deleting_file_drops_its_old_rows(source):
    source.write("first", range(400)).write("second", range(400, 800)).first_batch()
    source.write("second", range(400, 500), "rewritten").check_batch()
    corrupt_file(source.path("first"))
    source.check_batch()
    source.write("second", range(700, 801), "again").check_batch()
    assert len(source.remove("first").check_batch().parts(VALUES_BY_FILE)) == 1
    source.remove("second").check_batch()


def test_file_rewritten_every_batch_is_never_cached(source):
    source.write("only", range(400)).first_batch()
    for num_events in (500, 800):
        assert (
            not source.write("only", range(num_events), str(num_events))
            .check_batch()
            .parts(VALUES_BY_FILE)
        )


def test_supports_partitioned_source(source):
    source.write(f"{ELEMENT}=12/first", range(400)).first_batch()
    source.write(f"{ELEMENT}=13/first", range(801), element=13).check_batch()
    source.check_batch()


def test_stream_with_new_value_files_matches_batch_result(spark, tmp_path, output):
    pack = RulePack("IndivCare01", INDIVIDUAL_CARE_PACK.rules_for("TK_MH39", "TK_MH58"))
    records = make_example_case()
    export = records.export(tmp_path, without=(EVENTS, VALUES))
    setup = StreamSetup(spark, export, export, output)
    offsets = {EVENTS.name: 0, VALUES.name: 0}
    for batch_index in range(3):
        records.visit(
            20 + batch_index,
            CONSULTATION,
            f"01-2{6 + batch_index}",
            {12: str(batch_index)},
        )
        for table in (VALUES, EVENTS):
            rows, offsets[table.name] = records[table][offsets[table.name] :], len(
                records[table]
            )
            write_rows(
                Path(export, file_name(table), f"{batch_index}.parquet"), table, rows
            )
        follow_events(setup, pack).awaitTermination()
        corrupt_file(Path(export, file_name(VALUES), "0.parquet"))
    batch_result = run_pack(
        spark, records.export(tmp_path / "whole"), str(tmp_path / "batch"), None, pack
    )
    for table in (VALUES, EVENTS):
        assert_same_rows(setup.current().read(table), batch_result.read(table))
