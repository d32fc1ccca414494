"""Tests for atomic commits of job outputs and schema enforcement."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pytest

from caseloom.runtime.keys import KeySet
from caseloom.schema import ELEMENTS, EVENTS, Table
from caseloom.sources import store
from caseloom.sources import tracker as tracker_module
from caseloom.sources.parquet import SchemaError, file_name, create_single_row_df
from caseloom.sources.store import (
    ConcurrentCommitError,
    Draft,
    Snapshot,
    UnreadInput,
    open_tracker,
)
from caseloom.sources.tracker import UnresolvedName
from tests.compare import assert_same_rows
from tests.records import Records, make_example_case, write_rows

KEYED_TABLE = Table("keyed", {"id": "bigint", "text": "string"}, ("id",), optional=True)
LOG_TABLE = Table("log", KEYED_TABLE.columns, optional=True)


@pytest.fixture
def export(tmp_path):
    return make_example_case().export(tmp_path)


def test_commit_publishes_writes_atomically(spark, export, output):
    draft = Draft(spark, export, output)
    draft.replace(EVENTS, draft.base.read(EVENTS).filter("deleted"))
    draft.append(LOG_TABLE, create_single_row_df(spark, LOG_TABLE, id=1))
    before = Snapshot.current(spark, export, output)
    draft.commit()
    after = Snapshot.open(spark, output)
    assert (before.read(EVENTS).count(), before.read(LOG_TABLE).count()) == (6, 0)
    assert (after.read(EVENTS).count(), after.read(LOG_TABLE).count()) == (1, 1)


def test_second_concurrent_commit_fails(spark, export, output):
    drafts = [Draft(spark, export, output) for _ in range(2)]
    for row_id, draft in enumerate(drafts):
        draft.append(LOG_TABLE, create_single_row_df(spark, LOG_TABLE, id=row_id))
    drafts[0].commit()
    with pytest.raises(ConcurrentCommitError):
        drafts[1].commit()
    assert_same_rows(Snapshot.open(spark, output).read(LOG_TABLE), [(0, None)])


def test_increments_use_tiered_compaction(spark, export, output, monkeypatch):
    monkeypatch.setattr(store, "MAX_INCREMENTS", 2)
    rng = Random(5)
    expected_by_id = {}
    expected_log = []
    # Three increments compact into one in the next tier, so the increment count is the step's base-3 digit sum.
    for step, expected_increments in enumerate([0, 1, 2, 1, 2, 3, 2, 3, 4, 1]):
        upsert_id = rng.randrange(3)
        delete_id = rng.randrange(3)
        row_df = create_single_row_df(spark, KEYED_TABLE, id=upsert_id, text=str(step))
        draft = Draft(spark, export, output)
        draft.upsert(
            KEYED_TABLE,
            row_df,
            dropping=create_single_row_df(spark, KEYED_TABLE, id=delete_id),
        )
        draft.append(LOG_TABLE, row_df)
        snapshot = draft.commit()
        expected_by_id.pop(delete_id, None)
        expected_by_id[upsert_id] = str(step)
        expected_log.append((upsert_id, str(step)))
        assert_same_rows(snapshot.read(KEYED_TABLE), list(expected_by_id.items()))
        assert len(snapshot.parts(KEYED_TABLE)) == 1 + expected_increments
    assert_same_rows(snapshot.read(LOG_TABLE), expected_log)
    assert Snapshot.open(spark, output).manifest.version == 10


def test_lookup_returns_only_latest_row_versions(spark, export, output):
    draft = Draft(spark, export, output)
    for rows in ([(1, "a"), (2, "a"), (3, "b")], [(2, "b"), (3, "a")], [(4, "a")]):
        draft.upsert(KEYED_TABLE, spark.createDataFrame(rows, KEYED_TABLE.ddl))
    snapshot = draft.commit()
    lookup_df = create_single_row_df(spark, KEYED_TABLE, id=2, text="a")
    assert_same_rows(
        snapshot.read(KEYED_TABLE, KeySet.of(lookup_df.select("id"))), [(2, "b")]
    )
    assert_same_rows(
        snapshot.read(KEYED_TABLE, KeySet.of(lookup_df.select("text"))),
        [(1, "a"), (3, "a"), (4, "a")],
    )


def test_output_can_be_source_of_another_output(spark, export, output, tmp_path):
    for row_id, (source, target) in enumerate(
        [(export, output), (output, str(tmp_path / "second"))]
    ):
        draft = Draft(spark, source, target)
        draft.append(LOG_TABLE, create_single_row_df(spark, LOG_TABLE, id=row_id))
        snapshot = draft.commit()
    assert (snapshot.read(LOG_TABLE).count(), snapshot.read(EVENTS).count()) == (2, 6)
    assert Snapshot.open(spark, output).read(LOG_TABLE).count() == 1


def test_existing_output_rejects_different_export(spark, export, output, tmp_path):
    draft = Draft(spark, export, output)
    draft.append(LOG_TABLE, create_single_row_df(spark, LOG_TABLE, id=1))
    draft.commit()
    with pytest.raises(UnreadInput, match="use a new output"):
        Draft(spark, Records().export(tmp_path / "other"), output)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (
            {
                name: dtype
                for name, dtype in EVENTS.columns.items()
                if name != "deleted"
            },
            "column deleted is missing",
        ),
        (
            {**EVENTS.columns, "created": "string"},
            "column created is string, not timestamp_ntz",
        ),
    ],
)
def test_table_with_schema_mismatch_is_rejected(
    spark, export, output, columns, complaint
):
    write_rows(Path(export, file_name(EVENTS)), replace(EVENTS, columns=columns), [])
    with pytest.raises(SchemaError, match=f"table programstageinstance .* {complaint}"):
        Draft(spark, export, output, reads=[EVENTS])


@pytest.mark.parametrize("preloaded", [5, 1000])
def test_names_resolve_regardless_of_metadata_size(
    spark, tmp_path, monkeypatch, preloaded
):
    monkeypatch.setattr(tracker_module, "_PRELOADED_NAMES", preloaded)
    records = Records()
    records[ELEMENTS].append((777, "TK_MH7"))
    elements = open_tracker(spark, records.export(tmp_path)).elements
    assert elements.known(["TK_MH99", "tk_mh99"]) == {"TK_MH99": 99}
    with pytest.raises(UnresolvedName, match="several rows"):
        elements.find("TK_MH7")
