"""Test that the CLI dispatches each job with the given options."""

import json
from datetime import datetime

import pytest

from caseloom import cli
from caseloom.plans.reconcile import IncompleteExportError
from caseloom.plans.writes import RULE_CHANGES
from caseloom.schema import EVENTS, RUN_LOG, VALUES
from caseloom.sources.store import Snapshot
from tests.compare import assert_same_rows
from tests.records import make_example_case


@pytest.fixture
def command(spark, tmp_path, output, monkeypatch):
    """Return a CLI runner that substitutes test paths for ``{in}``, ``{out}`` and ``{pack}``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rule = {
        "rule": "count_events",
        "stages": ["IndConsult1"],
        "target": "IndClosure1.TK_MH58",
    }
    (tmp_path / "pack.json").write_text(
        json.dumps({"program": "IndivCare01", "rules": [rule]})
    )
    paths = {
        "in": make_example_case().export(tmp_path),
        "out": output,
        "pack": tmp_path / "pack.json",
    }
    return lambda command_line: cli.main(
        [arg.format_map(paths) for arg in command_line.split()]
    )


def test_scheduled_run_with_custom_rule_pack(spark, command, output, capsys):
    command(
        "run --source {in} --output {out} --run-time 2025-03-01T12:00 --pack {pack}"
    )
    assert json.loads(capsys.readouterr().out)["version"] == 1
    snapshot = Snapshot.open(spark, output)
    assert_same_rows(
        snapshot.read(RULE_CHANGES).select("code", "value"), [("TK_MH58", "3")]
    )
    assert_same_rows(snapshot.read(RUN_LOG), [(1, datetime(2025, 3, 1, 12))])


def test_hard_delete_fails_or_refreshes_depending_on_options(
    spark, command, output, tmp_path
):
    path_args = "--source {in} --output {out} --pack {pack}"
    command(f"run {path_args}")
    incomplete_records = make_example_case()
    del incomplete_records[EVENTS][1]
    incomplete_records.export(tmp_path)
    for job in ("run", "derive", "catch-up"):
        with pytest.raises(IncompleteExportError):
            command(f"{job} {path_args} --max-loss 0.1")
    command(f"run {path_args} --max-loss 0.2 --refresh-edited")
    assert_same_rows(
        Snapshot.open(spark, output).read(RULE_CHANGES).select("code", "value"),
        [("TK_MH58", "2")],
    )


def test_sequential_jobs_increment_output_version(spark, command, output):
    jobs = [
        "derive --all --pack {pack}",
        "backfill",
        "full-refresh",
        "retract",
        "ingest values --feeds {in}",
        "stream refresh --feeds {in} --pack {pack}",
    ]
    for job in jobs:
        command(job + " --source {in} --output {out}")
    command("compact --output {out}")
    assert Snapshot.open(spark, output).manifest.version == len(jobs) + 1


def test_dry_run_writes_only_change_report(spark, command, output):
    command("dry-run --source {in} --output {out} --pack {pack}")
    assert_same_rows(
        spark.read.parquet(output).select("value", "effect"), [("3", "update")]
    )


def test_runs_query_by_name(spark, command, output):
    command("query case_summary --source {in} --output {out}")
    assert_same_rows(
        spark.read.parquet(output), [(1, 3, 2, 31, 15.5, 2, 1, True, True)]
    )


def test_export_dump_and_import_dump_commands(spark, command, output):
    command("export-dump --source {in} --output {out}/dump")
    command("import-dump --source {out}/dump --output {out}/typed")
    accepted_df = spark.read.parquet(f"{output}/typed/status=accepted")
    assert_same_rows(accepted_df.select(*VALUES.columns), make_example_case()[VALUES])


def test_compare_rules_deliver_and_diff_commands(spark, command, output, tmp_path):
    command("compare-rules --source {in} --output {out}/impact --edited {pack}")
    assert (
        spark.read.parquet(f"{output}/impact")
        .filter("code = 'TK_MH76' AND effect = 'removed'")
        .count()
        == 3
    )
    target = make_example_case().export(tmp_path / "live")
    command("deliver --source {in} --pack {pack} --target " + target)
    command("diff --source {in} --output {out}/diff --newer " + target)
    changed_df = spark.read.parquet(f"{output}/diff/changed_values")
    assert_same_rows(
        changed_df.selectExpr("change", "old.value AS was", "new.value"),
        [("updated", "9", "3")],
    )


def test_store_and_fetch_commands(spark, command, output):
    command("store --source {in} --output {out}/tables")
    command("fetch 1 2 --source {out}/tables --output {out}/records")
    assert spark.read.parquet(f"{output}/records").count() == 6


def test_trace_command(spark, command, output):
    command("trace --source {in} --output {out}")
    roots_df = spark.read.parquet(f"{output}/root_sources").filter("code = 'TK_MH23'")
    assert_same_rows(
        roots_df.selectExpr("source_code", "array_join(via, '')"),
        [("TK_MH24", ""), ("TK_MH58", "TK_MH52")],
    )
