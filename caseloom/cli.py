"""Command-line interface. Run ``python -m caseloom <command> --help`` for details on each job."""

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.operators.enrollments import DEFAULT_WATERMARK
from caseloom.plans import (
    backfill,
    catch_up,
    deliver,
    export_diff,
    impact,
    ingest,
    maintenance,
    refresh,
    write_back,
)
from caseloom.plans.fetch import fetch_case_records, store_tracker
from caseloom.plans.reconcile import Intake
from caseloom.rules.individual_care import individual_care_pack
from caseloom.rules.lineage import root_sources
from caseloom.rules.pack import RulePack
from caseloom.runtime.session import build_session
from caseloom.schema import EVENTS, VALUES
from caseloom.sources.database import Database
from caseloom.sources.dump import import_dump, write_dump
from caseloom.sources.naming import Naming
from caseloom.sources.parquet import write_table
from caseloom.sources.store import Snapshot, as_exported, open_tracker
from caseloom.streaming import ingest as ingest_streams
from caseloom.streaming import monitors
from caseloom.streaming.refresh import follow_events
from caseloom.streaming.runner import StreamSetup
from caseloom.streaming.source_values import VALUES_BY_FILE
from caseloom.streaming.standing import WORKING_TABLES

_INGEST_HANDLERS = {
    "all": ingest.ingest_with_refresh,
    "feeds": ingest.ingest_feeds,
    "values": ingest.ingest_values,
    "events": ingest.ingest_events,
    "corrections": ingest.ingest_corrections,
    "stamps": ingest.stamp_events,
}
_STREAM_HANDLERS = {
    "refresh": lambda setup, options: follow_events(setup, _load_rule_pack(options)),
    "feeds": lambda setup, options: ingest_streams.follow_feeds(
        setup, _load_rule_pack(options)
    ),
    "values": lambda setup, _: ingest_streams.follow_values(setup),
    "case-counters": lambda setup, options: monitors.follow_case_counters(
        setup, _get_care_program(options)
    ),
    "minute-loads": lambda setup, _: monitors.follow_minute_loads(setup),
    "silent-edits": lambda setup, _: monitors.follow_silent_edits(setup),
}
QUERY_PACKAGES = (
    "operators",
    "functions",
    "rules",
    "plans",
    "streaming",
    "quality",
    "reports",
    "models",
)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    match options.job(build_session(), options):
        case Snapshot() as snapshot:
            print(json.dumps(asdict(snapshot.manifest), indent=2))
        case DataFrame() as df:
            df.show(truncate=40)


def _run(spark: SparkSession, options: Options) -> Snapshot:
    """Refresh the cases changed since the last logged run, and log this run."""
    return refresh.run_incremental(
        spark,
        options.source,
        options.output,
        options.run_time,
        _load_rule_pack(options),
        _get_ingest_config(options),
    )


def _derive(spark: SparkSession, options: Options) -> Snapshot:
    """Refresh the cases changed after a given time without updating the run log."""
    return refresh.run_pack(
        spark,
        options.source,
        options.output,
        options.since,
        _load_rule_pack(options),
        _get_ingest_config(options),
    )


def _dry_run(spark: SparkSession, options: Options) -> DataFrame:
    """Write the changes that derive would make to a folder, and count them."""
    changes_df = refresh.preview_pack(
        open_tracker(spark, options.source), options.since, _load_rule_pack(options)
    )
    return write_table(changes_df, options.output).groupBy("effect").count()


def _trace(spark: SparkSession, options: Options) -> DataFrame:
    """Write the direct and root sources of every derived value, and count the root sources."""
    direct_sources_df = refresh.trace_pack(
        open_tracker(spark, options.source), options.since, _load_rule_pack(options)
    )
    root_sources_df = root_sources(
        write_table(direct_sources_df, f"{options.output}/direct_sources")
    )
    return (
        write_table(root_sources_df, f"{options.output}/root_sources")
        .groupBy("code")
        .count()
    )


def _store(spark: SparkSession, options: Options) -> Snapshot:
    """Copy all events and values to the output, organized by case, without running any rules."""
    return store_tracker(spark, options.source, options.output)


def _fetch(spark: SparkSession, options: Options) -> DataFrame:
    """Show the events and values of the given cases, and optionally write the full result."""
    records_df = fetch_case_records(spark, options.source, options.enrollments)
    return write_table(records_df, options.output) if options.output else records_df


def _compare_rules(spark: SparkSession, options: Options) -> DataFrame:
    """Write every derived value that edited rules would change, and count them."""
    edited_pack = RulePack.from_json(options.edited.read_text())
    diff_df = impact.compare_packs(
        open_tracker(spark, options.source),
        _load_rule_pack(options),
        edited_pack,
        options.since,
    )
    return write_table(diff_df, options.output).groupBy("code", "effect").count()


def _diff(spark: SparkSession, options: Options) -> DataFrame:
    """Write the diff between two full exports, and count events by change type."""
    diff = export_diff.diff_exports(
        spark, options.source, options.newer, options.output
    )
    return diff.by_event.groupBy("event_change").count()


def _deliver(spark: SparkSession, options: Options) -> Snapshot:
    """Apply the changes derived from an export to tracker tables, skipping cases edited since the export."""
    naming = (
        Naming(**json.loads(options.names.read_text())) if options.names else Naming()
    )
    return deliver.deliver_changes(
        spark,
        options.source,
        options.target,
        naming,
        options.since,
        _load_rule_pack(options),
    )


def _catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Repeat the scheduled run until no values change."""
    return catch_up.catch_up(
        spark,
        options.source,
        options.output,
        options.run_time,
        pack=_load_rule_pack(options),
        intake=_get_ingest_config(options),
    )


def _backfill(spark: SparkSession, options: Options) -> Snapshot:
    """Run a one-off backfill of children's scores from their questionnaires."""
    return backfill.backfill_scores(
        spark,
        options.source,
        options.output,
        options.run_time,
        options.refresh,
        _get_care_program(options),
    )


def _full_refresh(spark: SparkSession, options: Options) -> Snapshot:
    """Refresh diagnosis, visit counts and length of care on every closure."""
    return maintenance.refresh_all_closures(
        spark,
        options.source,
        options.output,
        options.run_time,
        _get_care_program(options),
    )


def _retract(spark: SparkSession, options: Options) -> Snapshot:
    """Delete computed values from events that the rules no longer write to."""
    return maintenance.retract_orphaned_values(
        spark, options.source, options.output, _get_care_program(options)
    )


def _compact(spark: SparkSession, options: Options) -> Snapshot:
    """Rewrite an output's events and values as one Parquet folder each."""
    streaming_tables = [*WORKING_TABLES, VALUES_BY_FILE, monitors.CURRENT_EVENTS]
    tables = [
        EVENTS,
        VALUES,
        as_exported(EVENTS),
        as_exported(VALUES),
        *streaming_tables,
    ]
    return maintenance.compact(spark, options.output, tables)


def _ingest(spark: SparkSession, options: Options) -> Snapshot:
    """Ingest a batch of changes; 'all' ingests both feeds and refreshes the affected cases."""
    extra_args = [_load_rule_pack(options)] if options.what == "all" else []
    return _INGEST_HANDLERS[options.what](
        spark, options.source, options.feeds, options.output, *extra_args
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Stream incoming files, on a trigger interval or until all available files are processed."""
    setup = StreamSetup(
        spark,
        options.source,
        options.feeds,
        options.output,
        options.every,
        options.files_per_batch,
    )
    _STREAM_HANDLERS[options.what](setup, options).awaitTermination()


def _write_back(spark: SparkSession, options: Options) -> DataFrame:
    """Run the scheduled job against a live database."""
    database = Database(spark, **json.loads(options.connection.read_text()))
    changes_df = write_back.run_in_database(
        database, options.run_time, _load_rule_pack(options), options.quarantine
    )
    return changes_df.groupBy("op").count()


def _export_dump(spark: SparkSession, options: Options) -> None:
    """Write the value table as CSV files."""
    write_dump(open_tracker(spark, options.source).values, options.output)


def _import_dump(spark: SparkSession, options: Options) -> DataFrame:
    """Load CSV files of the value table into Parquet, and count the quarantined records."""
    result = import_dump(
        spark, options.source, options.output, multiline=options.multiline
    )
    return result.quarantined.groupBy("problem").count()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Preview a report, audit or other query, and optionally write the full result."""
    result_df = _discover_queries()[options.name](spark, options.source)
    return write_table(result_df, options.output) if options.output else result_df


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        importlib.import_module(f"caseloom.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_care_program(options: Options) -> CareProgram:
    return CareProgram(*options.uids) if options.uids else INDIVIDUAL_CARE


def _load_rule_pack(options: Options) -> RulePack:
    return (
        RulePack.from_json(options.pack.read_text())
        if options.pack
        else individual_care_pack(_get_care_program(options))
    )


def _get_ingest_config(options: Options) -> Intake:
    return Intake(options.export_wins, options.refresh_edited, options.max_loss)


def _build_option_parser(*names: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*names, **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parse_timestamp = datetime.fromisoformat
    source = _build_option_parser("--source", required=True, help="folder to read")
    output = _build_option_parser("--output", required=True, help="folder to write")
    feeds = _build_option_parser(
        "--feeds", required=True, help="folder in which changes arrive"
    )
    run_time = _build_option_parser(
        "--run-time",
        type=parse_timestamp,
        default=datetime.now(),
        help="on the tracker's clock; default now",
    )
    uids = _build_option_parser(
        "--uids", nargs=4, metavar=("PROGRAM", "FIRST_VISIT", "CONSULTATION", "CLOSURE")
    )
    pack = _build_option_parser(
        "--pack", type=Path, help="JSON rule pack to run instead of individual care"
    )
    since = _build_option_parser(
        "--since", type=parse_timestamp, default=DEFAULT_WATERMARK
    )
    since.add_argument(
        "--all", dest="since", action="store_const", const=None, help="ignore stamps"
    )
    merge_policy = _build_option_parser(
        "--export-wins",
        action="store_true",
        help="drop earlier results that a new export lacks",
    )
    merge_policy.add_argument(
        "--refresh-edited",
        action="store_true",
        help="refresh what it edits, whatever the stamps",
    )
    merge_policy.add_argument(
        "--max-loss",
        type=float,
        default=1.0,
        help="refuse it if it lacks a larger share of events",
    )
    commands = {
        _run: [source, output, run_time, uids, pack, merge_policy],
        _derive: [source, output, since, uids, pack, merge_policy],
        _dry_run: [source, output, since, uids, pack],
        _trace: [source, output, since, uids, pack],
        _store: [source, output],
        _fetch: [
            _build_option_parser(
                "enrollments", type=int, nargs="+", metavar="ENROLLMENT"
            ),
            source,
            _build_option_parser("--output"),
        ],
        _compare_rules: [
            source,
            output,
            since,
            uids,
            pack,
            _build_option_parser("--edited", type=Path, required=True),
        ],
        _diff: [
            source,
            output,
            _build_option_parser("--newer", required=True, help="the later export"),
        ],
        _deliver: [
            *(
                source,
                _build_option_parser(
                    "--target",
                    required=True,
                    help="folder of the event and value tables to change",
                ),
            ),
            *(
                _build_option_parser(
                    "--names",
                    type=Path,
                    help="JSON file with the target's tables and columns",
                ),
                since,
                uids,
                pack,
            ),
        ],
        _catch_up: [source, output, run_time, uids, pack, merge_policy],
        _backfill: [
            source,
            output,
            run_time,
            uids,
            _build_option_parser("--refresh", action="store_true"),
        ],
        _full_refresh: [source, output, run_time, uids],
        _retract: [source, output, uids],
        _compact: [output],
        _ingest: [
            _build_option_parser("what", choices=_INGEST_HANDLERS),
            source,
            feeds,
            output,
            uids,
            pack,
        ],
        _stream: [
            *(
                _build_option_parser("what", choices=_STREAM_HANDLERS),
                source,
                feeds,
                output,
                uids,
                pack,
            ),
            _build_option_parser("--every", type=int, metavar="SECONDS"),
            _build_option_parser("--files-per-batch", type=int),
        ],
        _write_back: [
            _build_option_parser(
                "--connection",
                type=Path,
                required=True,
                help="JSON file with the arguments of Database",
            ),
            *(
                _build_option_parser(
                    "--quarantine", help="new folder for malformed numbers"
                ),
                run_time,
                uids,
                pack,
            ),
        ],
        _export_dump: [source, output],
        _import_dump: [
            source,
            output,
            _build_option_parser(
                "--multiline", action="store_true", help="plain RFC 4180 files"
            ),
        ],
        _query: [
            _build_option_parser(
                "name", choices=sorted(_discover_queries()), metavar="NAME"
            ),
            source,
            _build_option_parser("--output"),
        ],
    }
    parser = argparse.ArgumentParser(prog="caseloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, parent_parsers in commands.items():
        name = job.__name__.strip("_").replace("_", "-")
        subparsers.add_parser(
            name, parents=parent_parsers, help=job.__doc__, description=job.__doc__
        ).set_defaults(job=job)
    return parser
