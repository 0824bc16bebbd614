"""Command-line interface: ``stream`` and ``batch`` run jobs, ``ask`` queries a warehouse, ``plan`` an export."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.jobs import compaction, end_to_end, loading, repair, rollups
from pagetide.plans.catalog import PLANS
from pagetide.serving import Answers
from pagetide.session import build_session
from pagetide.sources.topics import EARLIEST, LATEST, Pace
from pagetide.sources.warehouse import KEYED_TABLES, create_warehouse
from pagetide.streaming import counts, ingest, patterns

STREAMS = [
    ingest.publish_feed,
    ingest.clean_events,
    ingest.drop_redeliveries,
    ingest.log_events,
    ingest.fan_out_events,
    ingest.count_domain_pages,
    ingest.mirror_topic,
    ingest.republish_events,
    counts.count_hours,
    counts.publish_closed_hours,
    counts.count_sliding_windows,
    counts.rank_hourly_users,
    counts.track_heavy_creators,
    counts.monitor_ingest,
    patterns.track_bot_runs,
    patterns.alert_on_renames,
    patterns.pair_redirects,
]
BATCH_JOBS = [
    create_warehouse,
    end_to_end.feed_to_reports,
    loading.backfill_event_log,
    loading.quarantine_frames,
    loading.rebuild_keyed_tables,
    loading.merge_events,
    repair.repair_repeated_events,
    rollups.refresh_hourly_rollups,
    rollups.backfill_hourly_counts,
    rollups.backfill_hourly_top_users,
    rollups.catch_up_refreshes,
    rollups.store_creator_sketches,
    compaction.compact_warehouse,
    compaction.list_unused_folders,
]
QUESTIONS = [
    Answers.domain_stats,
    Answers.bot_stats,
    Answers.top_users,
    Answers.domains,
    Answers.user_pages,
    Answers.domain_count,
    Answers.page,
    Answers.user_activity,
    Answers.latest_events,
    Answers.preview,
    Answers.spot_check,
]

_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE = {"type": date.fromisoformat, "metavar": "DATE"}

# Each parameter of a command's function that is listed here is exposed as a CLI option.
_OPTIONS = {
    "source": {
        "help": "a path, kafka://host:port/topic, events:<path> or <JDBC URL>#<table>"
    },
    "target": {
        "help": "the warehouse folder, or the topic or database table to write to"
    },
    "checkpoint": {"help": "a shared folder of this job's own, from which it resumes"},
    "data_dir": {"help": "the folder of an export"},
    "start_at": {"choices": [EARLIEST, LATEST], "help": "where the first run starts"},
    "as_of": _TIME
    | {"help": "the time of the run or report, in UTC unless it names a zone"},
    "hours": {"type": int, "help": "the number of hours to recompute"},
    "lag_hours": {"type": int, "help": "the number of complete hours to leave open"},
    "start": _TIME | {"help": "the first instant"},
    "end": _TIME | {"help": "the instant after the last"},
    "since": _DATE | {"help": "the first date to recompute"},
    "start_date": _DATE | {"help": "the first date"},
    "end_date": _DATE | {"help": "the last date"},
    "cut_date": _DATE | {"help": "the first date to score instead of learning from it"},
    "day": _DATE | {"help": "the date to forecast"},
    "load_name": {"help": "identifies the load, so that a retry is not counted twice"},
    "tables": {
        "nargs": "+",
        "choices": list(KEYED_TABLES),
        "help": "the keyed tables to merge into",
    },
    "table": {"choices": list(KEYED_TABLES), "help": "the keyed table to show"},
    "rows": {"type": int, "help": "the number of rows to show"},
    "seq_offset": {
        "type": int,
        "help": "added to every seq of an archive that has a numbering of its own",
    },
    "key_buckets": {
        "type": int,
        "help": "the number of buckets of the page and user tables",
    },
    "file_bytes": {"type": int, "help": "the file size to aim for"},
    "share": {
        "type": float,
        "help": "the share of a day's pages that makes a creator heavy",
    },
    "user_id": {"type": int},
    "page_id": {"type": int},
    "domain": {},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command."""
    args = _build_parser().parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result = args.run(build_session(), args, options)
    if isinstance(result, DataFrame):
        _write_output(result, args.output)
    elif result:
        print(*result, sep="\n")


def _run_stream(spark: SparkSession, args: argparse.Namespace, options: dict) -> None:
    trigger = Pace(args.interval, args.batch_bytes, args.batch_messages)
    args.function(spark, pace=trigger, **options).awaitTermination()


def _run_function(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> DataFrame | list[str] | None:
    return args.function(spark, **options)


def _run_question(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> DataFrame:
    return args.function(Answers(spark, args.warehouse), **options)


def _write_output(df: DataFrame, output_path: str | None) -> None:
    """Write Parquet to ``output_path``, or print JSON lines, fetching one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    json_line = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    for row in df.select(json_line).toLocalIterator():
        print(row[0])


def _build_parser() -> argparse.ArgumentParser:
    trigger_parser, output_parser, query_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    trigger_parser.add_argument(
        "--interval", help='keep running, with a batch every "30 seconds" for example'
    )
    trigger_parser.add_argument(
        "--batch-bytes", type=int, help="the most input per batch from a folder"
    )
    trigger_parser.add_argument(
        "--batch-messages", type=int, help="the most messages per batch from Kafka"
    )
    output_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing",
    )
    query_parser.add_argument("--warehouse", required=True, help="the warehouse folder")

    parser = argparse.ArgumentParser(
        prog="pagetide", description="Analytics for page-creation events."
    )
    groups = parser.add_subparsers(required=True)
    for name, help_text, functions, runner, parents in [
        ("stream", "run a streaming job", STREAMS, _run_stream, [trigger_parser]),
        ("batch", "run a batch job", BATCH_JOBS, _run_function, [output_parser]),
        (
            "ask",
            "query a warehouse",
            QUESTIONS,
            _run_question,
            [query_parser, output_parser],
        ),
        (
            "plan",
            "run a ready-made plan on an export",
            PLANS.values(),
            _run_function,
            [output_parser],
        ),
    ]:
        commands = groups.add_parser(name, help=help_text).add_subparsers(
            required=True, metavar="COMMAND"
        )
        for function in functions:
            docstring = inspect.getdoc(function).replace("``", "")
            command = commands.add_parser(
                function.__name__.replace("_", "-"),
                help=docstring.splitlines()[0].replace("%", "%%"),
                description=docstring,
                parents=parents,
            )
            command.set_defaults(run=runner, function=function)
            _add_options(command, function)
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name not in _OPTIONS:
            continue
        if parameter.default is not parameter.empty:
            extra_kwargs = {"default": parameter.default}
        elif name == "as_of":
            extra_kwargs = {"default": datetime.now(UTC)}
        else:
            extra_kwargs = {"required": True}
        command.add_argument(
            "--" + name.replace("_", "-"), **_OPTIONS[name], **extra_kwargs
        )
