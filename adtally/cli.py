"""The command line: arguments are checked here, before a Spark session is started."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from adtally import commands
from adtally.catalog import JOBS
from adtally.folders import cleanup_scratch
from adtally.functions.times import parse_day
from adtally.operators.counts import COUNTER_JOBS
from adtally.schema import FULL_LOG, LogSchema
from adtally.session import build_session
from adtally.settings import Settings, SettingsError
from adtally.streaming.event_counts import counts_layout
from adtally.streaming.runner import TRIGGER_UNITS, format_trigger_interval

AddCommand = Callable[..., argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.load(args.settings, vars(args))
        _validate_and_resolve_args(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    spark = build_session(f"adtally {args.name}")
    try:
        args.command(spark, settings, args)
    except SettingsError as error:
        parser.error(str(error))
    finally:
        cleanup_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    options = shared.add_argument_group("settings")
    options.add_argument(
        "--settings", metavar="FILE", help="TOML file with any of the settings below"
    )
    for setting in fields(Settings):
        if not setting.metadata["secret"]:
            options.add_argument(
                f"--{setting.name.replace('_', '-')}", help=setting.metadata["meaning"]
            )

    parser = argparse.ArgumentParser(
        prog="adtally", description="Ad-event counters, archive and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add(command: Callable, **more: object) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__,
            parents=[shared],
            help=_get_help_summary(command),
            description=_get_help_summary(command),
            **more,
        )
        sub.set_defaults(command=command)
        return sub

    _add_stream_commands(add)
    _add_archive_commands(add)
    _add_report_commands(add)
    return parser


def _add_stream_commands(add: AddCommand) -> None:
    counts = add(commands.counts)
    counts.add_argument("job", choices=list(COUNTER_JOBS))
    counts.add_argument(
        "--archive",
        help="start the fresh days from this archive's counts instead of zero",
    )

    archive = add(
        commands.archive,
        usage="%(prog)s (AMOUNT UNIT OUTPUT CHECKPOINT | console) [options]",
    )
    archive.add_argument("words", nargs="+", help=argparse.SUPPRESS)
    archive.add_argument(
        "--long-field",
        action="append",
        default=[],
        help="a field to store as a long; repeatable",
    )
    archive.add_argument(
        "--int-field",
        action="append",
        default=[],
        help="a field to store as an int; repeatable",
    )
    archive.add_argument(
        "--text-field",
        action="append",
        default=[],
        help="likewise as text; by default all others",
    )
    _add_time_field(archive)

    stream = add(commands.stream)
    stream.add_argument(
        "job", choices=[*commands.TABLE_STREAMS, *commands.ARCHIVE_STREAMS]
    )
    stream.add_argument(
        "--archive",
        help=f"the archive folder, for {', '.join(commands.ARCHIVE_STREAMS)}",
    )

    tally = add(commands.tally)
    tally.add_argument("table", help="the name of the table in the tables folder")
    tally.add_argument(
        "keys",
        type=lambda names: names.split(","),
        help="the log fields to count by, with commas",
    )

    for sub in (counts, stream, tally):
        sub.add_argument(
            "amount", help="length of the trigger interval, a whole number"
        )
        sub.add_argument("unit", help=f"its unit: {', '.join(TRIGGER_UNITS)}")
    for sub in (counts, archive, stream, tally, add(commands.zones)):
        sub.add_argument(
            "--once", action="store_true", help="process the waiting messages and end"
        )


def _add_archive_commands(add: AddCommand) -> None:
    def add_job(command: Callable, *days: str) -> argparse.ArgumentParser:
        sub = add(command)
        sub.add_argument("archive", help="the archive folder")
        for name in days:
            sub.add_argument(name, type=day, help="yyyy-MM-dd")
        return sub

    users = add_job(commands.users, "day")
    users.add_argument(
        "--registry",
        action="store_true",
        help="take earlier days from the first-seen registry",
    )
    add_job(commands.backfill)
    add_job(commands.register, "first_day", "last_day")
    add_job(commands.repair, "first_day", "last_day")
    add_job(commands.compact, "last_closed_day")
    add_job(commands.expire, "first_kept_day")
    catchup = add_job(commands.catchup)
    catchup.add_argument(
        "topic_dump", help="the Parquet file or folder with the replayed messages"
    )
    _add_time_field(catchup)
    add_job(commands.deduplicate).add_argument(
        "copy", help="the archive folder whose content is replaced"
    )
    add_job(commands.adopt).add_argument(
        "target", help="the archive folder that receives the rows"
    )


def _add_report_commands(add: AddCommand) -> None:
    listing = "\n".join(
        f"  {name}\n      {_get_help_summary(job)}" for name, job in JOBS.items()
    )
    run = add(
        commands.run,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument(
        "job", choices=list(JOBS), metavar="JOB", help="one of the jobs below"
    )
    run.add_argument("data_dir", help="the data folder")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    export = add(commands.export)
    export.add_argument("table", help="the name of the table")
    for sub in (run, export):
        sub.add_argument(
            "--output",
            help="a new folder for the rows as Parquet; by default the first ones are shown",
        )


def _add_time_field(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--time-field",
        default=FULL_LOG.time_field,
        help="the field that gives a message its day",
    )


def day(text: str) -> str:
    return parse_day(text).isoformat()


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", " percent")


def _validate_and_resolve_args(args: argparse.Namespace) -> None:
    """Check the arguments that depend on each other, and add what follows from them."""
    if args.command is commands.archive:
        longs, ints, texts = map(
            tuple, (args.long_field, args.int_field, args.text_field)
        )
        args.schema = LogSchema.with_types(longs, ints, args.time_field, texts)
        args.console = args.words == ["console"]
        if not args.console:
            if len(args.words) != 4:
                raise ValueError(
                    "archive takes AMOUNT UNIT OUTPUT CHECKPOINT, or the single word console"
                )
            args.amount, args.unit, args.output, args.checkpoint = args.words
    if "amount" in args:
        interval = format_trigger_interval(args.amount, args.unit)
        args.trigger = None if args.once else interval
    elif "once" in args:
        args.trigger = None if args.once else format_trigger_interval(0, "seconds")
    if (
        args.command is commands.stream
        and args.job in commands.ARCHIVE_STREAMS
        and not args.archive
    ):
        raise ValueError(f"{args.job} needs --archive")
    if args.command is commands.tally:
        counts_layout(args.keys, args.table)
    if args.command is commands.run:
        args.parameters = dict(
            _parse_job_parameter(JOBS[args.job], assignment) for assignment in args.set
        )


def _parse_job_parameter(job: Callable, assignment: str) -> tuple[str, object]:
    """A ``NAME=VALUE`` for a job, read as the type of its default; a list is written with commas."""
    name, _, text = assignment.partition("=")
    defaults = {
        p.name: p.default
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    }
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
        )
    if isinstance(defaults[name], tuple):
        return name, tuple(filter(None, text.split(",")))
    return name, int(text) if isinstance(defaults[name], int) else text
