"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from studylake.cli import options
from studylake.cli.options import CommandRegistry, schema_from_args
from studylake.sources.tables import read_tables
from studylake.streaming.drift import DriftingTiers
from studylake.streaming.follows import TrendingSubjects, UniqueFollows
from studylake.streaming.health import FeedHealth
from studylake.streaming.ingest import stream_ingest
from studylake.streaming.matching import FollowsWithSession
from studylake.streaming.runner import (
    BATCH_INTERVAL,
    StreamRun,
    read_archive_stream,
    read_line_stream,
)
from studylake.streaming.sessions import (
    HourlySessions,
    LastSeen,
    SessionsByCourse,
    StudyPeriods,
)
from studylake.streaming.tiers import UserTiers

# Maps each job name to (job class, streaming inputs, static tables).
_LIVE_JOBS = {
    "sessions_per_hour": (HourlySessions, ["sessions"], []),
    "study_periods": (StudyPeriods, ["sessions"], []),
    "student_last_seen": (LastSeen, ["sessions"], []),
    "sessions_by_course": (SessionsByCourse, ["sessions"], ["students", "courses"]),
    "dedupe_follows": (UniqueFollows, ["follows"], []),
    "trending_subjects": (TrendingSubjects, ["follows"], []),
    "follows_with_session": (FollowsWithSession, ["follows", "sessions"], []),
    "feed_health": (FeedHealth, ["sessions", "follows"], []),
    "user_tiers": (UserTiers, ["clicks"], ["page_events"]),
    "adapt_tier_model": (DriftingTiers, ["clicks"], ["page_events"]),
}


def add_commands(commands: CommandRegistry) -> None:
    stream = commands.add(
        "stream", _run_stream, options.schema, options.lake_root, _add_trigger_arguments
    )
    stream.add_argument("name", help="the stream's name")
    layout = stream.add_mutually_exclusive_group(required=True)
    layout.add_argument(
        "--run-date", type=date.fromisoformat, help="write to NAME/YYYY/MM/DD"
    )
    layout.add_argument(
        "--by-event-date", action="store_true", help="partition by rows' own dates"
    )
    stream.add_argument("--source", default="text", help="text, socket or kafka")
    options.add_key_value_option(
        stream, "--option", "an option of the source, such as path, host or port"
    )

    live = commands.add("live", _run_live, options.lake_root, _add_trigger_arguments)
    live.add_argument("name", choices=_LIVE_JOBS)
    for feed in ("sessions", "follows", "clicks"):
        live.add_argument(
            f"--{feed}", help=f"the folder in which archived {feed} arrive"
        )
    live.add_argument(
        "--tables", help="the folder of stored tables, for jobs that need some"
    )
    live.add_argument(
        "--refresh-seconds",
        type=int,
        default=60,
        help="how often unfinished rows are stored",
    )


def _add_trigger_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", required=True, help="the folder of streams' checkpoints"
    )
    parser.add_argument(
        "--interval", default=BATCH_INTERVAL, help="the time between batches"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once nothing is left to read"
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream JSON Lines from a directory, a socket or Kafka into the lake."""
    sink_args = (args.lake_root, args.checkpoints, args.run_date)
    job = stream_ingest(
        spark, args.name, schema_from_args(args), *sink_args, args.interval, args.drain
    )
    job.start(
        read_line_stream(spark, args.source, **dict(args.option))
    ).awaitTermination()


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a live table as archived records arrive."""
    job_class, feeds, tables = _LIVE_JOBS[args.name]
    required_args = [*feeds, "tables"] if tables else feeds
    if missing_flags := [f"--{name}" for name in required_args if not vars(args)[name]]:
        raise ValueError(f"{args.name} needs {' and '.join(missing_flags)}")

    output, checkpoint = (
        f"{root}/{args.name}" for root in (args.lake_root, args.checkpoints)
    )
    run = StreamRun(spark, output, checkpoint, args.interval, args.drain)
    job = job_class(run, *read_tables(spark, args.tables, *tables))
    query = job.start(*(read_archive_stream(spark, vars(args)[feed]) for feed in feeds))
    while not query.awaitTermination(args.refresh_seconds):
        job.result()
    job.result().show(truncate=40)
