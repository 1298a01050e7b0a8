"""Command-line interface. Run with ``python -m feedlake <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.records import catalogue_fields, format_summary
from feedlake.functions.times import hours_of
from feedlake.jobs import archive, exchange, ingest, instance, post_states, service
from feedlake.jobs.store import Store
from feedlake.jobs.work_list import WorkList
from feedlake.operators import timeline
from feedlake.operators.results import parse_saved_entries
from feedlake.plans.registry import QUERIES
from feedlake.session import get_session
from feedlake.sources import captures, interchange, upkeep
from feedlake.sources.database import CONNECTIONS, URL_SETTING, CatalogueDatabase
from feedlake.sources.streams import read_stream
from feedlake.sources.tables import read_parquet
from feedlake.streaming import cycle, follow_ups, polling, sightings, volume
from feedlake.streaming import ingest as streaming_ingest
from feedlake.streaming.runner import Schedule

Arguments = argparse.Namespace
StreamStarter = Callable[[DataFrame, str, Schedule], StreamingQuery]


def _make_stream_starter(
    start: Callable[..., StreamingQuery], open_table: Callable, subpath: str = ""
) -> StreamStarter:
    return lambda df, store, schedule: start(
        df, open_table(df.sparkSession, store + subpath), schedule
    )


def _start_pending(
    responses: DataFrame, store: str, schedule: Schedule
) -> StreamingQuery:
    spark = responses.sparkSession
    queue = streaming_ingest.queue_table(spark, f"{store}/queue")
    return streaming_ingest.start_pending_details(
        responses, Store(spark, store).catalogue.read, queue, schedule
    )


def _start_follow_ups(
    responses: DataFrame, store: str, schedule: Schedule
) -> StreamingQuery:
    events = follow_ups.event_table(responses.sparkSession, f"{store}/follow_up_events")
    matches = follow_ups.match_table(responses.sparkSession, f"{store}/follow_ups")
    return follow_ups.start_follow_ups(responses, events, matches, schedule)


# Maps each streaming job to its source table and start function.
STREAMS: dict[str, tuple[str, StreamStarter]] = {
    "cycle": ("responses", _make_stream_starter(cycle.start_cycle, cycle.CycleStore)),
    "ingest": ("responses", _make_stream_starter(streaming_ingest.start_ingest, Store)),
    "pending": ("responses", _start_pending),
    "follow-ups": ("responses", _start_follow_ups),
    "cursors": (
        "responses",
        _make_stream_starter(polling.start_cursors, polling.cursor_table, "/cursors"),
    ),
    "sessions": (
        "responses",
        _make_stream_starter(
            polling.start_poll_sessions, polling.session_table, "/sessions"
        ),
    ),
    "alerts": (
        "request_log",
        _make_stream_starter(
            polling.start_rate_limit_alerts, polling.alert_table, "/alerts"
        ),
    ),
    "first-sightings": (
        "catalogue",
        _make_stream_starter(
            sightings.start_first_sightings, sightings.first_sighting_table, "/firsts"
        ),
    ),
    "tags": (
        "catalogue",
        _make_stream_starter(
            sightings.start_tag_counts, sightings.tag_count_table, "/tag_counts"
        ),
    ),
    "volume": (
        "catalogue",
        _make_stream_starter(volume.start_volume, volume.volume_table, "/volume"),
    ),
}


def list_queries(_: Arguments) -> None:
    """List the built-in queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def run_query(args: Arguments) -> None:
    """Run a built-in query on a data directory, and show or write the result."""
    result = QUERIES[args.name](get_session(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows)


def run_ingest(args: Arguments) -> None:
    """Ingest posts from captured pages and from the detail responses they require."""
    print(ingest.ingest(get_session(), args.responses, args.store, args.seed))


def run_append(args: Arguments) -> None:
    """Append posts from individually captured results to a store."""
    spark = get_session()
    results = read_parquet(spark, args.results, "post_results")
    print(
        ingest.append_results(
            results,
            read_parquet(spark, args.collectors, "collectors"),
            Store(spark, args.store),
        )
    )


def run_writer(args: Arguments) -> None:
    """Append posts from one instance's responses to a catalogue shared with concurrent writers."""
    responses = read_parquet(get_session(), args.responses, "responses")
    catalogue_path = Store(responses.sparkSession, args.store).catalogue.path
    print(
        f"{instance.append_responses(responses, catalogue_path, args.batches)} rows inserted"
    )


def run_requests(args: Arguments) -> None:
    """Add one instance's candidates to the shared work list, and store its details."""
    store = Store(get_session(), args.store)
    responses = read_parquet(store.spark, args.responses, "responses")
    print(
        instance.update_work_list(
            responses, store.catalogue.path, store.requests.path, args.batches
        )
    )


def list_due(args: Arguments) -> None:
    """Show the posts in the shared work list that have waited longest for a detail fetch."""
    store = Store(get_session(), args.store)
    due = WorkList(store.spark, store.requests.path, store.catalogue).due(args.instance)
    due.orderBy("due_since", "candidate_id").show(args.rows, truncate=False)


def list_assigned(args: Arguments) -> None:
    """Show the instance assigned to fetch each due post, with failover from inactive instances to active ones."""
    store = Store(get_session(), args.store)
    assignments = WorkList(
        store.spark, store.requests.path, store.catalogue
    ).assignments(args.as_of)
    filtered = (
        assignments.filter(F.col("assigned_to") == args.instance)
        if args.instance
        else assignments
    )
    filtered.orderBy("due_since", "candidate_id").show(args.rows, truncate=False)


def run_refresh(args: Arguments) -> None:
    """Incrementally refresh a store's post states table from new catalogue rows."""
    store = Store(get_session(), args.store)
    print(
        f"{post_states.refresh(store.spark, store.catalogue.path, f'{store.path}/post_states')} sightings folded in"
    )


def list_followers(args: Arguments) -> None:
    """List the streams and jobs that consume a store's tables, and each one's backlog of unread files."""
    for name, table in cycle.CycleStore(get_session(), args.store).day_tables().items():
        for follower, backlog in upkeep.get_backlogs(table).items():
            print(
                f"{name}: {follower} has {backlog.unread} files unread, of which {backlog.held} have expired"
            )


def run_unfollow(args: Arguments) -> None:
    """Unregister a decommissioned follower, so the store no longer retains expired files for it."""
    tables = cycle.CycleStore(get_session(), args.store).day_tables()
    followed = [
        table
        for table in tables.values()
        if args.follower.rstrip("/") in table.snapshot().followers
    ]
    if not followed:
        raise SystemExit(f"{args.follower} follows no table of {args.store}")
    for table in followed:
        table.unfollow(args.follower)


def run_lookup(args: Arguments) -> None:
    """Show the sightings of a few posts, scanning only the parts of the catalogue that contain them."""
    df = Store(get_session(), args.store).catalogue.sightings_of(args.post_ids)
    columns = catalogue_fields(
        "tweet_id",
        "created_at",
        "source_instance",
        "tweet_source",
        "favorite_count",
        "text",
    )
    df.select(columns).orderBy("tweet_id", "created_at").show(args.rows, truncate=40)


def run_compaction(args: Arguments) -> None:
    """Compact the small files of a store's closed hours. Safe to run alongside writers, readers and streams."""
    for table, stats in (
        cycle.CycleStore(get_session(), args.store).compact(args.as_of).items()
    ):
        print(f"{table}: {stats.files_before} files merged into {stats.files_after}")


def run_pull(args: Arguments) -> None:
    """Archive new rows from the database configured in spark.feedlake.database.url to a store."""
    spark = get_session()
    url = spark.conf.get(URL_SETTING, None)
    catalogue_path = Store(spark, args.store).catalogue.path
    print(f"{archive.pull(spark, url, catalogue_path, args.connections)} rows added")


def run_push(args: Arguments) -> None:
    """Like publish, but send only the rows that were appended since the last push."""
    store = Store(get_session(), args.store)
    url = store.spark.conf.get(URL_SETTING, None)
    progress_path = f"{store.path}/_progress/push"
    print(
        f"{archive.push(store.spark, url, store.catalogue.path, progress_path, args.connections)} rows inserted"
    )


def run_service(args: Arguments) -> None:
    """Ingest responses, expire old rows, and report row counts per instance."""
    settings = service.ServiceSettings(
        args.responses, args.store, args.as_of, args.seed
    )
    service.run_service(get_session(), settings).orderBy("source_instance").show(
        args.rows, truncate=False
    )


def run_retention(args: Arguments) -> None:
    """Expire the rows of a store that are more than 30 days old."""
    for table, stats in (
        cycle.CycleStore(get_session(), args.store).apply_retention(args.as_of).items()
    ):
        print(
            f"{table}: {stats.deleted} rows deleted, {stats.retired} retired but still in storage"
        )


def list_retired(args: Arguments) -> None:
    """List what can be purged from a store: files retired by retention, and uncommitted output of killed runs."""
    store = cycle.CycleStore(get_session(), args.store)
    for path in store.retired_files() + store.abandoned_drafts(datetime.now(UTC)):
        print(path)


def run_stream(args: Arguments) -> None:
    """Run a streaming job on a directory of incoming files."""
    table, start = STREAMS[args.job]
    checkpoint = "-".join(
        filter(None, [f"{args.store}/_progress/{args.job}", args.instance])
    )
    stream_df = read_stream(
        get_session(), args.inbox, table, args.files_per_batch, args.format, checkpoint
    )
    trigger_interval = None if args.once else timedelta(seconds=args.every)
    maintenance = service.periodic_maintenance(
        cycle.CycleStore(stream_df.sparkSession, args.store), args.retention
    )
    start(
        stream_df, args.store, Schedule(checkpoint, trigger_interval, maintenance)
    ).awaitTermination()


def run_export(args: Arguments) -> None:
    """Export a store's catalogue as CSV files with JSON-encoded records."""
    interchange.write_dump(Store(get_session(), args.store).catalogue.read(), args.out)


def run_publish(args: Arguments) -> None:
    """Append a store's catalogue to the database configured in spark.feedlake.database.url."""
    spark = get_session()
    database = CatalogueDatabase(
        spark, spark.conf.get(URL_SETTING, None), connections=args.connections
    )
    df = Store(spark, args.store).catalogue.read(
        hours_of(args.day) if args.day else None
    )
    print(f"{database.append(df)} rows inserted")
    if args.retention:
        print(f"{database.apply_retention(datetime.now(UTC))} expired rows deleted")


def _read_dump(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.format == "csv":
        return interchange.read_dump(spark, args.dump)
    return read_parquet(spark, args.dump, "catalogue_dump")


def run_import(args: Arguments) -> None:
    """Validate another site's export and load it into a dedicated store."""
    spark = get_session()
    quarantine = exchange.quarantine_table(spark, f"{args.store}/quarantine")
    print(
        exchange.import_dump(
            _read_dump(spark, args), Store(spark, args.store).catalogue, quarantine
        )
    )


def run_merge(args: Arguments) -> None:
    """Merge another site's export into a store's current posts table."""
    spark = get_session()
    target = exchange.current_posts_table(spark, f"{args.store}/current_posts")
    exchange.init_current_posts(Store(spark, args.store).catalogue.read(), target)
    exchange.merge_dump(
        _read_dump(spark, args),
        target,
        exchange.quarantine_table(spark, f"{args.store}/quarantine"),
    )


def run_inspect(args: Arguments) -> None:
    """Print summaries of the posts in a directory of saved entries or pages."""
    spark = get_session()
    if args.pages:
        posts = timeline.posts(
            captures.read_saved_pages(spark, args.folder, "saved")
        ).orderBy("response_id", "seq")
    else:
        posts = parse_saved_entries(
            captures.read_documents(spark, args.folder)
        ).orderBy("file_name", "seq")
    for (text,) in posts.select(format_summary(F.col("post"))).take(args.rows):
        print(text, end="\n\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    options = {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "a name from the queries command",
        },
        "job": {"choices": list(STREAMS)},
        "folder": {"help": "folder of .json files"},
        "follower": {
            "help": "its checkpoint or progress folder, as the followers command shows it"
        },
        "post_ids": {"nargs": "+", "metavar": "POST_ID"},
        "--instance": {
            "help": "the name of this instance, where several share the store"
        },
        "--batches": {
            "type": int,
            "default": instance.BATCHES,
            "help": "in how many steps the rows become visible",
        },
        "--data": {
            "required": True,
            "help": "folder that holds <table>.parquet, a store, or a stored catalogue",
        },
        "--store": {
            "required": True,
            "help": "folder of the catalogue and its companion tables",
        },
        "--responses": {
            "required": True,
            "help": "Parquet table of captured responses",
        },
        "--results": {"required": True, "help": "Parquet table of single post results"},
        "--collectors": {
            "required": True,
            "help": "Parquet table of the collectors' settings",
        },
        "--inbox": {"required": True, "help": "folder in which files arrive"},
        "--dump": {"required": True, "help": "the other site's export"},
        "--seed": {"help": "Parquet table of an existing catalogue to copy in first"},
        "--to": {"required": True, "dest": "out", "help": "new folder to write"},
        "--out": {"help": "new Parquet folder for the result"},
        "--rows": {"type": int, "default": 100, "help": "how many rows to print"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "ISO time; default now",
        },
        "--day": {
            "type": date.fromisoformat,
            "action": "append",
            "help": "only this UTC day; may be repeated",
        },
        "--connections": {
            "type": int,
            "default": CONNECTIONS,
            "help": "tasks that talk to the database at once",
        },
        "--format": {"choices": ["parquet", "json"], "default": "parquet"},
        "--dump-format": {
            "choices": ["csv", "parquet"],
            "default": "csv",
            "dest": "format",
        },
        "--every": {"type": float, "default": 30, "help": "seconds between batches"},
        "--once": {"action": "store_true", "help": "catch up and stop"},
        "--files-per-batch": {
            "type": int,
            "help": "the most files that one batch takes",
        },
        "--retention": {
            "action": "store_true",
            "help": "also expire rows that are more than 30 days old",
        },
        "--pages": {
            "action": "store_true",
            "help": "the files are whole timeline pages",
        },
    }
    commands = {
        "queries": (list_queries, ""),
        "query": (run_query, "name --data --out --rows"),
        "ingest": (run_ingest, "--responses --store --seed"),
        "append": (run_append, "--results --collectors --store"),
        "write": (run_writer, "--responses --store --batches"),
        "request": (run_requests, "--responses --store --batches"),
        "due": (list_due, "--store --instance --rows"),
        "assigned": (list_assigned, "--store --instance --as-of --rows"),
        "refresh": (run_refresh, "--store"),
        "followers": (list_followers, "--store"),
        "unfollow": (run_unfollow, "follower --store"),
        "lookup": (run_lookup, "post_ids --store --rows"),
        "compact": (run_compaction, "--store --as-of"),
        "service": (run_service, "--responses --store --seed --as-of --rows"),
        "retention": (run_retention, "--store --as-of"),
        "retired": (list_retired, "--store"),
        "stream": (
            run_stream,
            "job --inbox --store --instance --format --every --once --files-per-batch --retention",
        ),
        "export": (run_export, "--store --to"),
        "publish": (run_publish, "--store --day --connections --retention"),
        "push": (run_push, "--store --connections"),
        "pull": (run_pull, "--store --connections"),
        "import": (run_import, "--dump --dump-format --store"),
        "merge": (run_merge, "--dump --dump-format --store"),
        "inspect": (run_inspect, "folder --pages --rows"),
    }
    parser = argparse.ArgumentParser(prog="feedlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    args.run(args)
