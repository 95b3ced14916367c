"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from slateworks.functions.time import as_utc
from slateworks.jobs import (
    batch_features,
    ranker,
    recommendations,
    retriever,
    training_sets,
)
from slateworks.jobs.backfill import backfill
from slateworks.jobs.backtest import backtest
from slateworks.jobs.catalog import reload_catalog
from slateworks.jobs.refresh import refresh
from slateworks.jobs.replay_drill import ReplayDrill
from slateworks.jobs.validation import InvalidLogError, validate_log
from slateworks.models.folder import ModelFolder
from slateworks.operators.candidates import RetrievalMode
from slateworks.operators.recommend import (
    RankingMode,
    Recommender,
    ServingState,
    requesting_user_ids,
)
from slateworks.operators.training_sets import clicked_examples
from slateworks.plans.index import all_queries
from slateworks.schemas import (
    CATALOG_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SERVING_LOG_SCHEMA,
)
from slateworks.session import build_session
from slateworks.sources import csv_files, files, messages
from slateworks.sources.arriving_files import EventLogSource
from slateworks.sources.database import scan_events
from slateworks.sources.event_log import RETENTION_DAYS, EventLog
from slateworks.sources.log_table import LogTable
from slateworks.sources.serving_log import ServingLog
from slateworks.sources.tables import replace_table, stream_parquet
from slateworks.sources.topics import FileTopic, KafkaTopic, Topic
from slateworks.streaming import counters, histories
from slateworks.streaming.closing import FinalizedMinuteCounts, ExpiryNotices
from slateworks.streaming.ingest import start_ingest
from slateworks.streaming.labels import ImpressionLabels
from slateworks.streaming.live_serving import LiveServing
from slateworks.streaming.online_store import OnlineStore
from slateworks.streaming.readers import ConsumerMetrics
from slateworks.streaming.responses import ResponseStore
from slateworks.streaming.runner import (
    CheckpointMismatchError,
    RebuildRequiredError,
    await_all,
)
from slateworks.workspace import scratch_space

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Tables that the `stream` subcommand can maintain.
_STREAMING_TABLES = {
    "user-stats": counters.UserStats,
    "user-state": histories.UserState,
    "category-clicks": counters.CategoryClicks,
    "recent-items": histories.RecentItems,
    "fatigue": histories.FatigueCounts,
    "item-stats": counters.ItemStats,
    "item-popularity": counters.ItemPopularity,
    "trending-items": counters.TrendingItems,
    "event-rates": counters.EventRates,
    "impression-labels": ImpressionLabels,
    "served-counts": counters.ServedCounts,
}


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "log": {"required": True, "help": "folder of the day-partitioned event log"},
    "catalog": {"required": True, "help": "Parquet table of the items"},
    "models": {"required": True, "help": "model folder"},
    "out": {"required": True, "help": "where the result is written"},
    "topic": {
        "required": True,
        "help": "folder of message files, or with --kafka the topic's name",
    },
    "kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "progress": {"required": True, "help": "this stream's own progress folder"},
    "quarantine": {"required": True, "help": "table of the malformed messages"},
    "every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running, with a batch at this interval",
    },
    "batch-size": {
        "type": int,
        "help": "the most files, or Kafka messages, that one batch takes",
    },
    "records": {
        "help": "folder in which the reader records each batch's position, counts and seconds"
    },
    "recorded": {
        "required": True,
        "help": "folder that the readers were given as --records",
    },
    "messages": {"required": True, "help": "Parquet table of recorded messages"},
    "flush-until": {
        "type": _parse_timestamp,
        "help": "the topic is complete up to this time: answer what waits for it",
    },
    "cut": {
        "type": _parse_timestamp,
        "help": "ISO-8601 time at which state is frozen; by default where training ends",
    },
    "sql-name": {
        "required": True,
        "help": "name of the log's table in Spark's catalog",
    },
    "keep": {
        "required": True,
        "choices": _STREAMING_TABLES,
        "help": "the table to keep current",
    },
    "source": {
        "required": True,
        "help": "folder of the event log or, for served-counts, of the serving log",
    },
    "store": {"required": True, "help": "folder of the table that is kept current"},
    "online-store": {
        "help": "folder that the online-store command keeps; far cheaper to serve from than the log"
    },
    "url": {"required": True, "help": "JDBC URL of the database"},
    "table": {"required": True, "help": "the database's table of events"},
    "since": {
        "required": True,
        "type": _parse_timestamp,
        "help": "ISO-8601 time of the earliest event wanted",
    },
    "staging": {"required": True, "help": "folder of the staged CSV files"},
    "ledger": {"required": True, "help": "table of the finished days"},
    "csv": {"required": True, "help": "the catalog file"},
    "training-set": {"required": True, "help": "a written training set"},
    "requests": {"required": True, "help": "Parquet table of the waiting requests"},
    "now": {"type": _parse_timestamp, "help": "ISO-8601 time to take as the present"},
    "days-back": {"type": int, "help": "keep only the examples of this many days"},
    "keep-days": {"type": int, "default": RETENTION_DAYS},
    "retrieval-mode": {
        "type": RetrievalMode,
        "choices": RetrievalMode,
        "default": RetrievalMode.TWO_TOWER_ONLY,
    },
    "ranking-mode": {
        "type": RankingMode,
        "choices": RankingMode,
        "default": RankingMode.MODEL,
    },
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "data folder with one Parquet table per name"},
    "save": {
        "metavar": "PATH",
        "help": "write the result to this new folder instead of showing its first rows",
    },
}

_SERVING_OPTIONS = (
    "requests",
    "online-store|log",
    "models",
    "now",
    "retrieval-mode",
    "ranking-mode",
)
_LIVE_OPTIONS = (
    "progress",
    "every",
    "batch-size",
    "flush-until",
    "retrieval-mode",
    "ranking-mode",
)

_commands: list[
    tuple[str, Callable[[SparkSession, Arguments], None], tuple[str, ...]]
] = []


def _command(name: str, *options: str) -> Callable:
    """Register a subcommand. Options joined by ``|`` form a required, mutually exclusive group."""

    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        _commands.append((name, handler, options))
        return handler

    return register


def _read_events(spark: SparkSession, args: Arguments) -> DataFrame:
    log = EventLog(spark, args.log)
    if not log.days():
        raise FileNotFoundError(f"{args.log} holds no day of an event log.")
    return log.read()


def _open_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, args.batch_size)
    return FileTopic(spark, args.topic, args.batch_size)


def _load_serving_state(requests: DataFrame, args: Arguments) -> ServingState:
    spark = requests.sparkSession
    user_ids = requesting_user_ids(requests)
    if args.log:
        return ServingState.from_events(
            _read_events(spark, args), args.clock(), user_ids
        )
    return _open_online_store(spark, args.online_store).tables.serving_state(
        args.clock(), user_ids
    )


def _open_online_store(spark: SparkSession, path: str) -> OnlineStore:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no online store at {path}.")
    return OnlineStore(spark, path)


def _open_reader_records(
    spark: SparkSession, args: Arguments
) -> ConsumerMetrics | None:
    return ConsumerMetrics(spark, args.records) if args.records else None


@_command(
    "ingest",
    "topic",
    "kafka",
    "log",
    "quarantine",
    "progress",
    "every",
    "batch-size",
    "records",
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the topic's events into the event log with exactly-once semantics."""
    ingest_args = (
        _open_topic(spark, args),
        EventLog(spark, args.log),
        args.quarantine,
        args.progress,
    )
    start_ingest(
        *ingest_args, args.every, records=_open_reader_records(spark, args)
    ).awaitTermination()


@_command(
    "online-store",
    "topic",
    "kafka",
    "store",
    "progress",
    "every",
    "batch-size",
    "records",
)
def _update_online_store(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the online store's user, item, fatigue and popularity features."""
    store = OnlineStore(spark, args.store)
    store.start(
        _open_topic(spark, args),
        args.progress,
        args.every,
        _open_reader_records(spark, args),
    ).awaitTermination()


@_command("sample-offsets", "topic", "recorded")
def _sample_offsets(spark: SparkSession, args: Arguments) -> None:
    """Record consumer lag for a file-based topic."""
    offsets = FileTopic(spark, args.topic).offsets(f"{args.recorded}/topic-offsets")
    ConsumerMetrics(spark, args.recorded).sample(offsets)


@_command("drill", "messages", "out", "batch-size")
def _run_replay_drill(spark: SparkSession, args: Arguments) -> None:
    """Replay recorded messages day by day into an isolated log and store, and show consumer lag and timings."""
    drill = ReplayDrill(spark, args.out, args.batch_size)
    drill.run(
        spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages),
        EventLog(spark, f"{args.out}/log"),
    )
    drill.report().orderBy("arrival_date", "consumer_group").show(100)


@_command("close-minutes", "log", "out", "progress", "every", "batch-size")
def _finalize_minute_windows(spark: SparkSession, args: Arguments) -> None:
    """Publish each minute's funnel counts once, when its window closes, and record late events as corrections."""
    source = EventLogSource(spark, args.log, args.batch_size)
    await_all(
        *FinalizedMinuteCounts(spark, args.out).start(source, args.progress, args.every)
    )


@_command("expiry-notices", "log", "out", "progress", "every", "batch-size")
def _emit_expiry_notices(spark: SparkSession, args: Arguments) -> None:
    """Emit one notice for each user state or fatigue counter that expires."""
    source = EventLogSource(spark, args.log, args.batch_size)
    await_all(*ExpiryNotices(spark, args.out).start(source, args.progress, args.every))


@_command("stream", "keep", "source", "store", "progress", "every", "batch-size")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update one streaming table as files arrive in a log."""
    job = _STREAMING_TABLES[args.keep](spark, args.store)
    if isinstance(job, counters.ServedCounts):
        query = job.start(
            stream_parquet(spark, args.source, SERVING_LOG_SCHEMA, args.batch_size),
            args.progress,
            args.every,
        )
    else:
        query = job.follow(
            EventLog(spark, args.source), args.progress, args.every, args.batch_size
        )
    query.awaitTermination()


@_command("import-database", "url", "table", "log", "since", "now")
def _import_database(spark: SparkSession, args: Arguments) -> None:
    """Import events from a relational database, skipping those already in the log."""
    inserted = EventLog(spark, args.log).insert_absent(
        scan_events(spark, args.url, args.table, args.since, args.now)
    )
    logger.info("%d events imported", inserted.count())


@_command("replay", "log", "topic", "kafka", "now")
def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay the event log to a new topic so that consumers can rebuild their state."""
    _open_topic(spark, args).publish(
        messages.encode_events(_read_events(spark, args), args.now)
    )


@_command("backfill", "staging", "log", "ledger", "catalog")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a backfill of the event log from staged CSV files."""
    backfill(
        args.staging, EventLog(spark, args.log), args.ledger, args.catalog
    ).orderBy("event_date").show(100)


@_command("reload-catalog", "csv", "catalog")
def _reload_catalog(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the item catalog with the contents of a CSV file."""
    reload_catalog(spark, args.csv, args.catalog)


@_command("export", "log", "out")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the event log as daily gzipped CSV files."""
    csv_files.export_events(_read_events(spark, args), args.out)


@_command("expired-days", "log", "now", "keep-days")
def _list_expired_partitions(spark: SparkSession, args: Arguments) -> None:
    """Print the paths of log partitions that are past retention. Nothing is deleted."""
    log = EventLog(spark, args.log)
    for day in log.expired_days(args.now.date(), args.keep_days):
        print(log.day_folder(day))


@_command("log-table", "log", "sql-name", "now", "keep-days")
def _sync_log_table(spark: SparkSession, args: Arguments) -> None:
    """Register new log partitions in a catalog table and drop those past retention. No files are deleted."""
    table = LogTable(EventLog(spark, args.log), args.sql_name)
    table.expire(args.now.date(), args.keep_days)
    logger.info("%d days added to %s", len(table.sync()), args.sql_name)


@_command("validate", "log", "catalog")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate the event log and exit with status 1 if it is unsuitable for training."""
    validate_log(
        _read_events(spark, args),
        spark.read.schema(CATALOG_SCHEMA).parquet(args.catalog),
    )


@_command("hourly-features", "log", "out", "store", "now")
def _publish_hourly_features(spark: SparkSession, args: Arguments) -> None:
    """Write and publish features for the windows ending at the latest hour boundary."""
    window_end = args.now.replace(minute=0, second=0, microsecond=0)
    store = batch_features.BatchFeatureStore(spark, args.store)
    batch_features.run_hourly_features(
        _read_events(spark, args), window_end, args.out, store
    )


@_command("ranking-set", "log", "out", "days-back", "now")
def _write_ranking_set(spark: SparkSession, args: Arguments) -> None:
    """Write the ranker's training set."""
    training_sets.build_ranking_set(
        _read_events(spark, args), args.out, args.days_back, args.now
    )


@_command("retrieval-set", "log", "out", "days-back", "now")
def _write_retrieval_set(spark: SparkSession, args: Arguments) -> None:
    """Write the retriever's training set."""
    training_sets.build_retrieval_set(
        _read_events(spark, args), args.out, args.days_back, args.now
    )


@_command("train-ranker", "training-set", "models")
def _train_ranker(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the click ranker."""
    ranker.train_ranker(
        spark.read.parquet(args.training_set), ModelFolder(spark, args.models)
    )


@_command("train-retriever", "training-set", "models")
def _train_retriever(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the two-tower retriever."""
    retriever.train_retriever(
        spark.read.parquet(args.training_set), ModelFolder(spark, args.models)
    )


@_command("fine-tune", "log", "models", "out")
def _fine_tune(spark: SparkSession, args: Arguments) -> None:
    """Fine-tune the user tower on all clicks in the log and save the retriever to a separate model directory."""
    clicks = clicked_examples(_read_events(spark, args))
    retriever.fine_tune(
        clicks, ModelFolder(spark, args.models), ModelFolder(spark, args.out)
    ).show()


@_command("embed-items", "log", "models", "out")
def _embed_items(spark: SparkSession, args: Arguments) -> None:
    """Recompute and write item embeddings using the saved item tower."""
    retriever.refresh_item_embeddings(
        _read_events(spark, args), ModelFolder(spark, args.models), args.out
    )


@_command("export-pipelines", "models", "out")
def _export_pipelines(spark: SparkSession, args: Arguments) -> None:
    """Export the ranker and the towers as Spark ML pipelines that take raw counters as input."""
    logger.info(
        "exported: %s",
        ModelFolder(spark, args.models).export_pipelines(ModelFolder(spark, args.out)),
    )


@_command("backtest", "log", "models", "out", "cut")
def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Generate recommendations in every mode from point-in-time state and evaluate them against subsequent clicks."""
    replace_table(
        backtest(_read_events(spark, args), ModelFolder(spark, args.models), args.cut),
        args.out,
    ).show()


@_command("lookup", "store", "requests", "out", "now")
def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Fetch each requesting user's streaming and hourly features from the online store."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    replace_table(
        _open_online_store(spark, args.store).look_up(requests, args.now), args.out
    )


@_command(
    "serve", "topic", "kafka", "requests", "store", "models", "out", *_LIVE_OPTIONS
)
def _serve(spark: SparkSession, args: Arguments) -> None:
    """Update the online store and serve each request from its state as of the next five-minute boundary."""
    models = ModelFolder(spark, args.models)
    requests = stream_parquet(spark, args.requests, REQUEST_SCHEMA)
    serving = LiveServing(
        spark, args.store, models, args.out, args.retrieval_mode, args.ranking_mode
    )
    serving.start(
        _open_topic(spark, args), requests, args.progress, args.every
    ).awaitTermination()
    if args.flush_until:
        serving.flush(_open_topic(spark, args), args.progress, args.flush_until)


@_command("serving-report", "data", "out")
def _write_serving_report(spark: SparkSession, args: Arguments) -> None:
    """Write source mix, hit rate, score diversity and served totals reports for a data directory's serving log."""
    recommendations.write_serving_reports(ServingLog(spark, args.data), args.out)


@_command("recommend", *_SERVING_OPTIONS, "out")
def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Serve a table of requests and append the responses to the serving log."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    state = _load_serving_state(requests, args)
    models = ModelFolder(spark, args.models)
    recommendations.serve_requests(
        requests, state, models, args.out, args.retrieval_mode, args.ranking_mode
    )


@_command("respond", *_SERVING_OPTIONS, "store", "progress", "every")
def _serve_request_stream(spark: SparkSession, args: Arguments) -> None:
    """Serve requests as their files arrive, using the latest state and models for each micro-batch."""

    def load_latest_recommender(requests: DataFrame) -> Recommender:
        state = _load_serving_state(requests, args)
        models = ModelFolder(spark, args.models)
        return recommendations.load_recommender(
            state, models, args.retrieval_mode, args.ranking_mode
        )

    responses = ResponseStore(
        spark, args.store, load_latest_recommender, ServingLog(spark, args.store)
    )
    responses.start(
        stream_parquet(spark, args.requests, REQUEST_SCHEMA), args.progress, args.every
    ).awaitTermination()


@_command("refresh", "log", "out", "now")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the training sets, retrain both models and write new recommendations for every user."""
    refresh(_read_events(spark, args), args.now, args.out)


@_command("query", "name", "data", "save")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a data directory."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="slateworks", description="Spark jobs for a recommender's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler, options in _commands:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option.split("|"):
                    exclusive_group.add_argument(
                        f"--{alternative}", help=_OPTIONS[alternative]["help"]
                    )
            else:
                subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv, Arguments(now=None, batch_size=None))
    fixed_time = args.now
    args.clock = lambda: fixed_time or datetime.now(UTC)
    args.now = args.clock()

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"slateworks {args.command}")
    try:
        with scratch_space(spark):
            args.run(spark, args)
    except (InvalidLogError, RebuildRequiredError, CheckpointMismatchError) as error:
        logger.error("%s", error)
        return 1
    return 0
