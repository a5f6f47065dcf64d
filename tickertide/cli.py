"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertide.analytics import queries as reports
from tickertide.functions.times import HOUR
from tickertide.jobs import (
    cycle,
    database,
    dictionary,
    ingest,
    metrics,
    prices,
    restatement,
    serving,
)
from tickertide.jobs import queries as batch_jobs
from tickertide.jobs.store import Store
from tickertide.models import queries as models
from tickertide.plans.metrics import LOOKBACK
from tickertide.plans.serving import token_index
from tickertide.quality import queries as audits
from tickertide.session import build_session
from tickertide.sources.inputs import Inputs
from tickertide.sources.jdbc import Database
from tickertide.sources.scratch import scratch_space
from tickertide.sources.sinks import insert_ignore
from tickertide.streaming import logs, totals
from tickertide.streaming import prices as price_streams
from tickertide.streaming import queries as replays
from tickertide.streaming.batches import Run
from tickertide.streaming.metrics import MetricsStream

# JDBC URLs contain passwords, so read them from environment variables instead of CLI arguments.
SCANNER_URL_ENV_VAR = "TICKERTIDE_SCANNER_URL"
API_URL_ENV_VAR = "TICKERTIDE_API_URL"

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (batch_jobs, replays, audits, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = tuple(
    name.removeprefix("stream_") for name in QUERIES if name.startswith("stream_")
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and clean up its intermediate files."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        args.job(Inputs(spark, args.inputs), Store(spark, args.store), args)


def _cycle(inputs: Inputs, store: Store, args: argparse.Namespace) -> None:
    """run ingest, prices, metrics and serving for one hour"""
    cycle.run_cycle(inputs, store, args.end)


def _sync(inputs: Inputs, store: Store, args: argparse.Namespace) -> None:
    """run the cycle from the scanner's database into the API's"""
    scanner_db, api_db = (
        Database(store.spark, os.environ[name])
        for name in (SCANNER_URL_ENV_VAR, API_URL_ENV_VAR)
    )
    database.sync_databases(
        scanner_db, api_db, inputs.dictionary, inputs.listing_pages, store, args.end
    )


def _ingest(inputs: Inputs, store: Store, args: argparse.Namespace) -> None:
    """clean and store the mention rows that were not ingested yet"""
    copied_ids = inputs.copied_ids if args.skip_copied else None
    ingest.ingest(
        inputs.mentions,
        inputs.dictionary,
        store.cleaned,
        store.progress,
        copied_ids,
        args.limit,
    )


def _prices(inputs: Inputs, store: Store, _: argparse.Namespace) -> None:
    """replace the price table with the newest load of listings"""
    prices.load_prices(inputs.listing_pages, store.prices, store.listing_rejects)


def _price_logs(inputs: Inputs, store: Store, _: argparse.Namespace) -> None:
    """append new listings and quotes to their logs"""
    prices.append_listings(inputs.listing_pages, store.price_log, store.listing_rejects)
    prices.append_quotes(inputs.quote_pages, store.quote_log, store.quote_rejects)


def _metrics(_: Inputs, store: Store, args: argparse.Namespace) -> None:
    """store the metrics of the day before --end"""
    metrics.update_metrics(store.cleaned, store.metrics, args.end - LOOKBACK, args.end)


def _backfill(_: Inputs, store: Store, args: argparse.Namespace) -> None:
    """store the metrics that daily runs from --start through --end would have stored"""
    metrics.backfill(
        store.cleaned.read(args.start, args.end), store.metrics, args.start, args.end
    )


def _restate(inputs: Inputs, store: Store, _: argparse.Namespace) -> None:
    """correct the full-history metrics after new, late and revised deliveries"""
    mentions_table = store.revised_mentions
    metrics_table = store.restated_metrics
    restatement.seed_history(
        inputs.mentions, inputs.dictionary, mentions_table, metrics_table
    )
    corrections = restatement.restate_metrics(
        mentions_table,
        metrics_table,
        inputs.deliveries,
        inputs.dictionary,
        store.metric_corrections,
        store.delivery_rejects,
    )
    print(f"{corrections.count()} rows corrected")


def _serve(_: Inputs, store: Store, __: argparse.Namespace) -> None:
    """rebuild the five API tables"""
    serving.refresh_serving(store.metrics, store.prices, store.serving)


def _index(_: Inputs, store: Store, __: argparse.Namespace) -> None:
    """add newly noticed symbols to the token index"""
    insert_ignore(token_index(store.metrics.read()), store.token_index)


def _reclean(inputs: Inputs, store: Store, _: argparse.Namespace) -> None:
    """correct the stored symbols after the dictionary has changed"""
    print(
        f"{dictionary.renormalize_symbols(inputs.mentions, inputs.dictionary, store.cleaned).count()} rows changed"
    )


def _stream(inputs: Inputs, store: Store, args: argparse.Namespace) -> None:
    """run a streaming job on the files that land in the input folders"""
    config = Run(store.path(f"_checkpoints/{args.name}"), args.interval)
    _start_stream(args.name, inputs, store, config).awaitTermination()


def _start_stream(name: str, inputs: Inputs, store: Store, run: Run) -> StreamingQuery:
    sources = Inputs(inputs.spark, inputs.folder, streaming=True)
    match name:
        case "clean_ingest":
            return logs.stream_clean_ingest(
                sources.deliveries, inputs.dictionary, store, run
            )
        case "metrics":
            return MetricsStream(store, period_seconds=HOUR).start(
                sources.mentions, inputs.dictionary, run
            )
        case "serving":
            return logs.stream_serving(store.metrics.read_appends(), store, run)
        case "quotes_history":
            return logs.stream_quotes_history(sources.quote_pages, store, run)
        case "latest_prices":
            return price_streams.stream_latest_prices(sources.listing_pages, store, run)
        case "mention_prices":
            return price_streams.stream_mention_prices(
                sources.mentions, sources.listing_pages, inputs.dictionary, store, run
            )
        case "daily_trend":
            return totals.stream_daily_trend(
                sources.deliveries, inputs.dictionary, store, run
            )
        case "sliding_volume":
            return totals.stream_sliding_volume(
                sources.mentions, inputs.dictionary, store, run
            )
        case "buzz_sessions":
            return totals.stream_buzz_sessions(
                sources.mentions, inputs.dictionary, store, run
            )
    raise ValueError(f"unknown stream {name!r}")


def _query(inputs: Inputs, store: Store, args: argparse.Namespace) -> None:
    """run a report, audit or model, store its result and print where it is"""
    result = QUERIES[args.name](inputs.spark, inputs.folder)
    table = store.table(f"{args.name}_result", result.schema)
    table.replace(result)
    print(*table.paths(), sep="\n")


def _compact(_: Inputs, store: Store, args: argparse.Namespace) -> None:
    """merge the small files that appends left in a log from --start through --end"""
    getattr(store, args.log).compact(args.start, args.end)


def _superseded(_: Inputs, store: Store, __: argparse.Namespace) -> None:
    """print the files and folders that no table uses any more"""
    for path in store.superseded_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertide", description=__doc__)
    parser.add_argument(
        "--inputs", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--store", required=True, help="the folder of the tables that the jobs keep"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., None], *time_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in time_flags:
            subparser.add_argument(
                flag, type=int, required=True, metavar="EPOCH_SECONDS"
            )
        return subparser

    add_command("cycle", _cycle, "--end")
    add_command("sync", _sync, "--end")
    subparser = add_command("ingest", _ingest)
    subparser.add_argument(
        "--limit", type=int, help="take only this many of the oldest rows"
    )
    subparser.add_argument(
        "--skip-copied",
        action="store_true",
        help="also leave out the ids in copied_ids",
    )
    add_command("prices", _prices)
    add_command("price-logs", _price_logs)
    add_command("metrics", _metrics, "--end")
    add_command("backfill", _backfill, "--start", "--end")
    add_command("restate", _restate)
    add_command("serve", _serve)
    add_command("index", _index)
    add_command("reclean", _reclean)
    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    add_command("query", _query).add_argument("name", choices=sorted(QUERIES))
    subparser = add_command("compact", _compact, "--start", "--end")
    subparser.add_argument(
        "log", choices=("cleaned", "progress", "metrics", "price_log", "quote_log")
    )
    add_command("superseded", _superseded)
    return parser
