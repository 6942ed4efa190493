"""The command line: ``python -m chartlake <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import queries as analytics
from chartlake.errors import LakeError
from chartlake.functions.times import require_batch_date
from chartlake.models import queries as models
from chartlake.models.outcome import model_scores
from chartlake.monitoring import queries as monitoring
from chartlake.plans import daily, runbook
from chartlake.plans import queries as plans
from chartlake.plans.gold import publish_gold
from chartlake.plans.maintenance import maintain_layout
from chartlake.plans.reporting import publish_model
from chartlake.quality import queries as quality
from chartlake.session import build_session
from chartlake.sources.lake import DEFAULT_DATABASE, Lake
from chartlake.sources.raw_zone import RawZone
from chartlake.storage import queries as storage
from chartlake.storage.inventory import storage_by_layer
from chartlake.storage.layout import ROWS_PER_FILE
from chartlake.streaming import queries as streaming
from chartlake.streaming.layers import ingest_files

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, storage, quality, monitoring, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# The parameters that some queries have.
_QUERY_OPTIONS = {
    "as_of": {"type": _utc_time, "help": "when the storage listing was taken"},
    "batch_date": {"help": "the bronze date to merge"},
    "holdout_from": {
        "type": require_batch_date,
        "help": "the first date not to train on",
    },
    "lake": {"help": "the root of the lake that keeps a model's scores"},
    "rows_per_file": {"type": int, "help": "the size of the files to write"},
    "strict": {"action": "store_true", "help": "fail instead of only reporting faults"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, and return 1 if it was refused or stopped at a failed stage."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)
    try:
        arguments.command(spark or build_session(), arguments)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Take one date's files through bronze, silver, gold and maintenance."""
    daily.run_batch(
        spark,
        arguments.raw,
        arguments.lake,
        arguments.date,
        arguments.database,
        arguments.until,
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load all landed dates, and show the outcome of each."""
    outcomes = daily.backfill(
        _create_lake(spark, arguments), RawZone(spark, arguments.raw)
    )
    outcomes.orderBy("batch_date").show(arguments.rows, truncate=False)


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load only the landed dates that silver holds in part or not at all."""
    outcomes = daily.catch_up(
        _create_lake(spark, arguments), RawZone(spark, arguments.raw)
    )
    outcomes.show(arguments.rows, truncate=False)


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream the files that have landed since the last time into bronze and silver."""
    job = ingest_files(_create_lake(spark, arguments), RawZone(spark, arguments.raw))
    job.start(arguments.every).awaitTermination()


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the gold tables from silver."""
    publish = publish_model if arguments.model else publish_gold
    log.info("published %s", publish(_create_lake(spark, arguments)))


def _maintain(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cluster silver, compact gold and list the files past retention."""
    lake = _create_lake(spark, arguments)
    log.info("%s", maintain_layout(lake, None, arguments.rows_per_file, arguments.full))


def _status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show row counts, the latest batch, the top videos, stored null ids and storage use."""
    lake = _create_lake(spark, arguments)
    for report in [
        *runbook.build_daily_reports(lake),
        storage_by_layer(lake.inventory()),
    ]:
        report.show(arguments.rows, truncate=40)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the lake's tables."""
    lake = _create_lake(spark, arguments)
    runbook.register_layers(lake)
    if model_scores(lake).exists():
        model_scores(lake).register()
    spark.sql(arguments.statement).show(arguments.rows, truncate=40)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a folder of exported tables."""
    query = QUERIES[arguments.name]
    given = {
        name: value for name, value in vars(arguments).items() if name in _QUERY_OPTIONS
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise LakeError(f"{arguments.name} does not take {', '.join(sorted(unknown))}")
    if "lake" in given:
        given["lake"] = Lake(spark, arguments.lake)
    result = query(spark, arguments.data, **given)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)


def _create_lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    return Lake(spark, arguments.lake, arguments.database)


def _summary(name: str) -> str:
    return f"{name:28}{inspect.getdoc(QUERIES[name]).splitlines()[0]}"


def _build_parser() -> argparse.ArgumentParser:
    lake, raw, shown = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    lake.add_argument(
        "--database", default=DEFAULT_DATABASE, help="where tables are registered"
    )
    raw.add_argument(
        "--raw", required=True, help="the folder that holds one folder per date"
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="chartlake")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_").replace("_", "-")
        added = commands.add_parser(name, parents=options, help=command.__doc__)
        added.set_defaults(command=command)
        return added

    run = add(_run, raw, lake)
    run.add_argument("--date", help="yyyy-MM-dd; today in UTC if left out")
    run.add_argument(
        "--until", choices=daily.STAGES, default=daily.STAGES[-1], help="last stage"
    )
    add(_backfill, raw, lake, shown)
    add(_catch_up, raw, lake, shown)
    add(_follow, raw, lake).add_argument(
        "--every", help="keep going, e.g. every '1 hour'"
    )
    publish = add(_publish, lake)
    publish.add_argument(
        "--model", action="store_true", help="the fact and dimension tables"
    )
    maintain = add(_maintain, lake)
    maintain.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="file size"
    )
    maintain.add_argument(
        "--full", action="store_true", help="cluster all of silver anew"
    )
    add(_status, lake, shown)
    add(_sql, lake, shown).add_argument(
        "statement", help="names tables as <database>.<table>"
    )
    query = add(_query, shown)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(map(_summary, QUERIES))
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    for name, settings in _QUERY_OPTIONS.items():
        query.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **settings
        )
    return parser
