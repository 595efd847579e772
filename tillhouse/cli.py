"""Command-line interface with one subcommand per job, plus commands to inspect job output."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

import tillhouse
from tillhouse.jobs import copies, loads, merges, refreshes, reports, streams
from tillhouse.plans.publishing import read_report
from tillhouse.quality.control_totals import control_totals
from tillhouse.queries.catalog import QUERIES
from tillhouse.schemas import snowflake, star
from tillhouse.schemas.marts import MARTS
from tillhouse.schemas.statements import DIALECTS
from tillhouse.session import build_session
from tillhouse.sinks import SINKS_BY_DATA_MODEL, key_value
from tillhouse.sinks.servers import (
    KNOWN_CONNECTORS,
    ColumnarSink,
    Connector,
    KeyValueSink,
)
from tillhouse.sources.database import Database
from tillhouse.sources.tables import Source
from tillhouse.storage.tables import TableStore

_MODELS = {
    "star": star.TABLES,
    "snowflake": snowflake.TABLES,
    "marts": [mart.table for mart in MARTS],
}
_REPORTS = {mart.subject: mart for mart in MARTS}
_STREAMS = {
    "ingest-files": streams.ingest_files,
    "star": streams.keep_star,
    "drop-repeats": streams.drop_repeats,
    "daily-store-sales": streams.daily_store_sales,
    "time-mart": streams.time_mart,
    "customer-totals": streams.customer_totals,
    "top-products": streams.top_products,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, creating a Spark session if it needs one."""
    options = parse_args(argv)
    if options["job"] is _declare:
        _declare(options["model"], options["dialect"])
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(tillhouse.__name__).setLevel(logging.INFO)
    with build_session(
        master=options["master"], settings=dict(options["conf"])
    ) as spark:
        run(spark, options)


def parse_args(argv: Sequence[str] | None) -> dict[str, Any]:
    """Parse the command and its arguments into a dict, or exit with a usage message if invalid."""
    parser = ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_ARGUMENT)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, *parameters) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_summaries(
                {"query": QUERIES, "stream": _STREAMS}.get(name, {})
            ),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in parameters:
            subparser.add_argument(parameter, **_PARAMETERS[parameter])
    return vars(parser.parse_args(argv))


def run(spark: SparkSession, options: Mapping[str, Any]) -> None:
    """Run a parsed command in the given session."""
    job_kwargs = {
        name: options[name] for name in options.keys() - {"job", "master", "conf"}
    }
    if job_kwargs.get("source", "").startswith("jdbc:"):
        job_kwargs["source"] = Database.from_session(spark, job_kwargs["source"])
    options["job"](spark, **job_kwargs)


def _import(spark: SparkSession, source: Source, target: str, model: str) -> None:
    """Import a model's tables into a table store, where batches can be merged into a star schema."""
    copies.import_tables(spark, source, target, _MODELS[model])


def _export(spark: SparkSession, source: Source, url: str, model: str) -> None:
    """Overwrite a model's tables in a relational database."""
    copies.export_tables(
        spark, source, Database.from_session(spark, url), _MODELS[model]
    )


def _load_database(
    spark: SparkSession, source: Source, target: str, url: str, run_id: str | None
) -> None:
    """Build the snowflake schema and load it into existing tables in a relational database."""
    loads.load_snowflake_database(
        spark, source, target, Database.from_session(spark, url), run_id
    )


def _declare(model: str, dialect: str) -> None:
    """Print the DDL for the snowflake schema or the marts in the given dialect."""
    if model == "snowflake" and dialect != "relational":
        raise SystemExit("only a relational database can hold the snowflake")
    for table in _MODELS[model]:
        print(f"{DIALECTS[dialect](table)};\n")


def _send(spark: SparkSession, source: Source, connector: str, option: list) -> None:
    """Write a star schema's marts to an external data store through its Spark connector.

    Known connectors need only connection options. In option values, the placeholders {table},
    {label} and {key} expand to each mart's table name, node label and key columns.
    """
    reports.send_reports(spark, source, Connector.named(connector, dict(option)))


def _send_columns(spark: SparkSession, source: Source, url: str) -> None:
    """Write a star schema's marts to ClickHouse as tables sorted by key."""
    try:
        from clickhouse_connect import get_client
    except ImportError as exc:
        raise SystemExit("this command needs clickhouse-connect on every node") from exc
    reports.send_reports(spark, source, ColumnarSink(partial(get_client, dsn=url)))


def _send_hashes(spark: SparkSession, source: Source, url: str) -> None:
    """Write a star schema's marts to Redis as hashes and ordered key lists."""
    try:
        from redis import Redis
    except ImportError as exc:
        raise SystemExit(
            "this command needs the Python package redis on every node"
        ) from exc
    reports.send_reports(spark, source, KeyValueSink(partial(Redis.from_url, url)))


def _stream(
    spark: SparkSession, stream: str, folder: str, target: str, every: str | None
) -> None:
    """Run a streaming job from a landing directory into a dedicated table store."""
    _STREAMS[stream](spark, folder, target, every).awaitTermination()


def _query(
    spark: SparkSession, query: str, source: Source, output: str | None, rows: int
) -> None:
    """Run a predefined query and show its first rows or write the full result as Parquet."""
    result_df = QUERIES[query](spark, source)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(rows, truncate=False)


def _show(spark: SparkSession, store: str, table: str | None, rows: int) -> None:
    """Show the first rows of a table, or the row counts of all tables in the store."""
    snapshot = TableStore(spark, store).current()
    if not snapshot.tables:
        raise SystemExit(f"there are no tables in {store}")
    if table:
        snapshot.read(table).show(rows, truncate=False)
    else:
        totals_df = control_totals(
            {name: snapshot.read(name) for name in snapshot.tables}
        )
        totals_df.drop("revenue").orderBy("table_name").show(
            len(snapshot.tables), truncate=False
        )


def _show_report(
    spark: SparkSession, store: str, shape: str, report: str, rows: int
) -> None:
    """Show the first rows of a published report, ordered by rank or time."""
    read_report(TableStore(spark, store), shape, _REPORTS[report]).show(
        rows, truncate=False
    )


def _list_range(
    spark: SparkSession, store: str, report: str, first: int, last: int
) -> None:
    """Show a range of a report's key list, using zero-based, inclusive bounds."""
    snapshot = TableStore(spark, store).child("key_value").current()
    keys_df = key_value.read_keys(snapshot, _REPORTS[report], first, last)
    keys_df.orderBy("list_position").show(max(last - first + 1, 0), truncate=False)


def _get_hash(spark: SparkSession, store: str, key: str) -> None:
    """Show the fields of one published hash."""
    fields_df = key_value.read_hash(
        TableStore(spark, store).child("key_value").current(), key
    )
    fields_df.drop("hash_key").show(truncate=False)


def _sql(spark: SparkSession, store: str, statement: str, rows: int) -> None:
    """Run a Spark SQL statement against a table store."""
    TableStore(spark, store).current().create_views()
    spark.sql(statement).show(rows, truncate=False)


def _compact(spark: SparkSession, store: str) -> None:
    """Compact tables fragmented by merges or streaming writes."""
    with TableStore(spark, store).update() as txn:
        for name in txn.tables:
            if len(txn.folders(name)) > 1:
                txn.compact(name)


def _unused(spark: SparkSession, store: str) -> None:
    """List the directories no longer referenced by the store's current snapshot."""
    for folder in TableStore(spark, store).unused_folders():
        print(folder)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_summaries(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name:29} {_get_doc_summary(function)}"
        for name, function in functions.items()
    )


_KEY_VALUE_ARGUMENT = {
    "action": "append",
    "default": [],
    "type": _pair,
    "metavar": "NAME=VALUE",
}

_PARAMETERS = {
    "deliveries": {
        "help": "a folder of CSV files, or one that holds sale_files.parquet"
    },
    "source": {"help": "a table store, a folder of Parquet extracts, or a JDBC URL"},
    "folder": {"help": "the folder in which files arrive"},
    "target": {"help": "the location to write to"},
    "store": {"help": "the location that a job wrote to"},
    "url": {"help": "the address of the database or server"},
    "connector": {
        "help": f"{', '.join(KNOWN_CONNECTORS)}, or the name of a Spark data source"
    },
    "model": {"choices": ("snowflake", "marts")},
    "dialect": {"choices": DIALECTS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of those below"},
    "stream": {"choices": _STREAMS, "metavar": "stream", "help": "one of those below"},
    "shape": {"choices": SINKS_BY_DATA_MODEL},
    "report": {"choices": _REPORTS},
    "statement": {"help": "such as 'SELECT count(*) FROM fact_sales'"},
    "first": {"type": int},
    "last": {"type": int},
    "key": {"help": "such as report_products_sales:1"},
    "table": {"nargs": "?"},
    "--run-id": {"help": "skip what an earlier run with this id has finished"},
    "--delivery-id": {"required": True, "help": "a delivery is merged once per id"},
    "--shapes": {
        "nargs": "+",
        "choices": SINKS_BY_DATA_MODEL,
        "default": list(SINKS_BY_DATA_MODEL),
    },
    "--model": {"choices": _MODELS, "default": "star"},
    "--option": {"help": "an option of the data source", **_KEY_VALUE_ARGUMENT},
    "--every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--output": {"help": "a new folder for the whole result as Parquet"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}

_COMMANDS = {
    "refresh-reports": (refreshes.refresh_reports, "deliveries", "target", "--run-id"),
    "refresh-snowflake": (
        refreshes.refresh_snowflake,
        "deliveries",
        "target",
        "--run-id",
    ),
    "intake": (loads.take_in_folder, "deliveries", "target", "--run-id"),
    "load-text": (loads.load_text_staging, "deliveries", "target", "--run-id"),
    "load-typed": (loads.load_typed_staging, "deliveries", "target", "--run-id"),
    "cast": (loads.cast_staging, "source", "target", "--run-id"),
    "load-snowflake": (loads.load_snowflake, "source", "target", "--run-id"),
    "load-database": (_load_database, "source", "target", "url", "--run-id"),
    "load-star": (loads.load_star, "source", "target", "--run-id"),
    "flatten": (loads.flatten_snowflake, "source", "target", "--run-id"),
    "merge": (merges.merge_delivery, "source", "target", "--delivery-id"),
    "keep-marts": (merges.keep_marts, "store"),
    "publish": (reports.publish_reports, "source", "target", "--shapes"),
    "declare": (_declare, "model", "dialect"),
    "send": (_send, "source", "connector", "--option"),
    "send-columns": (_send_columns, "source", "url"),
    "send-hashes": (_send_hashes, "source", "url"),
    "import": (_import, "source", "target", "--model"),
    "export": (_export, "source", "url", "--model"),
    "stream": (_stream, "stream", "folder", "target", "--every"),
    "query": (_query, "query", "source", "--output", "--rows"),
    "show": (_show, "store", "table", "--rows"),
    "show-report": (_show_report, "store", "shape", "report", "--rows"),
    "list-range": (_list_range, "store", "report", "first", "last"),
    "get-hash": (_get_hash, "store", "key"),
    "sql": (_sql, "store", "statement", "--rows"),
    "compact": (_compact, "store"),
    "unused": (_unused, "store"),
}
