"""Command-line interface: run a job, start the service, query a store, or generate demo data."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalog import discover_jobs
from rollbook.demo import write_demo_data
from rollbook.model import ENROLLMENT, INPUT_ENTITIES, PROFILE, STUDENT
from rollbook.service import ProfileService
from rollbook.session import build_session
from rollbook.sinks.delivery import Destination, data_source_writer
from rollbook.sinks.kafka import build_kafka_destinations
from rollbook.sinks.store import Store
from rollbook.sinks.topics import MAX_MESSAGE_BYTES
from rollbook.sources.generator import RecordGenerator
from rollbook.sources.kafka import read_kafka_stream
from rollbook.sources.registry import read_registry
from rollbook.sources.tables import stream_input_topics
from rollbook.views import SERVING


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    args.action(spark or build_session(args.master, dict(args.conf)), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    _add_settings_option(parser, "--conf", "a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parsers = commands.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("%", "%%")
        _add_job_arguments(
            job_parsers.add_parser(
                name, help=doc.splitlines()[0], description=inspect.getdoc(job)
            ),
            job,
        )

    serve = commands.add_parser(
        "serve", help="keep the profile service's outputs up to date"
    )
    serve.add_argument(
        "--data-dir",
        required=True,
        help="holds writer_schemas and, without --kafka, the input topics",
    )
    serve.add_argument(
        "--out-dir",
        required=True,
        help="the store for all outputs and the saved progress",
    )
    serve.add_argument(
        "--every",
        help='a trigger interval such as "10 seconds"; without it, catch up and stop',
    )
    serve.add_argument(
        "--max-bytes",
        type=int,
        default=MAX_MESSAGE_BYTES,
        help="the largest profile message",
    )
    serve.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read from Kafka, and send profiles and dead letters there",
    )
    _add_settings_option(serve, "--kafka-option", "an option of the Kafka source")
    for entity in (STUDENT, ENROLLMENT, PROFILE):
        serve.add_argument(
            f"--{entity.name}-topic", default=entity.topic, help="default: %(default)s"
        )
    for entity in INPUT_ENTITIES:
        serve.add_argument(
            f"--{entity.name}-dlq",
            default=entity.dead_letter_topic,
            help="default: %(default)s",
        )
    serve.add_argument(
        "--cassandra",
        metavar="KEYSPACE.TABLE",
        help="also upsert the serving rows there",
    )
    serve.add_argument(
        "--on-serving-error", choices=("fail", "continue"), default="fail"
    )
    serve.set_defaults(action=_serve)

    sql = commands.add_parser("sql", help="query the tables of a store")
    sql.add_argument("store")
    sql.add_argument("query")
    _add_result_options(sql)
    sql.set_defaults(action=_run_query)

    unlisted = commands.add_parser(
        "unlisted", help="print the folders that a store no longer needs"
    )
    unlisted.add_argument("store")
    unlisted.set_defaults(action=_print_unlisted_folders)

    purge = commands.add_parser(
        "purge",
        help="rewrite a keyed table without old and deleted rows, then as unlisted",
    )
    purge.add_argument("store")
    purge.add_argument("table")
    purge.set_defaults(action=_purge)

    generate = commands.add_parser(
        "generate", help="write a data folder of invented students"
    )
    generate.add_argument("data_dir")
    generate.add_argument("--students", type=int, default=1000)
    generate.add_argument("--students-only", action="store_true")
    generate.add_argument(
        "--json", action="store_true", help="write JSON messages instead of Avro"
    )
    generate.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    generate.add_argument("--seed", type=int, default=0)
    generate.set_defaults(action=_generate)
    return parser


def _add_settings_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each job parameter after `spark`, inferring its type from the default value."""
    parameters = list(inspect.signature(job).parameters.values())[1:]
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty or default is None:
            parser.add_argument(flag, required=default is parameter.empty)
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
    _add_result_options(parser)

    def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
        _deliver(
            job(
                spark,
                **{
                    parameter.name: getattr(args, parameter.name)
                    for parameter in parameters
                },
            ),
            args,
        )

    parser.set_defaults(action=run_job)


def _deliver(result: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.show)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    destinations = {}
    if args.kafka:
        input_topics = {
            args.student_topic: STUDENT.topic,
            args.enrollment_topic: ENROLLMENT.topic,
        }
        options = dict(args.kafka_option)
        messages = read_kafka_stream(spark, args.kafka, input_topics, options)
        dlq_topics = {
            entity.dead_letter_topic: getattr(args, f"{entity.name}_dlq")
            for entity in INPUT_ENTITIES
        }
        destinations = build_kafka_destinations(
            args.kafka, dlq_topics | {PROFILE.topic: args.profile_topic}, options
        )
    else:
        messages = stream_input_topics(spark, args.data_dir)
    if args.cassandra:
        keyspace, table = args.cassandra.split(".")
        upsert = data_source_writer(
            "org.apache.spark.sql.cassandra", {"keyspace": keyspace, "table": table}
        )
        destinations[SERVING.name] = Destination(
            "serving", upsert, args.on_serving_error
        )
    store = Store(spark, args.out_dir)
    registry = read_registry(spark, args.data_dir)
    service = ProfileService(
        store, registry, max_bytes=args.max_bytes, destinations=destinations
    )
    service.start(messages, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).register_views()
    _deliver(spark.sql(args.query), args)


def _print_unlisted_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Store(spark, args.store).unlisted_folders():
        print(folder)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).purge(args.table)
    _print_unlisted_folders(spark, args)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    generator = RecordGenerator(args.as_of, args.seed)
    write_demo_data(
        spark, args.data_dir, generator, args.students, args.students_only, args.json
    )
