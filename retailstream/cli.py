"""Run a job or a report of the warehouse."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from retailstream.catalog import discover_entry_points
from retailstream.session import session_builder
from retailstream.streaming.job import StreamOptions

HELP = {
    "data_dir": "the folder that holds the input tables",
    "output": "where to write; a new folder under spark.checkpoint.dir if not given",
    "progress": "where to keep the saved position; inside the output if not given",
    "report": "where to append the model's quality figures",
    "update": "bring the warehouse up to date before answering",
    "url": "the JDBC URL of the database",
    "until": "end: give waiting rows a result too; caught_up: leave them for the next run; stopped: keep running",
    "batch_seconds": "the time between batches of a job that keeps running (default: %(default)s)",
    "max_per_batch": "the most files of a feed, or Kafka messages, in one batch",
    "max_disorder_seconds": "how far arrival times may step back before rows count as late (default: %(default)s)",
    "kafka_servers": "use feeds and topics on these Kafka servers instead of folders",
    "print_rows": "show so many rows of every batch on the console",
    "log_files": "read the logs from the text files in this folder instead of the feed",
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    arguments = vars((parser or build_parser()).parse_args(argv))
    job = arguments.pop("job")
    save_to = arguments.pop("save_to")
    num_rows = arguments.pop("show")
    if "options" in inspect.signature(job).parameters:
        field_names = (field.name for field in dataclasses.fields(StreamOptions))
        arguments["options"] = StreamOptions(
            **{name: arguments.pop(name) for name in field_names}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("retailstream").setLevel(logging.INFO)
    result = job(
        session_builder(f"retailstream {job.__name__}").getOrCreate(), **arguments
    )
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=60)


def build_parser(
    jobs: Mapping[str, Callable] | None = None,
    program: str = "retailstream",
    description: str = __doc__,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one argument per parameter. Defaults to all entry points."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_entry_points()).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to show"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        if parameter.annotation is StreamOptions:
            _add_parameters(parser, StreamOptions)
        elif parameter.default is not parameter.empty:
            flag = "--" + name.replace("_", "-")
            help_text = HELP.get(name, "default: %(default)s")
            parser.add_argument(
                flag,
                default=parameter.default,
                help=help_text,
                **_get_argument_options(parameter),
            )
        elif name != "spark":
            parser.add_argument(
                name, help=HELP.get(name), **_get_argument_options(parameter)
            )


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    origin = typing.get_origin(parameter.annotation)
    type_args = typing.get_args(parameter.annotation)
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"type": type_args[0] if type_args else parameter.annotation}
