"""Run any job from the command line: ``python -m shelfrank JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelfrank.models.batching import ship_folder
from shelfrank.models.encoders import OnnxEncoder
from shelfrank.plans import (
    catalog,
    diagnostics,
    evaluation,
    explanations,
    feedback,
    indexing,
    monitoring,
    ranking,
    ratings,
    rewriting,
    runs,
    search,
    single_query,
    training,
)
from shelfrank.session import build_session
from shelfrank.sources.formats import write_parquet
from shelfrank.sources.schemas import SchemaError
from shelfrank.sources.workspace import Inputs
from shelfrank.streaming import reviews as review_streams
from shelfrank.streaming import search as search_streams

_JOB_MODULES = (
    catalog,
    feedback,
    ratings,
    indexing,
    search,
    training,
    evaluation,
    ranking,
    explanations,
    rewriting,
    monitoring,
    diagnostics,
    runs,
    single_query,
    review_streams,
    search_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfrank",
        epilog="jobs:\n" + "\n".join(job_help).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": [], "type": _assignment}
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", help="folder that holds the input tables as NAME.parquet"
    )
    parser.add_argument(
        "--table", metavar="NAME=PATH", help="read one table elsewhere", **repeatable
    )
    parser.add_argument(
        "--model", help="saved model to use instead of the two model tables"
    )
    parser.add_argument(
        "--out", help="output folder; without it, the first rows are printed"
    )
    parser.add_argument(
        "--set", metavar="OPTION=VALUE", help="such as k=5 or als.rank=20", **repeatable
    )
    parser.add_argument("--encoder", metavar="FOLDER", help="ONNX sentence encoder")
    parser.add_argument(
        "--encoder-size", type=int, default=384, help="elements of its vectors"
    )
    parser.add_argument(
        "--generator", metavar="MODULE:CLASS", help="language model plug-in"
    )
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    return parser


def _apply_overrides(
    options: Mapping[str, object], overrides: Sequence[tuple[str, str]]
) -> dict:
    """Apply ``name`` or ``name.field`` overrides, parsing values as JSON with a string fallback."""
    options = dict(options)
    for key, raw_value in overrides:
        name, _, field = key.partition(".")
        if name not in options or (field and not hasattr(options[name], field)):
            raise ValueError(f"unknown option {key}; this job has {sorted(options)}")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = (
            dataclasses.replace(options[name], **{field: value}) if field else value
        )
    return options


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: p.default for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY
    }
    for name in ("encoder", "generator"):
        if getattr(args, name) and name not in options:
            parser.error(f"{args.job} takes no --{name}")
        if not getattr(args, name) and options.get(name) is inspect.Parameter.empty:
            parser.error(f"{args.job} needs --{name}")

    spark = build_session(args.master)
    if args.encoder:
        encoder_dir = ship_folder(spark, args.encoder)
        options["encoder"] = OnnxEncoder(encoder_dir, args.encoder_size)
    if args.generator:
        options["generator"] = pkgutil.resolve_name(args.generator)()
    try:
        options = _apply_overrides(options, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    for name, value in options.items():
        if value is inspect.Parameter.empty:
            parser.error(f"{args.job} needs --set {name}=VALUE")
    if "out" in parameters:
        options["out"] = args.out

    inputs = Inputs(args.data, dict(args.table), args.model)
    try:
        result = job(spark, inputs, **options)
        if not args.out:
            result.show(truncate=60)
        elif "out" not in parameters:
            write_parquet(result, f"{args.out}/{args.job}")
    except (FileNotFoundError, FileExistsError, SchemaError) as exc:
        parser.exit(1, f"{exc}\n")
