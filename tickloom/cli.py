"""Command-line interface: ``python -m tickloom <query> <data_dir> [options]``.

Each function in ``tickloom.plans`` is exposed as a subcommand, with its keyword-only arguments as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from tickloom.plans.registry import QUERY_MODULES, discover_queries
from tickloom.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


class _KeyValueAction(argparse.Action):
    """Parse ``column=value`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes column=value")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _get_argument_options(kind: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(kind, UnionType):
        (kind,) = (member for member in get_args(kind) if member is not NoneType)
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(kind) is Mapping:
        return {"action": _KeyValueAction, "nargs": "+", "metavar": "COLUMN=VALUE"}
    if get_origin(kind) is Sequence:
        return {**_get_argument_options(get_args(kind)[0]), "nargs": "+"}
    return {"type": _PARSERS.get(kind, kind)}


def _add_command(subparsers, name: str, query: Callable) -> None:
    docstring = inspect.getdoc(query)
    subparser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    subparser.add_argument("data_dir", help="folder with the input tables")
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    for param in inspect.signature(query).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            flag = f"--{param.name.replace('_', '-')}"
            help_text = f"default: {param.default}" if param.default else None
            subparser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                help=help_text,
                **_get_argument_options(param.annotation),
            )


def build_parser(
    areas: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run one query or job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in discover_queries(areas).items():
        _add_command(subparsers, name, query)
    return parser


def main(
    arguments: Sequence[str] | None = None, areas: Sequence[ModuleType] = QUERY_MODULES
) -> None:
    parser = build_parser(areas)
    options = vars(parser.parse_args(arguments))
    query = discover_queries(areas)[options.pop("query")]
    data_dir = options.pop("data_dir")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        result = query(build_session(), data_dir, **options)
    except ValueError as error:
        parser.error(str(error))
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()
