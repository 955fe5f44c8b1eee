"""Generate CLI options from function signatures. Dataclasses expand to one option per field."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime, timedelta


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_id_mapping(text: str) -> dict[int, int]:
    pairs = (pair.split("=") for pair in text.split(",") if pair)
    return {int(key): int(value) for key, value in pairs}


# argparse settings for each supported type. Parameters of other types are not exposed in the CLI.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int, "metavar": "N"},
    str: {"metavar": "TEXT"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM]"},
    timedelta: {"type": _parse_seconds, "metavar": "SECONDS"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    Mapping[int, int]: {"type": _parse_id_mapping, "metavar": "ID=N,..."},
}
_ARGPARSE_KWARGS_BY_TYPE |= {
    param_type | None: kwargs for param_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items()
}


def to_option_flag(name: str) -> str:
    """Convert a parameter name to its ``--kebab-case`` flag."""
    return "--" + name.replace("_", "-")


def add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter, required if the parameter has no default."""
    for parameter in _get_cli_parameters(function):
        if is_dataclass(parameter.annotation):
            add_parameters(parser, parameter.annotation)
        else:
            parser.add_argument(
                to_option_flag(parameter.name),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def read_parameters(
    arguments: argparse.Namespace, function: Callable
) -> dict[str, object]:
    """Build a function's keyword arguments from parsed options. Omitted options keep defaults."""
    kwargs = {}
    for parameter in _get_cli_parameters(function):
        name = parameter.name
        param_type = parameter.annotation
        if is_dataclass(param_type):
            kwargs[name] = param_type(**read_parameters(arguments, param_type))
        elif name in arguments:
            kwargs[name] = getattr(arguments, name)
    return kwargs


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.kind is not parameter.POSITIONAL_ONLY
        and (
            is_dataclass(parameter.annotation)
            or parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
        )
    ]
