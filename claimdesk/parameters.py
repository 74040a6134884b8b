"""Parsers for string parameters from the command line or a rule catalog."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from decimal import Decimal


def parse_flag(text: str) -> bool:
    """Parse ``true`` or ``false``, ignoring case. Other values raise ValueError instead of counting as true."""
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def parse_list(text: str) -> list[str]:
    """Parse a comma-separated list."""
    return [item.strip() for item in text.split(",") if item.strip()]


def parse_counts(text: str) -> dict[str, int]:
    """Parse comma-separated ``name:number`` pairs."""
    return {
        name: int(number)
        for name, number in (item.split(":") for item in parse_list(text))
    }


_PARSERS: dict[str, Callable[[str], object]] = {
    "int": int,
    "float": float,
    "Decimal": Decimal,
    "bool": parse_flag,
    "Sequence[str]": parse_list,
    "Mapping[str, int]": parse_counts,
}


def keyword_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def parse_keyword_arguments(
    function: Callable, raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Convert string arguments to the annotated types of the function's keyword-only parameters."""
    types = {
        parameter.name: parameter.annotation
        for parameter in keyword_parameters(function)
    }
    unknown = [name for name in raw_args if name not in types]
    if unknown:
        raise ValueError(
            f"{function.__name__} has no parameter {unknown[0]!r}; it takes {', '.join(types) or 'none'}"
        )
    return {
        name: _PARSERS.get(types[name], str)(text) for name, text in raw_args.items()
    }
