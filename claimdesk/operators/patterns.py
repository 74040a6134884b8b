"""Validation that rejects regular expressions that could crash an executor.

Java uses a stack frame for each repetition of a group that can match in more than one way, so a
pattern like ``(.|\\s)*`` overflows the stack on a long cell. This terminates the JVM and cannot be
caught afterwards.
"""

from __future__ import annotations

import re

_MAX_SAFE_REPEATS = 100
_TOKEN = re.compile(
    r"""\\Q.*?(?:\\E|\Z) | (?P<varying>\\[RX] | \|) | \\[pPxN]\{[^}]*\} | \\. | \[\^?\]?(?:\\.|[^\]\\])*\]
    | (?P<open>\(\??) | (?P<close>\)) | (?P<repeat>[*+?] | \{[0-9]+(?:,[0-9]*)?\}) (?P<mode>[+?]?) | .""",
    re.VERBOSE | re.DOTALL,
)


def validate_regex_recursion(pattern: str) -> None:
    """Raise `ValueError` if a group that can backtrack has a large or unbounded non-possessive quantifier."""
    branching_stack = [False]
    after_branching_group = False
    for token in _TOKEN.finditer(pattern):
        if (
            (quantifier := token["repeat"])
            and after_branching_group
            and token["mode"] != "+"
            and not _is_safe_quantifier(quantifier)
        ):
            raise ValueError(
                f"the pattern {pattern!r} repeats a group with a choice in it, which overflows the stack on a long"
                f" cell; use a character class or the possessive {quantifier}+"
            )
        after_branching_group = (
            bool(token["close"]) and len(branching_stack) > 1 and branching_stack.pop()
        )
        if token["open"]:
            branching_stack.append(False)
        elif (
            after_branching_group
            or token["varying"]
            or (quantifier and not quantifier.strip("{}").isdigit())
        ):
            branching_stack[-1] = True


def _is_safe_quantifier(quantifier: str) -> bool:
    upper_bound = quantifier.strip("{}").rpartition(",")[2]
    return quantifier == "?" or (
        upper_bound.isdigit() and int(upper_bound) <= _MAX_SAFE_REPEATS
    )
