"""Brute-force reference implementations for verifying job results."""

import datetime as dt
import re
from decimal import Decimal


def parse_date_or_none(value):
    iso_match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", value or "", re.ASCII)
    dmy_match = re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", value or "", re.ASCII)
    if not (iso_match or dmy_match):
        return None
    try:
        return dt.date(
            *map(int, iso_match.groups() if iso_match else reversed(dmy_match.groups()))
        )
    except ValueError:
        return None


def pesos(value):
    return (
        Decimal(value)
        if re.fullmatch(r"-?\d{1,13}(\.\d\d?)?", value or "", re.ASCII)
        else None
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def min_connected_members(groups):
    """Merge overlapping groups and map each member to the minimum of its connected component."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(member, ()) for member in group))
        components.update(dict.fromkeys(merged, merged))
    return {member: min(merged) for member, merged in components.items()}
