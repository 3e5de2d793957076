"""Brute-force reference implementations of the queries in plain Python. They share no code with the library."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq


@cache
def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def distinct(values: Iterable) -> set:
    return set(values) - {None}


def upper(text: str) -> str:
    return text.encode().upper().decode()


def lower(text: str) -> str:
    return text.encode().lower().decode()
