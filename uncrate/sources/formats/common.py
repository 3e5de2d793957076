"""Option parsing and Arrow batch helpers shared by the data sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa

from uncrate.operators.members import validate_task_count

# Minimum task count when the user does not set one. Larger inputs get more tasks.
MIN_TASKS = 2


def choice(
    options: Mapping[str, str], name: str, default: str, allowed: Sequence[str]
) -> str:
    """Return a case-insensitive option in uppercase, validating that it is one of ``allowed``."""
    value = options.get(name, default).upper()
    if value not in allowed:
        raise ValueError(
            f"Option {name} must be one of {', '.join(allowed)}, not {options[name]}"
        )
    return value


def parse_bool_option(options: Mapping[str, str], name: str, default: bool) -> bool:
    """Parse a case-insensitive boolean option."""
    return choice(options, name, str(default), ("TRUE", "FALSE")) == "TRUE"


def parse_task_count(options: Mapping[str, str], name: str) -> int | None:
    """Parse and validate a task count option, returning None if it is not set."""
    n_tasks = int(options[name]) if name in options else None
    validate_task_count(n_tasks)
    return n_tasks


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting columns by position to the default or user-specified schema."""
    return pa.record_batch(list(columns), names=schema.names).cast(schema)
