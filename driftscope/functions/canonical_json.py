"""One spelling for JSON objects that mean the same."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class Number(str):
    """A number as it was written."""


def _refuse(name: str):
    raise ValueError(f"{name} is no JSON")


def _written(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {_written(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_written, value)) + "]"
    return json.dumps(value)


def canonical(text: str | None) -> str | None:
    """The object with its keys sorted at every level, in one spacing and escaping.

    Numbers stay as written, and the last of several equal keys counts.  None
    for a text that is no JSON object.
    """
    try:
        value = json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=_refuse)
        return _written(value) if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        return None


@F.arrow_udf(StringType())
def canonical_json(texts: pa.Array) -> pa.Array:
    """``canonical`` for a column."""
    return pa.array([canonical(t.as_py()) for t in texts], pa.string())
