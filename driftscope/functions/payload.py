"""Column expressions that read JSON payloads as sent by clients.

Inputs arrive as JSON strings with dirt: missing keys, JSON nulls, ``NaN``
literals, numbers sent as strings, booleans for 0/1 and truncated bodies.
One parse per row gives a ``map<string, variant>``; each variant keeps its
JSON type, so the same parse serves numeric reads, category reads and type
checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input features that are categories; every other feature is numeric.
CATEGORICAL_FEATURES = ("plan", "home_zone", "loan_goal", "quarter", "device", "channel")

PAYLOAD_TYPE = "map<string,variant>"


def parse_payload(col: Column | str) -> Column:
    """JSON object text -> map<string, variant>; null when it is not an object."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, PAYLOAD_TYPE)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def variant_number(v: Column) -> Column:
    """A variant read as a number: numbers, numeric strings, booleans as 0/1.

    JSON null, NaN and anything else give null.
    """
    return nan_to_null(F.try_variant_get(v, "$", "double"))


def variant_text(v: Column) -> Column:
    """A variant read as text exactly as sent (strings without quotes)."""
    return F.try_variant_get(v, "$", "string")


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: null, nan, number, boolean, string or other."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(t == "VOID", F.lit("null"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "STRING", F.lit("string"))
            .when(t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
                  | t.startswith("DECIMAL"),
                  F.when(F.isnan(F.try_variant_get(v, "$", "double")), F.lit("nan"))
                  .otherwise(F.lit("number")))
            .otherwise(F.lit("other")))


def json_number(col: Column | str) -> Column:
    """A JSON scalar text (``1``, ``1.0``, ``"1"``) read as a double; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return variant_number(F.try_parse_json(c))


def is_categorical(feature: Column) -> Column:
    return feature.isin(*CATEGORICAL_FEATURES)


def max_probability(col: Column | str) -> Column:
    """Largest value of a JSON probability object such as ``{"0": .3, "1": .7}``."""
    m = F.from_json(F.col(col) if isinstance(col, str) else col, "map<string,variant>")
    return F.array_max(F.transform(F.map_values(m), lambda v: variant_number(v)))


def probability_of(col: Column | str, label: str = "1") -> Column:
    m = F.from_json(F.col(col) if isinstance(col, str) else col, "map<string,variant>")
    return variant_number(F.try_element_at(m, F.lit(label)))
