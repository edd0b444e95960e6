"""Composable DataFrame steps: chains, conditional branches and parallel
fan-out merged by union or join.  Every step is a DataFrame -> DataFrame
function, so a composed pipeline stays one lazy Spark plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

StepFn = Callable[[DataFrame, dict], DataFrame]


@dataclass
class Step:
    name: str
    fn: StepFn

    def run(self, df: DataFrame, context: dict) -> DataFrame:
        out = self.fn(df, context)
        context.setdefault("ran", []).append(self.name)
        return out


@dataclass
class ConditionalStep(Step):
    """Runs ``fn`` when ``condition(df, context)`` holds, else ``otherwise``
    (identity by default).  The condition is evaluated on the driver from
    context or schema, never by collecting rows."""
    condition: Callable[[DataFrame, dict], bool] = lambda df, ctx: True
    otherwise: StepFn | None = None

    def run(self, df: DataFrame, context: dict) -> DataFrame:
        if self.condition(df, context):
            return super().run(df, context)
        context.setdefault("skipped", []).append(self.name)
        return self.otherwise(df, context) if self.otherwise else df


@dataclass
class ParallelStep(Step):
    """Fans out to branches and merges them: 'union' (by column name) or
    'join' on ``keys``."""
    branches: Sequence[Step] = field(default_factory=list)
    merge: str = "union"
    keys: Sequence[str] = ()
    how: str = "outer"

    def run(self, df: DataFrame, context: dict) -> DataFrame:
        outs = [b.run(df, context) for b in self.branches]
        merged = outs[0]
        for o in outs[1:]:
            merged = (merged.unionByName(o, allowMissingColumns=True) if self.merge == "union"
                      else merged.join(o, list(self.keys), self.how))
        context.setdefault("ran", []).append(self.name)
        return merged


def run_pipeline(df: DataFrame, steps: Sequence[Step], context: dict | None = None) -> DataFrame:
    ctx = context if context is not None else {}
    for s in steps:
        df = s.run(df, ctx)
    return df
