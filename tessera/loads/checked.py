"""Publishing a staged partition only when its checks pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.loads.writers import LoadRefused, load_replace_partition


@dataclass(frozen=True)
class StageCheck:
    """A named check on a stage; ``failed`` is an aggregate that is true when the check fails."""

    name: str
    failed: Column


def at_least_one_row() -> StageCheck:
    return StageCheck("row_count", F.count(F.lit(1)) == 0)


def no_nulls(col: str) -> StageCheck:
    return StageCheck(f"not_null({col})", F.count_if(F.col(col).isNull()) > 0)


def unique_key(col: str) -> StageCheck:
    """Fails when a non-NULL value repeats: count of values above count of distinct values."""
    return StageCheck(f"unique({col})", F.count(F.col(col)) > F.count_distinct(F.col(col)))


class StageRefused(LoadRefused):
    def __init__(self, failed: Sequence[str]):
        super().__init__(f"stage refused; failed checks: {', '.join(failed)}")
        self.failed = list(failed)


def evaluate_stage(stage: DataFrame, checks: Sequence[StageCheck]) -> list[str]:
    """Names of the failing checks; all checks run in one aggregate over the stage."""
    row = stage.agg(*[c.failed.alias(f"_c{i}") for i, c in enumerate(checks)]).first()
    return [c.name for i, c in enumerate(checks) if row[f"_c{i}"]]


def publish_checked_partition(stage: DataFrame, target: str, spec: Mapping[str, object],
                              checks: Sequence[StageCheck]) -> dict:
    """Replace one partition of ``target`` with ``stage`` if every check passes; else leave it unchanged.

    Returns a report with the partition, the outcome and the failing checks;
    a refused stage raises StageRefused carrying the same names.
    """
    failed = evaluate_stage(stage, checks)
    if failed:
        raise StageRefused(failed)
    load_replace_partition(stage, target, spec)
    return {"partition": dict(spec), "published": True, "failed": []}
