"""Repeatable, join-aware samples for trial runs of a rule.

A trial run on a sample must keep joins meaningful: the main table and every
table inner-joined to it are sampled by the same predicate on the join key, so
sampled rows still find their partners; outer-joined tables are kept whole so
their matches are not lost.  The predicate depends only on the key, so a rerun
draws the same sample and no shuffle is needed to take it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_sample(percent: int, seed: int = 42) -> Callable[[Column], Column]:
    """Keep a key when its hash falls in the first ``percent`` of 100 buckets."""
    return lambda key: F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(100)) < percent


def sample_join_aware(main: DataFrame, inner: Mapping[str, DataFrame], outer: Mapping[str, DataFrame],
                      key: str, in_sample: Callable[[Column], Column] | None) -> dict[str, DataFrame]:
    """Sample ``main`` and the ``inner`` sides on ``key``; leave ``outer`` sides whole.

    ``in_sample`` of None turns sampling off.
    """
    if in_sample is None:
        return {"main": main, **inner, **outer}
    return {"main": main.where(in_sample(F.col(key))),
            **{n: df.where(in_sample(F.col(key))) for n, df in inner.items()},
            **outer}
