"""Approximate summaries with bounded memory: distinct counts, quantiles, heavy hitters, samples.

* ``approx_distinct_per_group`` uses a theta sketch per group. With 2^14 nominal
  entries the relative standard error is under 1%, and a group with fewer
  distinct values than that is counted exactly (the sketch keeps every hash).
* ``approx_quantiles_per_group`` uses Spark's percentile sketch with a rank
  accuracy of 1/10,000.
* ``heavy_hitters`` is a mergeable Misra-Gries summary: each task keeps at most
  ``k`` counters over its partition, and the per-task summaries are added up.
  An estimate is never above the exact count and at most ``N / (k + 1)`` below
  it, where ``N`` is the number of items.
* ``sample_rows`` keeps each row independently (Bernoulli), seeded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THETA_LG_NOMINAL = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, col: str, out: str) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group."""
    return df.filter(F.col(col).isNotNull()).groupBy(group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(col, THETA_LG_NOMINAL)).cast("bigint").alias(out)
    )


def approx_quantiles_per_group(df: DataFrame, group: str, col: str, qs=(0.5, 0.9, 0.99), names=("p50", "p90", "p99")) -> DataFrame:
    """Per group: exact count and maximum, and approximate quantiles of ``col``."""
    pct = F.percentile_approx(col, list(qs), QUANTILE_ACCURACY)
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), pct.alias("_q"), F.max(col).alias("_max")
    )
    return agg.select(group, "_n", *[F.get("_q", i).alias(n) for i, n in enumerate(names)], "_max")


def _misra_gries(k: int, col: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vc = pdf[col].value_counts()
            total += int(vc.sum())
            counters = counters.add(vc, fill_value=0).astype("int64")
            if len(counters) > k:
                # subtract the (k+1)-th largest count from every counter, keep the positive ones
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
        yield pd.DataFrame(
            {
                "item": list(counters.index) + [None],
                "est": [int(v) for v in counters.values] + [0],
                "n": [0] * len(counters) + [total],
            }
        )

    return summarize


def heavy_hitters(items: DataFrame, col: str, k: int) -> tuple[DataFrame, int]:
    """Mergeable Misra-Gries summaries of a string column.

    Returns ``(candidates, n)``: one row per candidate item with its summed
    estimate ``est``, and the total number of items ``n``. The summaries are
    checkpointed once so the single pass over the items feeds both results.
    """
    summaries = items.select(F.col(col).alias("item")).mapInPandas(_misra_gries(k, "item"), "item string, est long, n long")
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("n").alias("n")).checkpoint(eager=True)
    n = merged.agg(F.sum("n")).first()[0] or 0
    return merged.filter(F.col("item").isNotNull()).select("item", "est"), int(n)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed gives the same rows."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
