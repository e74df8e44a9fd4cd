"""Distributed statistics helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.functions.shipping import ship_by_value

ship_by_value(__name__)

QUARTILES = [0.25, 0.5, 0.75]
# Most values that one task sorts to find a median, and how closely a pass closes in on it.
SORTED_VALUES = 50_000
BRACKET = 0.001


def exact_medians(df: DataFrame, columns: list[str], sorted_values: int = SORTED_VALUES) -> dict[str, float | None]:
    """Exact median of each column, halfway between the two middle values; None for a column without values.

    A pass brackets the middle row between two approximate percentiles and counts the rows below,
    at, between and above them; the next pass looks only at the part that holds the middle row.
    At most ``sorted_values`` values are ever sorted in one task. ``df`` is read several times and
    should be stored.
    """
    value = {c: F.col(c).cast("double") for c in columns}
    rows = df.agg(*(F.count(c).alias(c) for c in columns)).first().asDict()
    part, left, rank = dict(value), dict(rows), {c: (rows[c] - 1) // 2 for c in columns}
    lower: dict[str, float] = {}
    while searched := [c for c in columns if rows[c] and c not in lower]:
        few = [c for c in searched if left[c] <= sorted_values]
        many = [c for c in searched if left[c] > sorted_values]
        middle = {c: rank[c] / left[c] for c in many}
        near = {c: [max(middle[c] - BRACKET, 0.0), min(middle[c] + BRACKET, 1.0)] for c in many}
        found = df.agg(
            *(F.array_sort(F.collect_list(part[c]))[rank[c]].alias(c) for c in few),
            *(F.percentile_approx(part[c], near[c], int(10 / BRACKET)).alias(c) for c in many),
        ).first()
        lower |= {c: found[c] for c in few}
        if not many:
            continue
        place = {}
        for c in many:
            low, high = (F.lit(v) for v in found[c])
            place[c] = F.when(part[c] < low, 0).when(part[c] == low, 1).when(part[c] < high, 2).when(part[c] == high, 3).when(part[c] > high, 4)
        counts = df.agg(*(F.array(*(F.count_if(place[c] == i) for i in range(5))).alias(c) for c in many)).first()
        for c in many:
            i = 0
            while rank[c] >= counts[c][i]:
                rank[c] -= counts[c][i]
                i += 1
            if i in (1, 3):
                lower[c] = found[c][i // 2]
            part[c], left[c] = F.when(place[c] == i, part[c]), counts[c][i]
    if not lower:
        return dict.fromkeys(columns)
    above = df.agg(*(F.struct(F.count_if(value[c] <= v), F.min(F.when(value[c] > v, value[c]))).alias(c) for c, v in lower.items())).first()
    upper = {c: v if above[c][0] > rows[c] // 2 else above[c][1] for c, v in lower.items()}
    return {c: 0.5 * lower[c] + 0.5 * upper[c] if c in lower else None for c in columns}


def box_statistics(df: DataFrame, group_cols: list[str], value: str, count_name: str = "tasks") -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Quartiles interpolate linearly between order statistics; whiskers are the
    furthest values within 1.5 IQR of the box; outliers lie beyond them.

    Rows are first reduced to (group, value, weight), a map-side combined
    aggregate whose size is bounded by distinct values, so a group holding a
    large share of the rows costs no more than its distinct values. The
    weighted exact percentile and the whisker pass both run on that table.
    """
    if not group_cols:
        df = df.withColumn("__all", F.lit(0))
        return box_statistics(df, ["__all"], value, count_name).drop("__all")
    v = F.col(value)
    weighted = df.where(v.isNotNull()).groupBy(*group_cols, v.alias("__v")).agg(F.count(F.lit(1)).alias("__w"))
    stats = weighted.groupBy(*group_cols).agg(
        F.percentile("__v", F.array(*[F.lit(q) for q in QUARTILES]), F.col("__w")).alias("__q"),
        F.sum("__w").alias(count_name),
    )
    stats = stats.select(
        *group_cols,
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        count_name,
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    joined = weighted.join(stats, on=group_cols, how="inner")
    out = joined.groupBy(*group_cols).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("__v") >= lo, F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= hi, F.col("__v"))).alias("whisker_high"),
        F.sum(F.when((F.col("__v") < lo) | (F.col("__v") > hi), F.col("__w")).otherwise(F.lit(0))).alias("outliers"),
        F.first(count_name).alias(count_name),
    )
    return out.select(*group_cols, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers", count_name)


CO_MOMENTS = ["n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"]


def co_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sums over the rows where both columns of a pair are known, one row per ordered pair ``i, j`` of column numbers.

    ``x`` and ``y`` are the columns less their means, which keeps the sums small. Each task adds up
    all pairs at once as matrix products, and sends one row per pair.
    """
    numbers = df.select(*(F.col(c).cast("double").alias(c) for c in columns))
    means = np.array([m or 0.0 for m in numbers.agg(*(F.avg(c) for c in columns)).first()])
    size = len(columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, low, high = np.zeros((4, size, size)), np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - means
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            values[~known] = 0.0
            there = known.astype(float)
            sums += [there.T @ there, values.T @ there, (values**2).T @ there, values.T @ values]
            for j in range(size):
                both = known[:, [j]] & known
                low[:, j] = np.minimum(low[:, j], np.where(both, values, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, values, -np.inf).max(axis=0, initial=-np.inf))
        n, x, xx, xy = sums
        i, j = np.indices((size, size), np.int32)
        matrices = [i, j, n, x, x.T, xx, xx.T, xy, low, high, low.T, high.T]
        yield pa.RecordBatch.from_arrays([pa.array(m.ravel()) for m in matrices], ["i", "j", *CO_MOMENTS])

    parts = numbers.mapInArrow(add, "i int, j int, " + ", ".join(f"{c} double" for c in CO_MOMENTS))
    merged = [(F.min if c.endswith("low") else F.max if c.endswith("high") else F.sum)(c).alias(c) for c in CO_MOMENTS]
    return parts.groupBy("i", "j").agg(*merged)


def box_statistics_sql(source: str, group_cols: list[str], value: str, count_name: str = "tasks") -> str:
    """Reference SQL (DuckDB) for ``box_statistics`` over a named relation."""
    g = ", ".join(group_cols)
    gsel = f"{g}, " if group_cols else ""
    on = " AND ".join(f"s.{c} = r.{c}" for c in group_cols) or "TRUE"
    gs = ", ".join(f"s.{c}" for c in group_cols)
    gsel_s = f"{gs}, " if group_cols else ""
    group_by = f"GROUP BY {g}" if group_cols else ""
    group_by_s = f"GROUP BY {gs}, s.q1, s.median, s.q3, s.n" if group_cols else "GROUP BY s.q1, s.median, s.q3, s.n"
    return f"""stats AS (
  SELECT {gsel}quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
         quantile_cont({value}, 0.75) AS q3, count({value}) AS n
  FROM {source} WHERE {value} IS NOT NULL {group_by}
)
SELECT {gsel_s}s.q1, s.median, s.q3,
  min(CASE WHEN r.{value} >= s.q1 - 1.5 * (s.q3 - s.q1) THEN r.{value} END) AS whisker_low,
  max(CASE WHEN r.{value} <= s.q3 + 1.5 * (s.q3 - s.q1) THEN r.{value} END) AS whisker_high,
  count(CASE WHEN r.{value} < s.q1 - 1.5 * (s.q3 - s.q1) OR r.{value} > s.q3 + 1.5 * (s.q3 - s.q1) THEN 1 END) AS outliers,
  s.n AS {count_name}
FROM stats s JOIN {source} r ON {on} AND r.{value} IS NOT NULL
{group_by_s}"""


def clip01(c: Column) -> Column:
    """Clip to [0, 1], keeping NULL (least/greatest alone would skip it)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))
