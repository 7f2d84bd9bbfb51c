"""Window operators.

The small-window operators (share of total, rank, running total, top-k with ties) work on
aggregated inputs of a few dozen rows; an unpartitioned window there costs nothing.

`running_totals` and `positions` are the distributed forms, for ordered sums and ranks over
raw rows, where an unpartitioned Spark window would pull every row into one task. They
range-partition on (group, order), sum within each partition in Arrow batches, and add the
totals of the earlier partitions of the same group. Range bounds are sampled on the whole
key, so a value held by a third of the rows is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rareflow.functions.numeric import pct_half_up
from rareflow.sources.lake import checkpoint_root


def share_of_total(df: DataFrame, value: str, name: str, places: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's percentage of the column total, rounded half-up (aggregated input)."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(name, pct_half_up(F.col(value), total, places))


def rank_by(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Descending rank with gaps: 1 + the number of rows with a strictly larger value."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(F.desc(value))))


def running_total(df: DataFrame, value: str, order: Sequence, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum of `value` over a ROWS frame from the first row to the current one (aggregated input)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def top_k_with_ties(df: DataFrame, order: Column, k: int, name: str, partition: Sequence = ()) -> DataFrame:
    """Rows whose rank under `order` is at most k, ties included, with the rank in `name`.

    Spark plans this as a rank window with a group limit before and after the shuffle, so
    each task keeps only its own top k (plus ties) before anything moves.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= F.lit(k))


def ntile_of_position(position: Column, total: Column, n: int) -> Column:
    """Tile 1..n of a 1-based position among `total` rows: tile t holds floor(total / n)
    rows, plus one for t <= total mod n, consecutively."""
    q = F.floor(total / F.lit(n)).cast("bigint")
    m = total - q * F.lit(n)
    big = m * (q + F.lit(1))
    first = F.floor((position - F.lit(1)) / (q + F.lit(1))).cast("bigint") + F.lit(1)
    rest = m + F.floor((position - big - F.lit(1)) / F.when(q > 0, q)).cast("bigint") + F.lit(1)
    return F.when(position <= big, first).otherwise(rest).cast("int")


def _order_columns(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _local_sums(by: list[str], values: list[str], outs: list[str], how: str = "sum"):
    """Per-partition running sums (or maxima) over batches that arrive sorted by (by, order)."""

    def same(a, b) -> bool:
        return all((pd.isna(x) and pd.isna(y)) or x == y for x, y in zip(a, b))

    def run(batches):
        last_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[values]
            if by:
                grouped = vals.groupby([pdf[b] for b in by], sort=False, dropna=False)
                sums = grouped.cummax() if how == "max" else grouped.cumsum()
                first_key = tuple(pdf[b].iloc[0] for b in by)
                if last_key is not None and same(first_key, last_key):
                    keys = pdf[by]
                    cont = np.ones(len(pdf), dtype=bool)
                    for b, k in zip(by, first_key):
                        col = keys[b]
                        cont &= (col.isna().to_numpy() if pd.isna(k) else (col == k).to_numpy())
                    part = sums.loc[cont, :].to_numpy()
                    sums.loc[cont, :] = np.maximum(part, carry) if how == "max" else part + carry
            else:
                sums = vals.cummax() if how == "max" else vals.cumsum()
                if carry is not None:
                    sums = sums.clip(lower=carry, axis=1) if how == "max" else sums + carry
            last_key = tuple(pdf[b].iloc[-1] for b in by)
            carry = sums.iloc[-1].to_numpy()
            for v, o in zip(values, outs):
                pdf[o] = sums[v].to_numpy()
            yield pdf

    return run


def running_totals(df: DataFrame, order: Sequence, values: Sequence[str], by: Sequence[str] = (),
                   names: Sequence[str] | None = None, num_partitions: int | None = None,
                   how: str = "sum") -> DataFrame:
    """Add inclusive running sums (``how="max"``: running maxima) of non-NULL numeric
    `values` over rows sorted by `order` within each `by` group, as columns `names`
    (default ``cum_<value>``).

    Rows with equal sort keys are summed in an arbitrary order among themselves. The
    per-partition result is checkpointed to the session's reliable checkpoint folder, so a
    lost executor cannot change which rows a partition holds between the two uses below.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    by, values = list(by), list(values)
    outs = list(names) if names else [f"cum_{v}" for v in values]
    keys = [*_order_columns(by), *_order_columns(order)]
    # Without a fixed count, adaptive execution may merge adjacent ranges of a small input;
    # merged ranges stay contiguous and in order, which is all the offsets below rely on.
    spread = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = spread.sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id())
    fields = list(ranged.schema.fields)
    types = {f.name: f.dataType for f in fields}
    schema = T.StructType(fields + [T.StructField(o, types[v]) for v, o in zip(values, outs)])
    local = ranged.mapInPandas(_local_sums(by, values, outs, how), schema).checkpoint(eager=True)

    combine = F.max if how == "max" else F.sum
    part_totals = local.groupBy("_part", *by).agg(*[combine(v).alias(f"_t{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        F.col("_part").alias("_opart"), *[F.col(b).alias(f"_o_{b}") for b in by],
        *[(combine(f"_t{i}").over(before) if how == "max" else F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)))
          .alias(f"_off{i}") for i in range(len(values))])
    cond = F.col("_part") == F.col("_opart")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_o_{b}"))
    if not by:
        # At most one row per partition: a proven bound, so broadcast it.
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, cond, "inner")
    if how == "max":
        out_cols = [F.greatest(F.col(o), F.col(f"_off{i}")).cast(types[values[i]]).alias(o)
                    for i, o in enumerate(outs)]
    else:
        out_cols = [(F.col(o) + F.col(f"_off{i}")).cast(types[values[i]]).alias(o) for i, o in enumerate(outs)]
    keep = [c for c in df.columns if c not in outs]
    return joined.select(*keep, *out_cols)


def positions(df: DataFrame, order: Sequence, by: Sequence[str] = (), name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in `order` within its `by` group (ties get
    distinct positions in an arbitrary order). Meant for nearly unique keys; for rows that
    repeat, count them per key and use `weighted_tiles` or `split_counts`."""
    with_one = df.withColumn("_one", F.lit(1).cast("bigint"))
    out = running_totals(with_one, order, ["_one"], by, [name], num_partitions)
    return out.drop("_one")


def tile_end(tile: Column, total: Column, n: int) -> Column:
    """Last position of tile `tile` when `total` positions are cut into n tiles."""
    q = F.floor(total / F.lit(n)).cast("bigint")
    m = total - q * F.lit(n)
    return F.when(tile <= m, tile * (q + F.lit(1))).otherwise(m * (q + F.lit(1)) + (tile - m) * q)


def weighted_tiles(counts: DataFrame, order: Sequence, total: Column, n: int, by: Sequence[str] = (),
                   count: str = "n") -> DataFrame:
    """Cut the rows that `counts` stands for (one row per distinct key with its multiplicity
    in `count`) into n equal-count tiles in `order`; returns each key's share of each tile
    it reaches, as (key columns, tile, rows).

    A key repeated many times is one row here, and a key whose copies straddle a tile edge
    is split between the tiles by arithmetic on the running counts.
    """
    cum = running_totals(counts, order, [count], by, ["_cum"]).withColumn("_total", total)
    lo = F.col("_cum") - F.col(count)
    first = ntile_of_position(lo + F.lit(1), F.col("_total"), n)
    last = ntile_of_position(F.col("_cum"), F.col("_total"), n)
    spread = cum.withColumn("_lo", lo).withColumn("tile", F.explode(F.sequence(first, last)))
    end = tile_end(F.col("tile"), F.col("_total"), n)
    start = tile_end(F.col("tile") - F.lit(1), F.col("_total"), n)
    rows = F.least(F.col("_cum"), end) - F.greatest(F.col("_lo"), start)
    return spread.withColumn("rows", rows.cast("bigint")).drop("_cum", "_lo", "_total")


def expand_counts(df: DataFrame, count: str, chunk: int = 1 << 16) -> DataFrame:
    """One output row per unit of `count`, other columns repeated.

    Large counts are first cut into chunks that are spread over tasks, so a key with a
    third of all rows is not expanded by a single task.
    """
    pieces = F.sequence(F.lit(0), F.floor((F.col(count) - F.lit(1)) / F.lit(chunk)).cast("int"))
    chunks = df.where(F.col(count) > 0).withColumn("_chunk", F.explode(pieces))
    size = F.least(F.lit(chunk), F.col(count) - F.col("_chunk") * F.lit(chunk)).cast("int")
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count])
    out = spread.withColumn("_unit", F.explode(F.array_repeat(F.lit(True), size)))
    return out.drop("_chunk", "_unit", count)
