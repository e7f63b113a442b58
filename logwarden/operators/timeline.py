"""Per-key time-ordered operators: activity sessions and trailing-window counts.

Both are written so that one very active key (a scanning address with a large
share of all rows) is spread over many tasks: work is first done per
(key, time chunk), and only small per-chunk summaries are ordered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _us(col: str) -> Column:
    return F.unix_micros(F.col(col))


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int, chunk_seconds: int = 3600,
             distinct_cols: dict | None = None) -> DataFrame:
    """Sessions per ``key``: a new one starts after more than ``gap_seconds`` of quiet.

    1. Rows are sessionized inside (key, chunk) partitions.
    2. The per-chunk sessions (a few per chunk) are merged across chunk
       boundaries with a second gaps-and-islands pass per key.
    3. Counts are aggregated from the rows by final session, so distinct counts
       stay exact; ``count_distinct`` pre-aggregates per value before the shuffle.

    Returns key, session_start, session_end, n_events and one column per
    ``distinct_cols`` entry (name -> column expression, nulls ignored).
    """
    gap = gap_seconds * MICROS
    chunk = F.floor(_us(ts) / F.lit(chunk_seconds * MICROS)).cast("bigint")
    rows = events.select(F.col(key).alias("_k"), F.col(ts).alias("_ts"), _us(ts).alias("_us"),
                         chunk.alias("_chunk"),
                         *[c.alias(n) for n, c in (distinct_cols or {}).items()])
    w_chunk = Window.partitionBy("_k", "_chunk").orderBy("_us")
    local = (rows.withColumn("_prev", F.lag("_us").over(w_chunk))
             .withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap), 1)
                         .otherwise(0))
             .withColumn("_local", F.sum("_new").over(w_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = local.groupBy("_k", "_chunk", "_local").agg(F.min("_us").alias("_start"),
                                                        F.max("_us").alias("_end"))
    w_key = Window.partitionBy("_k").orderBy("_start", "_chunk", "_local")
    merged = (pieces.withColumn("_prev_end", F.max("_end").over(w_key.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_new", F.when(F.col("_prev_end").isNull()
                                         | (F.col("_start") - F.col("_prev_end") > gap), 1).otherwise(0))
              .withColumn("_sid", F.sum("_new").over(w_key.rowsBetween(Window.unboundedPreceding, 0)))
              .select("_k", "_chunk", "_local", "_sid"))
    tagged = local.join(merged, ["_k", "_chunk", "_local"])
    aggs = [F.min("_ts").alias("session_start"), F.max("_ts").alias("session_end"),
            F.count(F.lit(1)).alias("n_events")]
    aggs += [F.count_distinct(n).alias(n) for n in (distinct_cols or {})]
    return (tagged.groupBy("_k", "_sid").agg(*aggs).withColumnRenamed("_k", key).drop("_sid"))


def with_previous(rows: DataFrame, keys: list[str], ts: str, tie: str, values: dict[str, Column],
                  chunk_seconds: int = 3600) -> DataFrame:
    """Add ``previous``: the ``values`` of the row before, per ``keys`` in order of ``ts`` and ``tie``; null for the first.

    Rows are ordered within (key, time chunk). The last row of each chunk is copied into the key's next
    chunk as context, so a busy key is spread over many tasks. Null keys are keys of their own.
    """
    at = F.struct(_us(ts).alias("t"), F.col(tie).alias("tie"))
    chunked = rows.withColumns({"_at": at, "_values": F.struct(*[v.alias(n) for n, v in values.items()]),
                                "_chunk": F.floor(_us(ts) / F.lit(chunk_seconds * MICROS)).cast("bigint"),
                                "_own": F.lit(True)})
    last = chunked.groupBy(*keys, "_chunk").agg(F.max_by("_values", "_at").alias("_values"), F.max("_at").alias("_at"))
    following = F.lead("_chunk").over(Window.partitionBy(*keys).orderBy("_chunk"))
    context = (last.withColumn("_chunk", following).where(F.col("_chunk").isNotNull()).withColumn("_own", F.lit(False)))
    ordered = Window.partitionBy(*keys, "_chunk").orderBy("_at")
    return (chunked.unionByName(context, allowMissingColumns=True).withColumn("previous", F.lag("_values").over(ordered))
            .where("_own").drop("_at", "_values", "_chunk", "_own"))


def _prefix_sums(timeline: DataFrame, key: str, deltas: list[str], bucket_us: int) -> DataFrame:
    """Running sums of ``deltas`` per key over ``_t`` (ties included), two-level.

    Sums run inside (key, time bucket) partitions; a per-key running total over
    the bucket subtotals (one row per non-empty bucket) supplies each bucket's
    offset. A busy key is thereby split by time across tasks and no frame is
    ever re-aggregated.
    """
    tl = timeline.withColumn("_tb", F.floor(F.col("_t") / F.lit(bucket_us)).cast("bigint"))
    w_in = (Window.partitionBy(key, "_tb").orderBy("_t")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = tl.select("*", *[F.sum(d).over(w_in).alias(f"_in_{d}") for d in deltas])
    totals = tl.groupBy(key, "_tb").agg(*[F.sum(d).alias(f"_tot_{d}") for d in deltas])
    w_b = Window.partitionBy(key).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_tb", *[F.coalesce(F.sum(f"_tot_{d}").over(w_b), F.lit(0)).alias(f"_off_{d}")
                                          for d in deltas])
    joined = within.join(offsets, [key, "_tb"])
    return joined.select("*", *[(F.col(f"_off_{d}") + F.col(f"_in_{d}")).alias(f"cum_{d}") for d in deltas])


def trailing_counts(rows: DataFrame, key: str, ts: str, window_seconds: int,
                    distinct_col: str | None = None, bucket_seconds: int = 3600,
                    sums: dict[str, Column] | None = None) -> DataFrame:
    """Per row: rows of the same key with ``ts`` in [ts - window, ts] (ties included).

    Exact and linear: every row adds +1 at its time and -1 just after its
    time + window, so the frame size is a running sum evaluated at the row.
    Distinct values work the same way on distinct (key, value, time) points:
    a point adds +1 once it is the value's latest occurrence in the frame
    (at its time, or 1 us after the previous occurrence leaves the window)
    and -1 when it leaves the window. Previous occurrences only matter within
    one window, so they are found per (key, value, window bucket) with the
    preceding bucket copied in as context. Adds ``n_window`` and, with
    ``distinct_col``, ``n_distinct_window``. ``sums`` (name -> whole-number
    column) adds totals over the same frame.
    """
    width = window_seconds * MICROS
    sums = sums or {}
    base = rows.select("*", _us(ts).alias("_t"), *[v.cast("bigint").alias(f"_s_{n}") for n, v in sums.items()])
    zero = F.lit(0).cast("bigint")
    probes = base.select("*", F.lit(1).cast("bigint").alias("_dn"), zero.alias("_dd"),
                         F.lit(True).alias("_probe"))
    leave = base.select(F.col(key), (F.col("_t") + width + 1).alias("_t"),
                        F.lit(-1).cast("bigint").alias("_dn"), zero.alias("_dd"),
                        *[(-F.col(f"_s_{n}")).alias(f"_s_{n}") for n in sums])
    parts = [leave]
    deltas = ["_dn", *[f"_s_{n}" for n in sums]]
    if distinct_col:
        deltas.append("_dd")
        points = (base.where(F.col(distinct_col).isNotNull())
                  .select(key, F.col(distinct_col).alias("_v"), "_t").distinct()
                  .withColumn("_wb", F.floor(F.col("_t") / F.lit(width)).cast("bigint")))
        context = points.withColumn("_wb", F.col("_wb") + 1).withColumn("_own", F.lit(False))
        both = points.withColumn("_own", F.lit(True)).unionByName(context)
        w_prev = Window.partitionBy(key, "_v", "_wb").orderBy("_t")
        prev = (both.withColumn("_prev", F.lag("_t").over(w_prev)).where("_own")
                .withColumn("_prev", F.when(F.col("_t") - F.col("_prev") <= width, F.col("_prev"))))
        enter = prev.select(key, F.greatest(F.col("_t"), F.col("_prev") + width + 1).alias("_t"),
                            zero.alias("_dn"), F.lit(1).cast("bigint").alias("_dd"))
        exit_ = prev.select(key, (F.col("_t") + width + 1).alias("_t"), zero.alias("_dn"),
                            F.lit(-1).cast("bigint").alias("_dd"))
        parts += [enter, exit_]
    else:
        probes = probes.drop("_dd")
    timeline = probes
    for part in parts:
        if not distinct_col:
            part = part.drop("_dd")
        timeline = timeline.unionByName(part, allowMissingColumns=True)
    summed = _prefix_sums(timeline, key, deltas, bucket_seconds * MICROS)
    out = summed.where(F.col("_probe")).withColumn("n_window", F.col("cum__dn"))
    if distinct_col:
        out = out.withColumn("n_distinct_window", F.col("cum__dd"))
    out = out.withColumns({n: F.col(f"cum__s_{n}") for n in sums}) if sums else out
    helper = [c for c in out.columns if c.startswith("_") or c.startswith("cum_")]
    return out.drop(*helper)
