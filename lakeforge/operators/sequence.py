"""Per-key ordered computations that stay balanced when one key is hot.

A window partitioned by a key alone sends every row of that key to one task;
with one user or merchant holding a large share of the rows that task becomes
the whole job. These helpers split each key's rows into time buckets, run
the window per (key, bucket), and carry the little state a bucket needs from
the buckets before it (the last row or a running aggregate). Results are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import checkpointed

HOUR_US = 3_600 * 1_000_000
# Rows one key may hold before per-key windows are split into time buckets.
HOT_KEY_ROWS = 2_000_000
DAY_US = 24 * HOUR_US
# Rows that a key may have within one time frame for each row's frame to be read anew.
SHORT_FRAME_ROWS = 200


def busiest_key_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the busiest key: what one per-key window partition would hold."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def time_bucket(ts: str, bucket_us: int = HOUR_US) -> Column:
    """The bucket number of a timestamp for buckets of ``bucket_us`` microseconds."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us)).cast("long")


def value_bucket(col: str, width: int) -> Column:
    """The bucket number of a non-negative integer ordering column."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Null-safe equi-join on ``cols``; the right side's copies are renamed
    first, so the join never depends on telling apart two references to
    one column of a shared lineage. The right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_rk_{c}" for c in cols])


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (NULL keys form one group).

    Filtering ``row_number() == 1`` lets the optimizer insert a partial
    group limit before the shuffle, so a hot key ships one row per input
    partition instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# How two partial results of a trailing aggregate are merged: by this aggregate over rows.
_MERGE = {"sum": F.sum, "count": F.sum, "distinct": F.sum, "min": F.min, "max": F.max}


def _bucket_start(at: Column, width: int) -> Column:
    """The start of the bucket of ``width`` microseconds that holds ``at``."""
    return at - F.pmod(at, F.lit(width))


def _value_spans(
    df: DataFrame, keys: Sequence[str], us: Column, frame_us: int, value: Column, include_current: bool
) -> DataFrame:
    """One mark per key, bucket and value where the value starts to count in its
    own bucket, and one where it stops to count in the next.

    A value counts in the next bucket until its last occurrence leaves the
    frame or the value occurs again, from where on its new mark counts.
    """
    spans = (
        df.filter(value.isNotNull())
        .groupBy(*keys, _bucket_start(us, frame_us).alias("_bucket"), value.alias("_value"))
        .agg(F.min(us).alias("_first"), F.max(us).alias("_last"))
    )
    again = F.lead("_first").over(Window.partitionBy(*keys, "_value").orderBy("_bucket"))
    until = F.least(F.col("_last") + F.lit(frame_us), again - F.lit(1 if include_current else 0))
    marks = spans.withColumn("_until", until).withColumn("_home", F.explode(F.array(F.lit(True), F.lit(False))))
    return marks.select(
        *keys,
        (F.col("_bucket") + F.when(F.col("_home"), 0).otherwise(frame_us)).alias("_bucket"),
        F.when(F.col("_home"), F.col("_first")).otherwise(F.col("_until")).alias("_at"),
        "_home",
    ).filter(F.col("_at") >= F.col("_bucket"))


def with_trailing_frame(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    frame_us: int,
    aggregates: Mapping[str, tuple[str, Column]],
    include_current: bool = True,
    pieces: int = 24,
    short_rows: int | None = None,
) -> DataFrame:
    """Add aggregates over each row's trailing time frame within its key.

    The frame of a row at time t is the key's rows with time in
    [t - frame, t] (both ends inclusive, equal times included), or
    [t - frame, t) when ``include_current`` is False. ``aggregates`` maps a
    new column to its kind (sum, count, min, max or distinct) and value;
    NULL values are ignored, and a sum, min or max over no value is NULL.
    Rows without a time are left out.

    Where no key has more than ``short_rows`` rows in a frame's time (measured
    first), a plain window reads each frame. Otherwise, with buckets as long as the frame, a frame is the end of one bucket and
    the start of the next. Both are running aggregates, so the work grows
    with the rows and not with the rows in a frame. Each bucket is cut into
    ``pieces`` that start from the merged result of the others, so a busy
    key is spread over many tasks even within one frame.
    """
    keys = list(keys)
    us = F.unix_micros(F.col(ts))
    timed = df.filter(F.col(ts).isNotNull())
    buckets = timed.groupBy(*keys, _bucket_start(us, frame_us)).count()
    if (buckets.agg(F.max("count")).first()[0] or 0) <= (SHORT_FRAME_ROWS if short_rows is None else short_rows):
        frame = Window.partitionBy(*keys).orderBy(us).rangeBetween(-frame_us, 0 if include_current else -1)
        whole = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
        return timed.select(
            "*",
            *[
                F.size(F.collect_set(value).over(frame)).cast("long").alias(name) if kind == "distinct" else whole[kind](value).over(frame).alias(name)
                for name, (kind, value) in aggregates.items()
            ],
        )

    # The rows are read for their marks and for their values' spans.
    timed = checkpointed(timed)
    copies = timed.withColumn("_home", F.explode(F.array(F.lit(True), F.lit(False))))
    at = us + F.when(F.col("_home"), 0).otherwise(frame_us)
    starts, ends = {}, {}
    for name, (kind, value) in aggregates.items():
        part = F.when(value.isNotNull(), F.lit(1).cast("long")) if kind == "count" else value
        part = F.lit(None).cast("long") if kind == "distinct" else part
        starts[name] = F.when(F.col("_home"), part)
        ends[name] = F.when(~F.col("_home"), part)

    def parts(start: Mapping[str, Column], end: Mapping[str, Column]) -> list[Column]:
        return [c.alias(f"_s_{n}") for n, c in start.items()] + [c.alias(f"_e_{n}") for n, c in end.items()]

    marks = copies.select(
        *keys,
        _bucket_start(at, frame_us).alias("_bucket"),
        at.alias("_at"),
        F.when(F.col("_home"), F.struct(*df.columns)).alias("_row"),
        *parts(starts, ends),
    )
    for name, (kind, value) in aggregates.items():
        if kind == "distinct":
            one = F.lit(1).cast("long")
            spans = _value_spans(timed, keys, us, frame_us, value, include_current).select(
                *keys, "_bucket", "_at", F.when(F.col("_home"), one).alias(f"_s_{name}"),
                F.when(~F.col("_home"), one).alias(f"_e_{name}"),
            )
            marks = marks.unionByName(spans, allowMissingColumns=True)

    piece_us = -(-frame_us // pieces)
    marks = marks.withColumn("_piece", _bucket_start(F.col("_at") - F.col("_bucket"), piece_us))
    merge = {n: _MERGE[kind] for n, (kind, _) in aggregates.items()}
    place = [*keys, "_bucket", "_piece"]
    totals = marks.groupBy(*place).agg(
        *parts({n: m(f"_s_{n}") for n, m in merge.items()}, {n: m(f"_e_{n}") for n, m in merge.items()})
    )
    bucket = Window.partitionBy(*keys, "_bucket")
    earlier = bucket.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    later = bucket.orderBy(F.desc("_piece")).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *place,
        (F.col("_bucket") + F.col("_piece") - F.lit(1)).alias("_from"),
        (F.col("_bucket") + F.col("_piece") + F.lit(piece_us)).alias("_to"),
        *parts(
            {n: m(f"_s_{n}").over(earlier) for n, m in merge.items()},
            {n: m(f"_e_{n}").over(later) for n, m in merge.items()},
        ),
    )
    everything = marks.withColumns({"_from": F.col("_at"), "_to": F.col("_at")}).drop("_at").unionByName(
        carried, allowMissingColumns=True
    )
    upto = Window.partitionBy(*place).orderBy("_from").rangeBetween(Window.unboundedPreceding, 0 if include_current else -1)
    since = Window.partitionBy(*place).orderBy(F.desc("_to")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(name: str, kind: str) -> Column:
        start, end = F.col(f"_s_{name}"), F.col(f"_e_{name}")
        if kind in ("min", "max"):
            return (F.least if kind == "min" else F.greatest)(start, end)
        total = F.coalesce(start + end, start, end)
        return total if kind == "sum" else F.coalesce(total, F.lit(0).cast("long"))

    framed = everything.select(
        "_row",
        *parts({n: m(f"_s_{n}").over(upto) for n, m in merge.items()}, {n: m(f"_e_{n}").over(since) for n, m in merge.items()}),
    ).filter(F.col("_row").isNotNull())
    return framed.select("_row.*", *[whole(n, kind).alias(n) for n, (kind, _) in aggregates.items()])


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    frame_us: int,
    values: Mapping[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add sums of ``values`` over trailing frames (see :func:`with_trailing_frame`)."""
    return with_trailing_frame(df, keys, ts, frame_us, {n: ("sum", v) for n, v in values.items()}, include_current)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding the previous row's value of each column.

    Rows are ordered per key by ``order`` (unique within a key); ``bucket``
    must never decrease along that order (a time or sequence bucket of its
    leading column). The previous row may lie in any earlier bucket:
    the last row of every (key, bucket) is found by an aggregate, and a
    window over those per-bucket rows (a handful per key) hands it to the
    next non-empty bucket. When no key holds more than ``hot_rows`` rows
    (measured first), one window per key is used instead.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    if busiest_key_rows(df, keys) <= hot_rows:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({prefix + c: F.lag(c).over(whole) for c in columns})
    bcol = "_seq_bucket"
    based = df.withColumn(bcol, bucket)
    w_in = Window.partitionBy(*keys, bcol).orderBy(*order)
    inner = based.withColumn("_seq_pos", F.row_number().over(w_in))
    for c in columns:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w_in))

    last = based.groupBy(*keys, bcol).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last")
    )
    w_b = Window.partitionBy(*keys).orderBy(bcol)
    carry = last.select(*keys, bcol, F.lag("_last").over(w_b).alias("_carry"))

    joined = _join_on(inner, carry, [*keys, bcol])
    out = joined.select(
        *inner.columns,
        *[
            F.when(F.col("_seq_pos") == 1, F.col("_carry")[c])
            .otherwise(F.col(f"_lag_{c}"))
            .alias(prefix + c)
            for c in columns
        ],
    )
    return out.drop(bcol, "_seq_pos", *[f"_lag_{c}" for c in columns])


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    bucket: Column,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` per key in ``order`` (current row included).

    Sums within a (key, bucket) come from a window; each bucket adds the
    total of the key's earlier buckets, taken from a prefix sum over the
    per-bucket totals. When no key holds more than ``hot_rows`` rows
    (measured first), one window per key is used instead.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    if busiest_key_rows(df, keys) <= hot_rows:
        whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(value).over(whole))
    bcol = "_sum_bucket"
    based = df.withColumn(bcol, bucket)
    w_in = (
        Window.partitionBy(*keys, bcol)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = based.withColumn("_within", F.sum(value).over(w_in))
    totals = based.groupBy(*keys, bcol).agg(F.sum(value).alias("_total"))
    w_b = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(*keys, bcol, F.coalesce(F.sum("_total").over(w_b), F.lit(0)).alias("_before"))
    joined = _join_on(inner, carry, [*keys, bcol])
    return joined.select(*inner.columns, (F.col("_within") + F.col("_before")).alias(name)).drop(bcol, "_within")
