"""Window flags, counts, sums and maxima by sorted sweeps, without building pairs.

For rows ``L`` and events ``R`` sharing a key (the repository), these answer
"is there an event in ``[t, t + W]``" (or ``[t - W, t]``) and "how many"
for every ``L`` row in time linear in the rows, where a join would compare
every ``L`` row with every nearby event.

Time is cut into buckets of width ``w`` (``W`` a multiple of ``w``, ``k = W / w``).
Every row is shuffled once to its ``(key, bucket)``; inside a bucket a sort
and a running aggregate see the events after each row; events of the
``k`` later buckets come from a pre-aggregated per-bucket table (its size is
the number of non-empty buckets times ``k``, not the number of rows). A
backward window is the forward window on negated times. The bucket width
bounds how many rows one sort key holds, so one busy key is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_U, _B, _K = "_u", "_b", "_kind"


def _bucket(u: Column, width: int) -> Column:
    # Floor division that is exact for negative values too (backward windows).
    return ((u - F.pmod(u, F.lit(width))) / F.lit(width)).cast("long")


def _time(col: str, backward: bool) -> Column:
    u = F.unix_micros(F.col(col))
    return -u if backward else u


def _events(right: DataFrame, keys: list[str], time: str, backward: bool, width: int) -> DataFrame:
    return (
        right.select(*[F.col(k) for k in keys], _time(time, backward).alias(_U))
        .where(F.col(_U).isNotNull())
        .withColumn(_B, _bucket(F.col(_U), width))
    )


def _later_buckets(events: DataFrame, keys: list[str], k: int, agg) -> DataFrame:
    """Per (key, bucket b): ``agg`` over the per-bucket aggregates of buckets b+1..b+k."""
    per_bucket = events.groupBy(*keys, _B).agg(agg(F.col(_U)).alias("_v"))
    spread = per_bucket.select(*keys, F.explode(F.sequence(F.col(_B) - F.lit(k), F.col(_B) - F.lit(1))).alias(_B), "_v")
    return spread, per_bucket


def flag_following(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    window_micros: int,
    bucket_micros: int,
    backward: bool = False,
    name: str = "flag",
) -> DataFrame:
    """Add ``name`` (1/0): some ``right`` row with equal keys has its time in
    ``[t, t + W]`` (or ``[t - W, t]`` with ``backward``). One row per ``left`` row."""
    k = -(-window_micros // bucket_micros)
    cols = left.columns
    ev = _events(right, keys, right_time, backward, bucket_micros)
    l_rows = left.select(
        *cols,
        _time(left_time, backward).alias(_U),
        F.lit(1).alias(_K),
        F.lit(None).cast("long").alias("_ev"),
    ).withColumn(_B, _bucket(F.col(_U), bucket_micros))
    pad = [
        (F.col(c) if c in keys else F.lit(None).cast(left.schema[c].dataType)).alias(c) for c in cols
    ]
    r_rows = ev.select(*pad, F.col(_U), F.lit(0).alias(_K), F.col(_U).alias("_ev"), F.col(_B))
    # Newest first, events before rows on ties: the running minimum over the
    # rows seen so far is the earliest event at or after each row.
    order = Window.partitionBy(*keys, _B).orderBy(F.col(_U).desc(), F.col(_K).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = (
        l_rows.unionByName(r_rows)
        .withColumn("_next_same", F.min("_ev").over(order))
        .where(F.col(_K) == 1)
    )
    spread, _ = _later_buckets(ev, keys, k, F.min)
    later = spread.groupBy(*keys, _B).agg(F.min("_v").alias("_next_later"))
    nxt = F.least(F.col("_next_same"), F.col("_next_later"))
    return swept.join(later, [*keys, _B], "left").select(
        *cols, F.when(nxt <= F.col(_U) + F.lit(window_micros), 1).otherwise(0).cast("int").alias(name)
    )


def count_following(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_id: list[str],
    left_time: str,
    right_time: str,
    window_micros: int,
    bucket_micros: int,
    backward: bool = False,
    name: str = "count",
) -> DataFrame:
    """Add ``name``: how many ``right`` rows with equal keys have their time in
    ``[t, t + W]`` (or ``[t - W, t]``). ``left_id`` must identify ``left`` rows."""
    t = F.unix_micros(left_time)
    start, end = (t - window_micros, t) if backward else (t, t + window_micros)
    return count_between(left, right, keys, left_id, start, end, right_time, bucket_micros, name)


def count_between(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_id: list[str],
    start: Column,
    end: Column,
    right_time: str,
    bucket_micros: int,
    name: str = "count",
) -> DataFrame:
    """Add ``name``: how many ``right`` rows with equal keys have their time in ``[start, end]``.

    ``start`` and ``end`` are epoch microseconds; an end just before the start
    counts nothing. ``left_id`` must identify ``left`` rows.

    With N(x) the number of events at or before x, the count is
    ``N(end) - N(start - 0)``, and N at a marker is (events of the earlier
    buckets) + (events of the marker's own bucket up to it). The second term
    comes from a sweep inside ``(key, bucket)``; the first from running sums
    over the per-bucket counts, evaluated only at the buckets the markers
    need. The running sums run per key over aggregated bucket rows, whose
    number is bounded by the time span, not by the number of events.
    """
    ev = _events(right, keys, right_time, False, bucket_micros)
    id_cols = list(dict.fromkeys([*keys, *left_id]))
    # kind 1: the end marker (events at its time count: events first on ties);
    # kind -1: the start marker (events at its time are not before it: marker first on ties).
    markers = (
        left.select(*id_cols, end.alias(_U), F.lit(1).alias(_K))
        .unionByName(left.select(*id_cols, start.alias(_U), F.lit(-1).alias(_K)))
        .where(F.col(_U).isNotNull()).withColumn(_B, _bucket(F.col(_U), bucket_micros))
    )
    pad = [(F.col(c) if c in keys else F.lit(None).cast(left.schema[c].dataType)).alias(c) for c in id_cols]
    r_rows = ev.select(*pad, F.col(_U), F.lit(0).alias(_K), F.col(_B))
    in_bucket = Window.partitionBy(*keys, _B).orderBy(F.col(_U).asc(), F.col(_K).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = (
        markers.unionByName(r_rows)
        .withColumn("_own", F.sum(F.when(F.col(_K) == 0, 1).otherwise(0)).over(in_bucket))
        .where(F.col(_K) != 0)
    )
    # Events of all earlier buckets, evaluated at the buckets markers fall in.
    per_bucket = ev.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_c"))
    needed = markers.select(*keys, _B).distinct().withColumn("_c", F.lit(None).cast("long"))
    running = Window.partitionBy(*keys).orderBy(F.col(_B).asc(), F.col("_c").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = (
        per_bucket.unionByName(needed)
        .withColumn("_earlier", F.coalesce(F.sum("_c").over(running), F.lit(0)))
        .where(F.col("_c").isNull())
        .select(*keys, _B, "_earlier")
    )
    at = swept.join(before, [*keys, _B], "left")
    n_at = F.coalesce(F.col("_earlier"), F.lit(0)) + F.col("_own")
    counts = at.groupBy(*id_cols).agg(F.sum(F.col(_K) * n_at).cast("long").alias(name))
    return left.join(counts, id_cols, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def aggregate_following(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    window_micros: int,
    bucket_micros: int,
    sums: dict[str, Column],
    maxima: dict[str, Column],
) -> DataFrame:
    """Add sums and maxima of ``right`` values over the rows with equal keys and a time in ``[t, t + W]``.

    The window of a row is the rest of its own bucket, the whole buckets after
    it, and the beginning of the bucket where the window ends. Running
    aggregates in both directions give the two parts, a table of aggregates per
    bucket the middle. One output row per ``left`` row; NULL without events.
    """
    k, rest = divmod(window_micros, bucket_micros)
    if rest or not k:
        raise ValueError("the window must be a multiple of the bucket")
    aggregates = {name: (F.sum, value) for name, value in sums.items()} | {name: (F.max, value) for name, value in maxima.items()}
    events = right.where(F.col(right_time).isNotNull()).select(
        *keys, _time(right_time, False).alias(_U), *[value.alias(f"_v_{name}") for name, (_, value) in aggregates.items()]
    ).withColumn(_B, _bucket(F.col(_U), bucket_micros))

    def swept(rows: DataFrame, at: Column, part: str) -> DataFrame:
        marked = rows.withColumn(_U, at).withColumn(_B, _bucket(F.col(_U), bucket_micros)).withColumn(_K, F.lit(1))
        time = F.col(_U).desc() if part == "first" else F.col(_U).asc()
        seen = Window.partitionBy(*keys, _B).orderBy(time, F.col(_K).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        both = marked.unionByName(events.withColumn(_K, F.lit(0)), allowMissingColumns=True)
        found = both.select(*marked.columns, *[agg(f"_v_{name}").over(seen).alias(f"_{part}_{name}") for name, (agg, _) in aggregates.items()])
        return found.where(F.col(_K) == 1).drop(_U, _B, _K)

    t = F.unix_micros(left_time)
    found = swept(swept(left, t, "first"), t + window_micros, "last")
    if k > 1:
        per_bucket = events.groupBy(*keys, _B).agg(*[agg(f"_v_{name}").alias(f"_v_{name}") for name, (agg, _) in aggregates.items()])
        reached = F.explode(F.sequence(F.col(_B) - (k - 1), F.col(_B) - 1)).alias(_B)
        middle = per_bucket.select(*keys, reached, *[f"_v_{name}" for name in aggregates]).groupBy(*keys, _B).agg(
            *[agg(f"_v_{name}").alias(f"_middle_{name}") for name, (agg, _) in aggregates.items()]
        )
        # Merged: every bucket of events was copied to those that reach it, so the table is far larger than its source.
        found = found.withColumn(_B, _bucket(t, bucket_micros)).join(middle.hint("merge"), [*keys, _B], "left")
    parts = ["first", "last", *(["middle"] if k > 1 else [])]

    def whole(name: str) -> Column:
        values = [F.col(f"_{part}_{name}") for part in parts]
        if name in maxima:
            return F.greatest(*values)
        return F.when(F.coalesce(*values).isNotNull(), sum((F.coalesce(v, F.lit(0)) for v in values), F.lit(0)))

    return found.select(*left.columns, *[whole(name).alias(name) for name in aggregates])
