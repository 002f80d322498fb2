"""Trailing-N state "as of the morning": sums over an entity's previous N rows before a day.

For an entity (a batter, a pitcher, a team, or one of those split by a flag) with rows in a
fixed order, the state before a day is the sum of each measure over the last N rows with an
earlier day. The feature table asks for it for millions of entities' rows at once, so the rows
are shuffled once, by entity, and nothing of their size is joined:

1. in the entity's order, each row gets two running sums: up to itself, and up to the row N before
   it. Their difference is the sum of the last N rows, and no row is added more than twice;
2. of every (entity, day), only the last row is kept: the state after that day;
3. the state before a day is the one after the entity's day before.

An entity's rows (one career, or one team's seasons) are sorted in one task, which can spill them.

Integer measures are summed as longs and fractional ones as decimals, so the difference of two
running sums is exact. Step 3 serves an "as of date D" state (all rows before D), too, for one date
or for any number of (entity, date) pairs at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fractional measures are accumulated in this exact type (values are taken to 12 decimals).
EXACT_DECIMAL = T.DecimalType(38, 12)


def _prepare(rows: DataFrame, keys: list[str], day: str, order: list[str],
             measures: dict[str, Column], fractional: set[str]) -> DataFrame:
    cols = [F.col(k) for k in keys] + [F.col(day)] + [F.col(o) for o in order]
    for name, expr in measures.items():
        typ = EXACT_DECIMAL if name in fractional else T.LongType()
        cols.append(F.coalesce(expr.cast(typ), F.lit(0).cast(typ)).alias(name))
    return rows.select(*cols)


def _states_after(base: DataFrame, keys: list[str], day: str, order: list[str], sizes: list[int], names: list[str]) -> DataFrame:
    """One row per (keys, day) with rows: sums over the entity's last n rows up to the end of that day.

    Each n of `sizes` has its own columns, e.g. rows_200.
    """
    entity = Window.partitionBy(*keys).orderBy(day, *order)
    sums = []
    for n in sizes:
        seen, left_behind = [entity.rowsBetween(Window.unboundedPreceding, end) for end in (0, -n)]
        sums += [F.least(F.row_number().over(entity), F.lit(n)).alias(f"rows_{n}"), *[
            (F.sum(m).over(seen) - F.coalesce(F.sum(m).over(left_behind), F.lit(0).cast(base.schema[m].dataType))).alias(f"{m}_{n}")
            for m in names]]
    return base.select(*keys, day, *sums, F.lead(day).over(entity).eqNullSafe(F.col(day)).alias("_goes_on")).where(
        "NOT _goes_on").drop("_goes_on")


def _finish(df: DataFrame, fractional: set[str]) -> DataFrame:
    for m in fractional:
        df = df.withColumn(m, F.col(m).cast("double"))
    return df


def trailing_snapshot(rows: DataFrame, keys: list[str], day: str, order: list[str], n: int,
                      measures: dict[str, Column], fractional: tuple[str, ...] = (),
                      asked: DataFrame | None = None) -> DataFrame:
    """One row per (keys, day) occurring in `rows`: sums over the entity's previous `n` rows
    with an earlier day, plus `rows` = how many rows that window holds (at most n).

    `order` orders rows inside a day; `measures` maps output names to per-row values (null
    counts as 0); names in `fractional` are summed exactly as decimals and returned as double.

    `asked` has distinct (keys, day) to return instead of those in `rows`. Each entity's last state is carried to
    all of its dates in the same pass; without earlier rows, it is 0 throughout.
    """
    found = trailing_snapshots(rows, keys, day, order, [n], measures, fractional, asked)
    return found.withColumnsRenamed({f"{m}_{n}": m for m in ["rows", *measures]})


def trailing_snapshots(rows: DataFrame, keys: list[str], day: str, order: list[str], sizes: list[int],
                       measures: dict[str, Column], fractional: tuple[str, ...] = (),
                       asked: DataFrame | None = None) -> DataFrame:
    """As `trailing_snapshot`, for several window sizes in one pass. The columns of n rows end in _n."""
    states = {f"{m}_{n}": "double" if m in fractional else "long" for n in sizes for m in measures}
    counts = [f"rows_{n}" for n in sizes]
    days = _states_after(_prepare(rows, keys, day, order, measures, set(fractional)), keys, day, order, sizes, list(measures))
    days = days.select(*keys, day, F.lit(True).alias("_played"), F.struct(*counts, *states).alias("_after"))
    if asked is not None:  # a day without rows that comes before the entity's own rows of that date
        days = days.unionByName(asked.select(*keys, day, F.lit(False).alias("_played")), allowMissingColumns=True)
    before = Window.partitionBy(*keys).orderBy(day, "_played").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.last("_after", ignorenulls=True).over(before))
    if asked is not None:
        days = days.where("NOT _played")
    return days.select(*keys, day, *[F.coalesce(f"_before.{c}", F.lit(0)).alias(c) for c in counts], *[
        F.coalesce(F.col(f"_before.{c}").cast(kind), F.lit(0)).alias(c) for c, kind in states.items()])


def history_snapshot(rows: DataFrame, keys: list[str], day: str, measures: dict[str, Column],
                     fractional: tuple[str, ...] = ()) -> DataFrame:
    """As `trailing_snapshot`, over all of an entity's rows with an earlier day."""
    base = _prepare(rows, keys, day, [], measures, set(fractional))
    days = base.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return _finish(days.select(*keys, day, *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ["rows", *measures]]), set(fractional))


def trailing_as_of(rows: DataFrame, keys: list[str], day: str, order: list[str], n: int,
                   measures: dict[str, Column], as_of: Column,
                   fractional: tuple[str, ...] = ()) -> DataFrame:
    """One row per entity with rows before `as_of`: the state after all of them (last n rows).

    Equals the trailing_snapshot row the entity would get on day `as_of`.
    """
    names = list(measures)
    base = _prepare(rows.where(F.col(day) < as_of), keys, day, order, measures, set(fractional))
    state = F.struct(*[F.col(f"{m}_{n}").alias(m) for m in ["rows", *names]])
    last = _states_after(base, keys, day, order, [n], names).groupBy(*keys).agg(F.max_by(state, day).alias("_last"))
    return _finish(last.select(*keys, "_last.*"), set(fractional))


def running_before(rows: DataFrame, keys: list[str], day: str, order: list[str],
                   measures: dict[str, Column], carry: list[str]) -> DataFrame:
    """Per row: sums of each measure over all earlier rows of its entity (the row excluded).

    `carry` columns are kept from the input row; measures must be integer-valued.
    """
    names = list(measures)
    base = rows.select(*dict.fromkeys([*keys, day, *order, *carry]), *[
        F.coalesce(e.cast("long"), F.lit(0).cast("long")).alias(f"_v_{m}") for m, e in measures.items()])
    w_day = Window.partitionBy(*keys, day).orderBy(*order)
    before_in_day = w_day.rowsBetween(Window.unboundedPreceding, -1)
    within = base.select(*base.columns, *[
        F.coalesce(F.sum(f"_v_{m}").over(before_in_day), F.lit(0)).alias(f"_w_{m}") for m in names])
    days = base.groupBy(*keys, day).agg(*[F.sum(f"_v_{m}").alias(f"_d_{m}") for m in names])
    w_before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, day, *[
        F.coalesce(F.sum(f"_d_{m}").over(w_before), F.lit(0)).alias(f"_b_{m}") for m in names])
    out = within.join(days, [*keys, day])
    return out.select(*dict.fromkeys([*keys, day, *order, *carry]), *[
        (F.col(f"_b_{m}") + F.col(f"_w_{m}")).alias(m) for m in names])
