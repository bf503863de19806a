"""DataFrame operations that stay distributed under heavy key skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number, xxhash64

from starstream.functions.text import quote
from starstream.model import ARRIVAL_ORDER

SLICES_PER_TASK = 8
BITMAP_WORDS = 2**18

Transform = Callable[[DataFrame], DataFrame]


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``computed`` SQL expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in computed.items()})


def block_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on ``columns`` from recomputing them.

    Spark pushes a filter below a projection by inlining the projection's expressions, so every
    reference to a parsed field would parse the JSON again. Passing the columns through a
    single-element generator blocks that predicate pushdown.
    """
    names = ", ".join(columns)
    return rows.selectExpr(f"* EXCEPT ({names})", f"inline(array(struct({names})))")


def aggregate_by(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, given as SQL expressions."""
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(aggregates)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: str,
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls first), plus any ``aggregates``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = ", ".join(
        name for name in rows.columns if name not in (*keys, *aggregates)
    )
    latest_sql = f"max_by(struct({value_columns}), struct({', '.join(order)}))"
    aggregated = aggregate_by(rows, *keys, _row=latest_sql, **aggregates)
    return aggregated.selectExpr(*keys, "_row.*", *aggregates)


def key_hash(keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of ``keys``. Collisions are rare but possible."""
    return f"xxhash64({', '.join(keys)})"


def split_and_transform(
    rows: DataFrame,
    keys: Sequence[str],
    flagged_hashes: DataFrame,
    fast_path: Transform,
    slow_path: Transform,
) -> DataFrame:
    """Apply ``slow_path`` to rows with a flagged ``key_hash`` and ``fast_path`` to the rest.

    ``flagged_hashes`` is broadcast as a fixed-size bitmap, regardless of its row count. Bit
    collisions cause false positives, so ``slow_path`` must be correct for any key.
    """

    def bitmap_position_sql(hash_sql: str) -> tuple[str, str]:
        return (
            f"pmod({hash_sql} >> 6, {BITMAP_WORDS})",
            f"shiftleft(1L, int({hash_sql} & 63))",
        )

    word_index, bit_mask = bitmap_position_sql("key_hash")
    words = aggregate_by(
        extend(flagged_hashes, _word=word_index), "_word", _bits=f"bit_or({bit_mask})"
    ).toArrow()
    if not len(words):
        return fast_path(rows)
    bitmap = broadcast(rows.sparkSession.createDataFrame(words))
    word_index, bit_mask = bitmap_position_sql(key_hash(keys))
    is_flagged = expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    fast_path_rows = fast_path(rows.join(bitmap, is_flagged, "left_anti"))
    return slow_path(rows.join(bitmap, is_flagged, "left_semi")).unionByName(
        fast_path_rows
    )


def merge_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    merge: Transform,
    prepare: Transform = lambda rows: rows,
) -> DataFrame:
    """Compute ``merge(prepare(rows))``, applying ``merge`` only to potential duplicates.

    Key hashes are counted first, so full rows are shuffled only for potential duplicates.
    ``merge`` must leave rows with unique ``keys`` unchanged, and ``prepare`` must process each row
    independently. ``rows`` is read more than once.
    """
    counts = aggregate_by(
        project(rows, key_hash=key_hash(keys)), "key_hash", rows="count(*)"
    )
    duplicate_hashes = counts.filter("rows > 1")
    return split_and_transform(
        rows, keys, duplicate_hashes, prepare, lambda df: merge(prepare(df))
    )


def rank_top_n(
    rows: DataFrame, limit: int, order: Sequence[Column], rank: str
) -> DataFrame:
    """Rank the top ``limit`` rows by ``order``, from 1. Only those rows move to one partition."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias(rank), "*")


def cast_amounts_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for downstream charting."""
    decimal_columns = [
        name for name, data_type in rows.dtypes if data_type.startswith("decimal")
    ]
    return extend(rows, **{name: f"CAST({name} AS DOUBLE)" for name in decimal_columns})


def range_bucket_sql(rows: DataFrame, order: Sequence[str]) -> str:
    """Return SQL that assigns rows to roughly equal-sized range buckets, ascending by ``order``.

    Boundaries are sampled from the rows, a few per task. Each row's bucket is found by binary
    search.
    """
    sample_size = SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_keys = rows.select(*order).dropna()
    candidates = sort_keys.orderBy(xxhash64(*order)).selectExpr(
        *(f"string({name})" for name in order)
    )
    bounds = [
        f"struct({', '.join(map(quote, row))})" for row in candidates.take(sample_size)
    ]
    bounds_sql = f"sort_array(CAST(array({', '.join(bounds)}) AS ARRAY<{sort_keys.schema.simpleString()}>))"
    steps = ", ".join(str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    reaches_bound = (
        f"get({bounds_sql}, passed + step - 1) <= struct({', '.join(order)})"
    )
    return f"aggregate(array({steps}), 0, (passed, step) -> IF({reaches_bound}, passed + step, passed))"


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: str,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    slice_by: str | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum, min or max of ``value`` over each key's preceding rows.

    A plain window would sort a key's whole history in one task. Instead, the history is split into
    range buckets. Each bucket is scanned independently, seeded with one extra row that holds the
    aggregate of all preceding buckets.

    Buckets default to :func:`range_bucket_sql`, which also splits bursts of rows. ``slice_by``
    overrides this with SQL that must ascend with ``order``. Rows whose first ``order`` column is
    null are initial values: they are aggregated before all others and excluded from the result.
    ``rows`` is read more than once.
    """

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_by = slice_by or range_bucket_sql(rows, order)
    bucketed = extend(rows, _slice=slice_by, _value=value)
    seed_rows = (
        bucketed.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", aggregate_preceding(keys, ["_slice"]))
        .filter("_value IS NOT NULL")
    )
    return (
        union_all([bucketed, seed_rows])
        .withColumn(name, aggregate_preceding([*keys, "_slice"], order))
        .filter(f"{order[0]} IS NOT NULL")
        .drop("_slice", "_value")
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to an aggregate with one row per ``keys``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, and an aggregate on the join key does not. The rebalance hint adds that shuffle.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def count_distinct_messages(
    rows: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, str],
    least: Mapping[str, str] | None = None,
    greatest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the distinct log messages that meet each condition in ``counts``, grouped by ``keys``.

    Offsets are nearly consecutive, so they are packed into 64-bit bitmap words. A duplicate row
    sets the same bit again, and the shuffle carries up to 64 times fewer rows than DISTINCT would.
    ``least`` and ``greatest`` define min and max aggregates to compute in the same pass.
    """
    word_aggs, key_aggs = {}, {}
    bit_mask = "shiftleft(1L, CAST(msg_offset & 63 AS INT))"
    for name, condition in counts.items():
        word_aggs[name] = f"bit_or(IF({condition}, {bit_mask}, 0L))"
        key_aggs[name] = f"sum(bit_count({name}))"
    for agg_func, expressions in (("min", least), ("max", greatest)):
        for name, value in (expressions or {}).items():
            word_aggs[name] = f"{agg_func}({value})"
            key_aggs[name] = f"{agg_func}({name})"
    word_keys = dict.fromkeys([*keys, "topic", "msg_partition", "_word"])
    words = aggregate_by(
        extend(rows, _word="shiftright(msg_offset, 6)"), *word_keys, **word_aggs
    )
    return aggregate_by(words, *keys, **key_aggs)
