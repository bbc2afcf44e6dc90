"""Joins, aggregations and top-N per group that stay balanced under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import row_hash
from tillbook.session import get_shuffle_partitions

# A lookup is broadcast only if its in-memory size is known to be within this threshold.
BROADCAST_BYTES = 64 * 2**20

# Keys with fewer rows than this fit easily in one task and are never treated as hot.
MIN_HOT_ROWS = 10_000

# Target row count for tasks that must hold their partition in memory.
ROWS_PER_TASK = 200_000

# Top-k size of the hot key sketch, enough to find every key with at least 0.1% of the rows.
_HOT_CANDIDATES = 1000


def hot_row_count(rows: int, num_tasks: int) -> float:
    """Return the hot key threshold: the average rows per task, but at least `MIN_HOT_ROWS`."""
    return max(MIN_HOT_ROWS, rows / num_tasks)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the `row_hash` of each hot key, scanning the key columns once without shuffling them.

    The estimate only affects partitioning, never query results.
    """
    row_count, top_key_counts = _estimate_top_keys(df, keys)
    threshold = hot_row_count(row_count, get_shuffle_partitions(df.sparkSession))
    return [key for key, count in top_key_counts.items() if count >= threshold]


def group_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    probe: DataFrame | None = None,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Apply a high-cardinality aggregation in which no group spans more than one key.

    Rows are repartitioned by key, with the partition count scaled to the row count, so `aggregate`
    needs no further shuffle even if it multiplies the rows. Hot keys are aggregated map-side first
    so that no single task receives all their rows. Each core gets at least `tasks_per_core` tasks.
    See `join_salted` for `probe`.
    """
    row_count, top_key_counts = _estimate_top_keys(df if probe is None else probe, keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(ceil(row_count / ROWS_PER_TASK), tasks_per_core * num_cores)
    hot_hashes = [
        key
        for key, count in top_key_counts.items()
        if count >= hot_row_count(row_count, num_tasks)
    ]
    if not hot_hashes:
        return aggregate(df.repartition(num_tasks, *keys))
    is_hot = row_hash(keys).isin(hot_hashes)
    repartitioned = df.filter(~is_hot).repartition(num_tasks, *keys)
    return aggregate(repartitioned).unionByName(aggregate(df.filter(is_hot)))


def size_in_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to estimate its size in a join's hash table.

    A nested value counts as four times its JSON length, where each item takes at least two bytes.
    """
    length_exprs = [
        (
            f"coalesce(4L * octet_length(to_json(`{name}`)), 0)"
            if dtype.endswith(">")
            else f"coalesce(bigint(octet_length(`{name}`)), 0)"
        )
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or dtype.endswith(">")
    ]
    row_size_expr = " + ".join([str(row_bytes(len(df.columns))), *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def row_bytes(num_columns: int) -> int:
    """Return the size in bytes of a row of fixed-width columns in a join's hash table."""
    return 32 + 8 * num_columns


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_bytes: int | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup with unique keys: a broadcast join if it is small, otherwise salted.

    The lookup is scanned first to estimate its size, so it should be cheap to read, unless an upper
    bound is passed as `lookup_bytes`. See `join_salted` for `how` and `probe`.
    """
    if lookup_bytes is None:
        lookup_bytes = size_in_bytes(lookup)
    if lookup_bytes <= BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, how, probe=probe)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join to a lookup of any size with unique keys.

    Fact rows with a hot key are salted by input partition ID, which preserves their distribution,
    and only lookup rows with a hot key are replicated. Adaptive query execution cannot do this when
    the lookup comes directly from an aggregation. Hot keys are detected in `probe`, a cheaper
    DataFrame with roughly the same keys as the facts, or in `facts` if it is omitted.
    """
    if facts.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"Keys are matched by hash, so {on} need the same types on both sides"
        )
    hot_hashes = hot_keys(facts if probe is None else probe, on)
    if not hot_hashes:
        return facts.join(lookup, list(on), how)
    num_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = "_key IN ({})".format(", ".join(f"{key}L" for key in hot_hashes))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.withColumn("_key", row_hash(on))
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_key")
        )

    salted_facts = add_salt(
        facts, f"if({is_hot}, spark_partition_id() % {num_salts}, 0)"
    )
    salted_lookup = add_salt(
        lookup, f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Each partition is reduced to its own top rows per group before the shuffle. Spark does this
    automatically for small limits; for larger ones it is done explicitly here.
    """

    def take_top_rows(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_rows(
            df.withColumn("_task", F.spark_partition_id()), [*group_cols, "_task"]
        )
    return take_top_rows(df.drop("_task"), group_cols)


def _estimate_top_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Return the total row count and approximate counts of the most frequent keys by `row_hash`."""
    stats = (
        df.select(row_hash(keys).alias("key"))
        .selectExpr(
            "count(*) AS rows", f"approx_top_k(key, {_HOT_CANDIDATES}) AS leaders"
        )
        .first()
    )
    return stats["rows"], {entry["item"]: entry["count"] for entry in stats["leaders"]}
