"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.sources.scratch import create_literal_df, materialize

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too small to cause skew, whatever its share.
MIN_SAMPLED_ROWS = 20
# Hot keys are salted so that each salt bucket is at most a quarter of an average shuffle partition.
SLICES_PER_PARTITION = 4
# Maximum number of values to collect and push down to a scan as an IN list.
MAX_LISTED_VALUES = 1000
# Frequent keys far outnumber hot keys and have fewer rows each, so they need a larger sample.
FREQUENT_ONE_IN = 4
# Minimum broadcast size of a frequent key's row: a header and two numbers.
BYTES_PER_FREQUENT_KEY = 24
# Oversized subsets shrink to this fraction of the threshold, since fewer rows compress less well.
REFITTED_SHARE = 0.8
# Minimum in-memory size of a joined and grouped row, regardless of its size on disk.
BYTES_PER_GROUPED_ROW = 128

_SALT = "_salt"
_FREQUENT = "_frequent"


def is_small(rows: DataFrame, parts: int = 1) -> bool:
    """Return whether each of `parts` equal partitions of `rows` fits the broadcast threshold.

    Uses the same size estimate that Spark uses to plan joins.
    """
    return _estimated_bytes(rows) <= _broadcast_threshold(rows) * parts


def with_size_stats(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a likely small DataFrame, if needed, so Spark knows its size when planning joins.

    Otherwise Spark starts to shuffle the large side of the join before it learns that it could
    have broadcast this one. Rebalancing avoids writing one small file per task.
    """
    return rows if is_small(rows) else materialize(rows.hint("rebalance"), label)


def ensure_rescannable(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` if scanning it more than once could recompute a large join."""
    num_inputs = rows._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    return rows if num_inputs == 1 or is_small(rows) else materialize(rows, label)


def build_pushdown_filter(rows: DataFrame, name: str) -> Column:
    """Build a pushdown predicate that matches a superset of the values of column `name` in `rows`.

    This enables data skipping on tables that are roughly sorted by that column.
    """
    min_value, max_value, count = rows.agg(
        F.min(name), F.max(name), F.count(name)
    ).collect()[0]
    if count > MAX_LISTED_VALUES:
        return F.col(name).between(min_value, max_value)
    return F.col(name).isin(
        {value for (value,) in rows.select(name).dropna().collect()}
    )


def narrowed(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large `table` to a small set of `keys`; otherwise return it unchanged.

    The semi join lets a small batch do lookups in a large table at the cost of a scan rather
    than a shuffle.
    """
    if is_small(table) or not is_small(keys):
        return table
    return with_size_stats(
        spread_join(table, keys.distinct(), keys.columns, "left_semi"), "narrowed"
    )


def repartition_by_key(
    rows: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by a non-skewed key into `num_partitions` (default: the shuffle partition count).

    Spark sizes tasks by their input, which gives an expensive stage too little parallelism.
    """
    return rows.repartition(num_partitions or _shuffle_partitions(rows), key)


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate how many tasks are needed to bound the rows per task for these stored tables.

    Uses row counts, since file sizes depend on the compression ratio.
    """
    spark = tables[0].sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    row_count = sum(table.count() for table in tables if not is_small(table))
    return max(
        row_count * BYTES_PER_GROUPED_ROW // task_bytes, _shuffle_partitions(tables[0])
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the xxhash64 of each key that is too frequent for one task to its salt bucket count.

    Estimated from a sample of the key columns. The result has at most `SLICES_PER_PARTITION`
    entries per shuffle partition, regardless of table size. A missed key only affects performance.
    """
    if is_small(rows):
        return {}
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    share = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(share * SLICES_PER_PARTITION * _shuffle_partitions(rows))
    skewed_keys = key_counts.filter(
        (F.col("count") >= MIN_SAMPLED_ROWS) & (num_salts > 1)
    )
    return dict(skewed_keys.select("key_hash", num_salts).collect())


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    like: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a `table` that has few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise hot keys are
    salted across several tasks, and only the table rows for those keys are replicated.

    `how` is inner, left, left_semi or left_anti, and `where` is an additional join condition. If
    `rows` is expensive to compute, pass its stored source table as `like` to sample that instead;
    it needs only a subset of the join keys. Set `balanced` to skip sampling if there is no skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join can't be spread")
    join_keys = list(on)
    if not is_small(table):
        # A shuffle hash join avoids a sort, but each partition of the table must fit in memory.
        use_hash_join = is_small(table, _shuffle_partitions(table)) and not is_small(
            rows
        )
        if not balanced and (
            salted := _salt_hot_keys(rows, table, on, rows if like is None else like)
        ):
            rows, table = salted
            join_keys.append(_SALT)
        if use_hash_join:
            table = table.hint("shuffle_hash")
    aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [F.col(key) == F.col(aliases[key]) for key in join_keys]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        _SALT, *aliases.values()
    )


def star_join(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Inner or left `spread_join` `rows` to each of `tables`, a mapping of join key to table.

    If a table exceeds the broadcast threshold, its subset for the most frequent keys in `rows` is
    still broadcast, and only rows with other keys are shuffled. Each such table doubles the number
    of scans of `rows`, which must be cheap to rescan (see `ensure_rescannable`). Shuffle joins run
    first, before broadcast joins widen the rows.
    """
    subsets = {
        key: _select_hot_key_subset(rows, table, key) for key, table in tables.items()
    }
    splits = {key: subset for key, subset in subsets.items() if subset}

    def join_branch(frequent_flags: Sequence[bool]) -> DataFrame:
        branch, lookups = rows, dict(tables)
        for (key, (frequent_keys, frequent_rows)), is_frequent in zip(
            splits.items(), frequent_flags
        ):
            branch = _listed(
                branch, frequent_keys, key, "left_semi" if is_frequent else "left_anti"
            )
            infrequent_rows = _listed(tables[key], frequent_keys, key, "left_anti")
            lookups[key] = frequent_rows if is_frequent else infrequent_rows
        for key in sorted(lookups, key=lambda key: is_small(lookups[key])):
            branch = spread_join(
                branch, lookups[key], [key], how, like=rows, balanced=key in splits
            )
        lookup_cols = (
            df[name]
            for key, df in lookups.items()
            for name in df.columns
            if name != key
        )
        return branch.select(*rows.columns, *lookup_cols)

    branches = map(join_branch, product((True, False), repeat=len(splits)))
    return reduce(lambda acc, df: acc.union(df), branches)


def max_broadcast_keys(table: DataFrame) -> int:
    """Return the key limit for a partial broadcast of a large table, or 0 if it wouldn't help."""
    max_keys = _broadcast_threshold(table) // BYTES_PER_FREQUENT_KEY
    return (
        max_keys if _covers_all_hot_keys(max_keys, table) and not is_small(table) else 0
    )


def _covers_all_hot_keys(max_keys: int, rows: DataFrame) -> bool:
    # With a lower key limit, a hot key could remain among the shuffled rows.
    return max_keys >= SLICES_PER_PARTITION * _shuffle_partitions(rows)


def _select_hot_key_subset(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return the most frequent keys in `rows` and the matching subset of `table`.

    A subset that exceeds the broadcast threshold is reduced to fewer keys. Returns None if a
    partial broadcast wouldn't help.
    """
    max_keys = max_broadcast_keys(table)
    if not max_keys or is_small(rows):
        return None
    sample = rows.select(F.col(key).alias(_FREQUENT)).sample(
        1 / FREQUENT_ONE_IN, seed=0
    )
    repeated_keys = sample.groupBy(_FREQUENT).count().filter(F.col("count") > 1)
    # Materialize so that every scan of the rows is split by the same keys.
    key_counts = materialize(repeated_keys, "frequent-keys")
    # Safe to collect: a sample of n rows has fewer than sqrt(2n) distinct counts.
    histogram = sorted(
        key_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cumulative_keys = dict(
        zip((count for count, _ in histogram), accumulate(n for _, n in histogram))
    )
    while _covers_all_hot_keys(max_keys, rows):
        min_count = min(
            (count for count, n in cumulative_keys.items() if n <= max_keys),
            default=None,
        )
        if min_count is None:
            break
        frequent_keys = key_counts.filter(F.col("count") >= min_count).select(_FREQUENT)
        table = with_size_stats(
            _listed(table, frequent_keys, key, "left_semi"), "frequent-rows"
        )
        if is_small(table):
            return frequent_keys, table
        scale_factor = _broadcast_threshold(table) / _estimated_bytes(table)
        max_keys = int(cumulative_keys[min_count] * scale_factor * REFITTED_SHARE)
    return None


def _listed(rows: DataFrame, frequent_keys: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(
        F.broadcast(frequent_keys), F.col(key).eqNullSafe(F.col(_FREQUENT)), how
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], like: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return both join sides with a salt column that splits hot keys, or None if there are none."""
    keys = [key for key in on if key in like.columns]
    # Cast to a common type so that equal keys have equal hashes.
    common_types = rows.select(*keys).union(table.select(*keys)).schema
    cast_keys = {
        field.name: F.col(field.name).cast(field.dataType) for field in common_types
    }
    salt_counts = hot_keys(like.withColumns(cast_keys), keys)
    if not salt_counts:
        return None
    salt_counts_df = create_literal_df(
        rows.sparkSession, salt_counts.items(), "_hash long, _slices int"
    )
    is_hot_key = F.xxhash64(*cast_keys.values()) == F.col("_hash")
    num_salts = F.coalesce("_slices", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(salt_counts_df), is_hot_key, "left")
        return joined.select(*df.columns, salt.alias(_SALT))

    # The salt must be deterministic across task retries, which rules out rand(). The partition
    # id separates exact duplicates of a row.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    return with_salt(rows, row_salt), with_salt(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
