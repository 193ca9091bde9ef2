"""Joins that check size before broadcasting and salt hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ranking import first_per_key
from tillhouse.storage.scratch import Materializer, materialize

HOT_KEY_SAMPLE_FRACTION = 0.01
"""Fraction of rows sampled to detect hot keys. Affects a join's partitioning, never its result."""

MIN_HOT_KEY_ROWS = 20_000
"""Keys with fewer rows are too small to overload a task, regardless of their share of the data."""

SALTS_PER_PARTITION = 64
"""Salted keys hash to arbitrary partitions, so many small salt buckets are needed for an even distribution."""


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= _get_broadcast_threshold(df.sparkSession)


def ensure_size_estimate(df: DataFrame, keep: Materializer = materialize) -> DataFrame:
    """Materialize ``df`` to get its actual size unless it is already broadcastable; Spark's estimate ignores filters."""
    return df if fits_broadcast(df) else keep(df)


def _require_same_types(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> None:
    """Raise if key types differ. Equal values of different types hash differently, which would silently drop rows."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in key_cols:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"the key {name} is {left_types[name]} on one side and {right_types[name]} on the other"
            )


class SkewJoinSalter:
    """Salts the hot keys of a shuffle join across all partitions, leaving other keys unaffected.

    A key is hot if it would fill more than half of an average partition. There can be at most two such
    keys per partition, which bounds what is collected to the driver. Each gets salt buckets in proportion
    to its row count, so replication of the lookup side is also bounded.
    """

    def __init__(self, on: Sequence[str], salt_counts: Mapping[int, int]):
        """``salt_counts`` maps the hash of each hot key to its number of salt buckets."""
        self.join_keys, self._salts = list(on), None
        if salt_counts:
            key_hash = F.xxhash64(*on)
            salt_count_map = F.expr(
                f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
            )
            self.join_keys.append("_salt")
            self._salts = F.when(
                key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
            ).otherwise(1)

    @classmethod
    def for_joins(
        cls, df: DataFrame, join_keys: Sequence[Sequence[str]]
    ) -> list[SkewJoinSalter]:
        """Build a salter for each join's key columns in a single pass over ``df``."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sample = df.select(
            F.array(*(F.xxhash64(*on) for on in join_keys)).alias("hashes")
        ).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        hashes = sample.select(F.posexplode("hashes").alias("place", "hash"))
        counts = hashes.groupingSets(
            [hashes.columns, ["place"]], *hashes.columns
        ).count()
        top_counts = (
            counts.orderBy(F.desc("count"))
            .limit(len(join_keys) * (2 * num_partitions + 1))
            .collect()
        )
        rows_per_partition = (
            top_counts[0]["count"] / num_partitions if top_counts else 0
        )
        salt_counts = [{} for _ in join_keys]
        for join_index, key_hash, count in top_counts:
            if key_hash is not None and count > max(
                rows_per_partition / 2, MIN_HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION
            ):
                salt_counts[join_index][key_hash] = ceil(
                    SALTS_PER_PARTITION * count / rows_per_partition
                )
        return list(map(cls, join_keys, salt_counts))

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt the skewed side by input partition ID and first non-key column, which are stable across task retries."""
        if self._salts is None:
            return df
        non_key_cols = [name for name in df.columns if name not in self.join_keys]
        return df.withColumn(
            "_salt",
            F.pmod(F.hash(F.spark_partition_id(), *non_key_cols[:1]), self._salts),
        )

    def spread_by(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Salt the skewed side so that rows with the same ``group_cols`` values stay colocated."""
        if self._salts is None:
            return df
        return df.withColumn("_salt", F.pmod(F.xxhash64(*group_cols), self._salts))

    def has_hot_keys(self) -> bool:
        return self._salts is not None

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        if self._salts is None:
            return lookup_df
        return lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row (or a few) per join key.

    A small ``lookup_df`` is broadcast. If both sides are large they are shuffled, with each hot key
    salted across all partitions and only that key's lookup rows replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: a DataFrame with roughly the same key distribution as ``df`` that is cheaper to sample.
    """
    return chain_lookup_joins(df, [(lookup_df, on)], how, keys_like)


def chain_lookup_joins(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str | Sequence[str]]],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply a :func:`lookup_join` for each ``(lookup_df, on)`` in order, detecting all hot keys from one sample."""
    keys_df = df if keys_like is None else keys_like
    joins = [
        (
            lookup_df,
            [on] if isinstance(on, str) else list(on),
            fits_broadcast(lookup_df),
        )
        for lookup_df, on in lookups
    ]
    shuffle_keys = [on for _, on, can_broadcast in joins if not can_broadcast]
    salters = (
        SkewJoinSalter.for_joins(keys_df, shuffle_keys)
        if shuffle_keys and not fits_broadcast(keys_df)
        else []
    )
    for lookup_df, on, can_broadcast in joins:
        if can_broadcast or not salters:
            df = df.join(
                F.broadcast(lookup_df) if can_broadcast else lookup_df, on, how
            )
        else:
            _require_same_types(df, lookup_df, on)
            salter = salters.pop(0)
            df = (
                salter.spread(df)
                .join(salter.copy(lookup_df), salter.join_keys, how)
                .drop("_salt")
            )
    return df


def deduplicate_and_join(
    df: DataFrame,
    key_cols: Sequence[str],
    lookup_df: DataFrame,
    on: str,
    existing_keys: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``line_no`` per key, exclude ``existing_keys``, and apply an inner :func:`lookup_join`.

    ``on`` must be one of ``key_cols``, so when both sides are large, one shuffle serves both the deduplication and
    the join. Deduplication gets its own earlier shuffle only if a key has too many duplicates for a single task.
    """
    keys_df = (df if keys_like is None else keys_like).select(*key_cols)
    if not fits_broadcast(lookup_df) and not fits_broadcast(keys_df):
        join_salter, dedup_salter = SkewJoinSalter.for_joins(
            keys_df if existing_keys is None else keys_df.unionByName(existing_keys),
            [[on], key_cols],
        )
        if not dedup_salter.has_hot_keys():
            _require_same_types(df, lookup_df, [on])
            combined = (
                df
                if existing_keys is None
                else df.unionByName(existing_keys, allowMissingColumns=True)
            )
            partitioned = join_salter.spread_by(combined, key_cols).repartition(
                *join_salter.join_keys
            )
            new_rows = _first_rows_for_new_keys(
                partitioned, list(dict.fromkeys([*key_cols, *join_salter.join_keys]))
            )
            return new_rows.join(
                join_salter.copy(lookup_df), join_salter.join_keys
            ).drop("_salt")
    deduplicated = first_per_key(df, key_cols)
    if existing_keys is not None:
        deduplicated = deduplicated.join(
            existing_keys.distinct(), list(key_cols), "left_anti"
        )
    return lookup_join(deduplicated, lookup_df, on, keys_like=keys_df)


def _first_rows_for_new_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the first row per key, skipping keys marked as existing by a row with a null ``line_no``."""
    first_row = F.min_by(
        F.struct(*(name for name in df.columns if name not in key_cols)), "line_no"
    )
    deduplicated = df.groupBy(*key_cols).agg(
        first_row.alias("_first"), F.bool_or(F.isnull("line_no")).alias("_known")
    )
    return deduplicated.filter("NOT _known").select(*key_cols, "_first.*")


def prefilter_by_keys(history: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to the rows matching ``keys_df``, without shuffling it if possible.

    Keys are compared by a 64-bit hash, which is more likely to fit in a broadcast than the keys themselves. No match
    is lost, but hash collisions can add false positives, so callers must tolerate them or follow up with an exact join.
    """
    _require_same_types(history, keys_df, keys_df.columns)
    key_hash = F.xxhash64(*keys_df.columns)
    hashes = keys_df.select(key_hash.alias("_hash"))
    lookup_df = hashes if fits_broadcast(hashes) else hashes.distinct()
    return lookup_join(
        history.withColumn("_hash", key_hash), lookup_df, "_hash", "left_semi"
    ).select(*history.columns)


def anti_join_history(
    df: DataFrame, history: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Anti-join ``df`` (one row per key) against a much larger ``history``, whose columns form the join key."""
    if not fits_broadcast(history):
        df = keep(df)
        history = prefilter_by_keys(history, df.select(*history.columns)).distinct()
    return df.join(history, history.columns, "left_anti")


def find_unmatched_rows(
    df: DataFrame, lookup_df: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``lookup_df``, whose columns form the join key.

    Assumes few rows are unmatched. If ``lookup_df`` is too large to broadcast, the missing keys are found first,
    from the distinct keys of ``df``.
    """
    key_cols = lookup_df.columns
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, key_cols, "left_anti")
    missing_keys = keep(
        df.select(*key_cols).distinct().join(lookup_df, key_cols, "left_anti")
    )
    return lookup_join(
        ensure_size_estimate(prefilter_by_keys(df, missing_keys), keep),
        missing_keys,
        key_cols,
        "left_semi",
    )
