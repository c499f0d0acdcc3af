"""Equi-joins that minimise shuffles and handle key skew."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from citygrain.functions.numbers import total
from citygrain.functions.text import quoted
from citygrain.operators.columns import union_all
from citygrain.runtime import Limit, checkpoint_and_measure

# Maximum measured size at which a table is broadcast instead of shuffled.
BROADCAST_BYTES = Limit("spark.citygrain.broadcastBytes", 64 * 2**20)
# Keys with at most this many rows are never salted.
ROWS_PER_SALT = Limit("spark.citygrain.rowsPerSalt", 10_000)

# A key is hot when it has more than 1 / _MAX_HOT_KEYS of all rows. This bounds the number of hot
# keys, so a table of them is safe to broadcast.
_MAX_HOT_KEYS = 50_000


def join_onto_spine(
    spine: DataFrame, tables: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join any number of tables onto ``spine`` in a single shuffle.

    Inputs must be unique on ``key`` and have no other columns in common. A union followed by one
    aggregation per key replaces a chain of joins, each of which would add its own stages.
    """
    return _aggregate_onto_spine(spine, tables, key, "first({0}, true) AS {0}")


def sum_onto_spine(
    spine: DataFrame, tables: Sequence[DataFrame], key: str
) -> DataFrame:
    """Sum the non-key columns of ``tables`` for each ``key`` in ``spine``, defaulting to 0.

    The tables can be any size: they are scanned in one stage and pre-aggregated before the shuffle.
    """
    return _aggregate_onto_spine(
        spine.select(key), tables, key, "coalesce(sum({0}), 0) AS {0}"
    )


def _aggregate_onto_spine(
    spine: DataFrame, tables: Sequence[DataFrame], key: str, agg_template: str
) -> DataFrame:
    unioned = union_all([spine.selectExpr("*", "1 AS _on_spine"), *tables])
    aggs = (
        F.expr(agg_template.format(quoted(name)))
        for name in unioned.columns
        if name != key
    )
    return unioned.groupBy(key).agg(*aggs).filter("_on_spine > 0").drop("_on_spine")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.col(k).eqNullSafe(F.col(a)) for k, a in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_table_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates a table's broadcast size. Array elements must be flat."""
    size_terms = [f"{32 + 16 * len(df.columns)}L"]
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_terms.append(f"2L * coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            item_bytes = 16 + 8 * len(getattr(field.dataType.elementType, "fields", ()))
            size_terms.append(f"{item_bytes}L * coalesce(array_size({name}), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_terms)}), 0L)")


class HotKeys:
    """Identify keys with too many rows for one task and split them by salting.

    ``counts`` has one row per key. Its ``weight`` column holds the key's row count and sums to
    ``total_rows``. Spark's built-in skew handling is based on bytes, so it misses keys whose
    narrow rows have a high join fan-out.
    """

    def __init__(
        self, counts: DataFrame, keys: Sequence[str], weight: str, total_rows: int
    ):
        rows_per_salt = max(
            ROWS_PER_SALT.of(counts.sparkSession), total_rows // _MAX_HOT_KEYS
        )
        salt_counts = counts.select(
            *keys, F.ceil(F.col(weight) / rows_per_salt).alias("_salts")
        )
        self._keys = list(keys)
        self._hot = F.broadcast(salt_counts.filter("_salts > 1"))

    def deal(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row a ``_salt`` from a hash of ``by``, so that retries are deterministic."""
        return self._salted(df, F.pmod(F.xxhash64(*by), F.expr("coalesce(_salts, 1)")))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        return self._salted(
            df, F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        )

    def join(
        self, skewed_df: DataFrame, table: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Inner-join the counted rows to a table of any size, salting on varying ``by`` columns."""
        replicated = self.repeat(table).hint("merge")
        return (
            self.deal(skewed_df, by)
            .join(replicated, [*self._keys, "_salt"])
            .drop("_salt")
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_null_safe(df, self._hot, self._keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")


@dataclass(frozen=True)
class Lookup:
    """A lookup table with an upper bound on its size, which determines the join strategy."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and estimate its size."""
        table, metrics = checkpoint_and_measure(df, size=estimate_table_bytes(df))
        return cls(table, metrics["size"])

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast join hint if it is small, otherwise a sort-merge join hint."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def join(
        self, df: DataFrame, keys: Sequence[str], condition: str, how: str
    ) -> DataFrame:
        """Join ``df`` to the table on equal ``keys`` and the SQL ``condition``.

        If the table is too large to broadcast, the :class:`HotKeys` of ``df`` are salted.
        """
        table, keys = self.table, list(keys)
        if not self.is_small:
            df, metrics = checkpoint_and_measure(df, rows=F.count("*"))
            hot_keys = HotKeys(
                df.groupBy(*keys).count(), keys, "count", metrics["rows"]
            )
            df = hot_keys.deal(df, df.columns)
            table = hot_keys.repeat(table)
            keys.append("_salt")

        aliases = {key: f"_right_{key}" for key in keys}
        key_conditions = (f"{key} = {alias}" for key, alias in aliases.items())
        right = replace(self, table=table.withColumnsRenamed(aliases)).hinted
        joined = df.join(
            right, F.expr(" AND ".join([*key_conditions, f"({condition})"])), how
        )
        return joined.drop("_salt", *aliases.values())

    def attach(self, df: DataFrame, keys: Sequence[str], share: Column) -> DataFrame:
        """Left-join the table, which must have one row per key, onto ``df``.

        ``share`` is evaluated on the table and gives each key's fraction of the rows in ``df``.
        If the table is too large to broadcast, only its hot keys are broadcast, so their rows
        bypass the shuffle used for the other keys. The join is null-safe.
        """
        if self.is_small:
            return join_null_safe(df, self.hinted, keys, "left")
        hot_lookup = F.broadcast(self.table.filter(share > 1 / _MAX_HOT_KEYS))
        non_skewed_df = join_null_safe(df, hot_lookup, keys, "left_anti")
        return join_null_safe(df, hot_lookup, keys, "inner").unionByName(
            join_null_safe(non_skewed_df, self.hinted, keys, "left")
        )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left-join a per-key summary onto its source rows. ``weight`` is its row count column."""
    summary, metrics = checkpoint_and_measure(
        summary, size=estimate_table_bytes(summary), rows=total(weight)
    )
    share = F.try_divide(weight, F.lit(metrics["rows"]))
    return Lookup(summary, metrics["size"]).attach(df, keys, share)
