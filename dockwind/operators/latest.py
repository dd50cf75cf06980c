"""Deduplicate rows by key. Both operators reduce each key before the shuffle to limit skew."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows for each key, ordered by `order_by`."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {limit}").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows with the same `keys` into one row.

    All values, including nulls, come from the last row by `order`, except that `least` and
    `greatest` columns take the minimum and maximum across rows. Merging is associative and
    idempotent, so batch boundaries and replays do not affect the resulting table.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()

    def within(self, *columns: str) -> "MergeRule":
        """Return a copy of this rule with `columns` prepended to the merge keys."""
        return replace(self, keys=(*columns, *self.keys))

    def merge(self, df: DataFrame) -> DataFrame:
        rule_cols = (*self.keys, *self.order, *self.least, *self.greatest)
        latest_cols = [
            *self.order,
            *(name for name in df.columns if name not in rule_cols),
        ]
        return (
            df.groupBy(*self.keys)
            .agg(
                expr(f"max(struct({', '.join(latest_cols)})) AS _winner"),
                *(F.min(name).alias(name) for name in self.least),
                *(F.max(name).alias(name) for name in self.greatest),
            )
            .selectExpr(
                *(f"_winner.{c}" if c in latest_cols else c for c in df.columns)
            )
        )

    def changes(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        """Return rows of the merged `source_df` that would insert into or update `target_df`."""

        def build_order_struct(alias: str) -> str:
            return f"struct({', '.join(f'{alias}.{name}' for name in self.order)})"

        no_op_conditions = [
            *(f"new.{name} <=> old.{name}" for name in self.keys),
            f"{build_order_struct('new')} <= {build_order_struct('old')}",
            *(f"new.{name} >= old.{name}" for name in self.least),
            *(f"new.{name} <= old.{name}" for name in self.greatest),
        ]
        return source_df.alias("new").join(
            target_df.alias("old"), expr(" AND ".join(no_op_conditions)), "left_anti"
        )
