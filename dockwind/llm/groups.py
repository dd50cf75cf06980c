"""Stream sorted groups of rows through a Python function, so no group has to fit in memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame

from dockwind.llm.batches import release_memory

_OUTPUT_BATCH_ROWS = 10_000


def map_sorted_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    group_fn: Callable[[Iterable], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `group_fn` to each group and return the tuples it yields as a DataFrame.

    `group_fn` receives the group's rows as named tuples. The first column in `sort_cols` is the
    grouping key, and `df` must already be partitioned by it.
    """
    get_group_key = attrgetter(sort_cols[0])

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = chain.from_iterable(
            batch.itertuples(index=False) for batch in batches
        )
        results = chain.from_iterable(
            group_fn(group) for _, group in groupby(records, get_group_key)
        )
        while output_batch := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pd.DataFrame(output_batch)
        release_memory()

    return df.sortWithinPartitions(*sort_cols).mapInPandas(process_partition, schema)
