"""Profile the values at each path of arbitrarily nested JSON, parsing each document once."""

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    expr,
    from_json,
    lit,
    make_valid_utf8,
    substr,
)
from pyspark.sql.types import StructType

OBJECT, LIST = CONTAINERS = ["object", "list"]
LIST_STEP = "[]"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_shapes(
    documents: DataFrame,
    leaf_patterns: Mapping[str, str],
    only: Iterable[Sequence[str]] | None = None,
    identity: str | None = None,
) -> DataFrame:
    """Return the `count` of non-null JSON values by `steps`, `shape` and the other input columns.

    `value` must be valid JSON. A step is a dot-prefixed key or LIST_STEP. A shape is OBJECT, LIST,
    or the first key in `leaf_patterns` whose regex matches the leaf: unquoted literals as written,
    strings with one leading quote. `only` limits counting to the given `(shape, *steps)` entries.

    Summing `holders` by `to_dotted_path` gives the number of documents with a leaf at each path.
    `identity` names a document ID column that is excluded from grouping. Consecutive rows of a
    partition with the same ID and grouping columns count as one document.
    """
    group_cols = [name for name in documents.columns if name not in ("value", identity)]
    allowed_entries = (
        None if only is None else {(_path(*steps), shape) for shape, *steps in only}
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache seen paths for the current document only. Its rows may continue in the next batch.
        get_seen_paths = lru_cache(maxsize=1)(lambda group, doc_id: set())
        for batch in batches:
            yield from count_batch(batch, get_seen_paths)

    def count_batch(
        batch: pa.RecordBatch, get_seen_paths: Callable[..., set]
    ) -> Iterator[pa.RecordBatch]:
        walk = _make_json_walker(leaf_patterns)
        decode_path = cache(lambda path: "".join(json.loads(f'[{path}""]')))
        value_counts = defaultdict(Counter)
        doc_counts = defaultdict(Counter)
        group_row_index = {}
        input_rows = zip(
            batch["value"], *(batch[name].to_pylist() for name in group_cols)
        )
        doc_ids = batch[identity].to_pylist() if identity else None
        for row_index, row in enumerate(input_rows):
            entries, group = walk(row[0].as_py()), row[1:]
            if allowed_entries is not None:
                entries = [entry for entry in entries if entry in allowed_entries]
            leaves = {
                decode_path(p): (p, s)
                for p, s in dict.fromkeys(entries)
                if s not in CONTAINERS
            }
            if identity:
                seen_paths = get_seen_paths(group, doc_ids[row_index])
                for path in seen_paths.intersection(leaves):
                    del leaves[path]
                seen_paths.update(leaves)
            value_counts[group].update(entries)
            doc_counts[group].update(leaves.values())
            group_row_index[group] = row_index
        output_rows = [
            (group_row_index[group], *entry, count, doc_counts[group][entry])
            for group in value_counts
            for entry, count in value_counts[group].items()
        ]
        if output_rows:
            row_indices, *stats_arrays = map(pa.array, zip(*output_rows))
            yield pa.record_batch(
                [
                    *(batch[name].take(row_indices) for name in group_cols),
                    *stats_arrays,
                ],
                output_cols,
            )

    stats_schema = StructType.fromDDL(
        "path string, shape string, count bigint, holders bigint"
    )
    schema = StructType([*documents.select(*group_cols).schema, *stats_schema])
    output_cols = schema.names
    steps = from_json(
        expr("concat('[', trim(TRAILING ',' FROM path), ']')"), "array<string>"
    )
    return (
        documents.withColumn("value", make_valid_utf8("value"))
        .mapInArrow(count_partition, schema)
        .groupBy(*group_cols, "path", "shape")
        .agg(F.sum("count").alias("count"), F.sum("holders").alias("holders"))
        .select(*group_cols, steps.alias("steps"), "shape", "count", "holders")
    )


def to_dotted_path(steps: Column | str) -> Column:
    """Format the steps from a root object as a dotted path, such as `retVal[].sno`."""
    return substr(array_join(steps, ""), lit(2))


def _path(*steps: str) -> str:
    """Encode steps as one string of comma-terminated JSON strings, which is cheaper to group by."""
    return "".join(f"{json.dumps(step)}," for step in steps)


def _make_json_walker(
    leaf_patterns: Mapping[str, str],
) -> Callable[[str], list[tuple[str, str]]]:
    """Build a function that lists the `_path` and shape of every non-null value in a document."""
    shape_regex = "|".join(
        f"(?P<{shape}>{pattern})" for shape, pattern in leaf_patterns.items()
    )
    match = re.compile(shape_regex, re.ASCII | re.DOTALL).fullmatch
    # Parse numbers as bytes to preserve their original text and distinguish them from strings.
    parse = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode).decode
    get_child_path = cache(lambda path, key: path + _path(f".{key}"))
    element_step = _path(LIST_STEP)

    @cache
    def classify_leaf(leaf: str | bytes | bool) -> str:
        if isinstance(leaf, bool):
            return match(json.dumps(leaf)).lastgroup
        return match(f'"{leaf}' if isinstance(leaf, str) else leaf.decode()).lastgroup

    def walk(document: str) -> list[tuple[str, str]]:
        entries, queue = [], [("", parse(document))]
        for path, value in queue:
            if type(value) is dict:
                entries.append((path, OBJECT))
                queue += [
                    (get_child_path(path, key), child) for key, child in value.items()
                ]
            elif type(value) is list:
                entries.append((path, LIST))
                queue += [(path + element_step, child) for child in value]
            elif value is not None:
                entries.append((path, classify_leaf(value)))
        return entries

    return walk
