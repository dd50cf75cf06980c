"""Load feeds with schema inference, so that new fields are picked up without code changes.

Spark counts the JSON types (shapes) at every path across all rows of a load. These per-field
counts determine the schema and the expression that parses each row into it.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_distinct,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    ltrim,
    substr,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from dockwind.errors import MalformedFileError, ShapeConflictError
from dockwind.functions.forms import TIMESTAMP, INTEGER, NUMBER
from dockwind.functions.json_text import (
    is_well_formed,
    build_nested_schema,
    mark_leaf_values,
)
from dockwind.models.feeds import BIKE, FEEDS
from dockwind.operators.incremental import collect_distinct_periods
from dockwind.operators.json_walk import (
    CONTAINERS,
    LIST,
    LIST_STEP,
    OBJECT,
    count_shapes,
    to_dotted_path,
)
from dockwind.plans.loading import malformed_table
from dockwind.sources.landing_zone import filter_day_files
from dockwind.sources.schemas import WEATHER_STATIONS_PATH
from dockwind.sources.tables import read_table
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently, new_folder, clone_session, written

_MARK, _LEAF = "s", "leaf"
_LEAF_TYPES = {
    "bigint": f'"{_MARK}{INTEGER.pattern}',
    "double": f'"{_MARK}{NUMBER.pattern}',
    "timestamp_ltz": f'"{_MARK}{TIMESTAMP.pattern}',
    "boolean": f'"{_MARK}(?:true|false)',
    "string": ".*",
}
_FIELD_STATS_SCHEMA = (
    "kind string, load_day date, field_path string, stored_type string, row_count bigint,"
    " value_count bigint, distinct_count bigint, min_number double, max_number double"
)


@dataclass
class _Field:
    """A schema tree node holding the shape counts and child fields of one JSON path."""

    shapes: Counter = field(default_factory=Counter)
    below: dict[str, "_Field"] = field(default_factory=lambda: defaultdict(_Field))

    @property
    def winner(self) -> str:
        counts = {shape: self.shapes[shape] for shape in CONTAINERS}
        counts[_LEAF] = self.shapes.total() - sum(counts.values())
        return max(counts, key=counts.get)

    @property
    def kept(self) -> dict[str, "_Field"]:
        """The child fields that belong to the most frequent shape."""
        parent_shapes = {
            step: LIST if step == LIST_STEP else OBJECT for step in sorted(self.below)
        }
        return {
            step: self.below[step]
            for step in parent_shapes
            if parent_shapes[step] == self.winner
        }

    @property
    def holds_values(self) -> bool:
        return self.winner == _LEAF or any(
            child.holds_values for child in self.kept.values()
        )

    def losers(self, *steps: str) -> Iterator[list[str]]:
        """Yield `[shape, *steps]` for each shape that conflicts with its path's dominant shape."""
        for shape in self.shapes:
            if (shape if shape in CONTAINERS else _LEAF) != self.winner:
                yield [shape, *steps]
        for step, child in self.kept.items():
            yield from child.losers(*steps, step)

    def read(self, text: Column) -> Column:
        """Parse marked JSON text into the inferred type, returning null on a shape mismatch."""
        if self.winner == _LEAF:
            types = self.shapes.keys() - CONTAINERS
            common_type = "double" if types == {"bigint", "double"} else "string"
            typed = substr(text, lit(2)).try_cast(
                min(types) if len(types) == 1 else common_type
            )
            return when(text.startswith(_MARK), typed)
        if self.winner == LIST:
            elements = transform(
                from_json(text, "array<string>"), self.below[LIST_STEP].read
            )
            return when(text.startswith("["), elements)

        children = {
            step[1:]: child for step, child in self.kept.items() if child.holds_values
        }
        raw_struct = from_json(
            text, StructType([StructField(key, StringType()) for key in children])
        )

        def parse_fields(struct: Column) -> Column:
            return F.struct(
                *(child.read(struct[key]).alias(key) for key, child in children.items())
            )

        # Wrap the object in an array so that it is parsed once rather than once per field.
        return when(text.startswith("{"), transform(array(raw_struct), parse_fields)[0])


def create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a case-sensitive session, since inferred field names may differ only by case."""
    return clone_session(spark, {"spark.sql.caseSensitive": "true"})


def detected_table(kind: str) -> Table:
    """Return the table holding each row's source metadata and its inferred fields in `content`."""
    return Table(f"{kind}_detected")


def conflicts_table(kind: str) -> Table:
    """Return the table counting values dropped by shape conflicts, per file, path and shape."""
    return Table(f"{kind}_shape_conflicts", partition_by=("folder_day",))


def load_with_detected_schema(
    files: DataFrame, kind: str, day: date, store: Store, strict=False
) -> None:
    """Overwrite the data and schema of a kind's `detected_table` from one day's files.

    Malformed files are quarantined and shape conflicts recorded; if `strict`, either one raises.
    """
    parsed_files = written(_parse_files(files, kind))
    malformed_files = parsed_files.filter("NOT is_well_formed").select(*files.columns)
    store.replace_partitions(malformed_table(kind), malformed_files, [day])
    if strict and (
        bad_file := store.read(malformed_table(kind), [day]).drop("body").first()
    ):
        raise MalformedFileError(
            f"{bad_file.file_path} of feed {bad_file.feed_id} is malformed"
        )

    rows = parsed_files.select(
        "file_id", "feed_id", "landed_at", explode("rows").alias("value")
    )
    shape_counts = count_shapes(rows.select("value"), _LEAF_TYPES)
    root = _Field()
    for steps, shape, count in shape_counts.select("steps", "shape", "count").collect():
        reduce(lambda node, step: node.below[step], steps, root).shapes[shape] = count

    conflicts = list(root.losers())
    if strict and conflicts:
        raise ShapeConflictError(
            f"{''.join(conflicts[0][1:])[1:]} has several shapes in {kind} files"
        )
    if conflicts or day in store.days(conflicts_table(kind)):
        conflict_counts = count_shapes(
            rows.select("file_id", "value"), _LEAF_TYPES, only=conflicts
        )
        conflict_counts = conflict_counts.withColumns(
            {"field_path": to_dotted_path("steps"), "folder_day": lit(day)}
        )
        store.replace_partitions(
            conflicts_table(kind), conflict_counts.drop("steps", "holders"), [day]
        )
    if root.holds_values:
        rows = rows.withColumn("content", root.read(col("value")))
    store.replace(detected_table(kind), rows.drop("value"))


def describe_fields(df: DataFrame) -> DataFrame:
    """Profile each populated leaf field of a `detected_table`, which must have `content`."""
    leaves = _iter_leaves(array("content"), df.schema["content"].dataType, "")
    return (
        df.select(inline(concat(*(_describe_values(*leaf) for leaf in leaves))))
        .filter("text IS NOT NULL")
        .groupBy("field_path", "stored_type", lit(df.count()).alias("row_count"))
        .agg(
            F.count("*").alias("value_count"),
            count_distinct("text").alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def autodetect_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day with an inferred schema, and return field statistics for each load."""
    session = create_case_sensitive_session(spark)
    stats_dir = new_folder(spark, "figures")

    def load_days(kind: str) -> list[str]:
        files = filter_day_files(
            read_table(session, data_dir, "landed_files"), kind
        ).drop("kind")
        store = Store(session, new_folder(spark, "warehouse"))
        stats_paths = []
        for day in collect_distinct_periods(files, "folder_day"):
            with store:
                load_with_detected_schema(
                    files.filter(col("folder_day") == day), kind, day, store
                )
            if "content" in (loaded := store.read(detected_table(kind))).columns:
                metadata = {"kind": lit(kind), "load_day": lit(day)}
                stats = (
                    describe_fields(loaded)
                    .withColumns(metadata)
                    .to(StructType.fromDDL(_FIELD_STATS_SCHEMA))
                )
                stats_paths.append(f"{stats_dir}/{kind}-{day}")
                stats.write.parquet(stats_paths[-1])
        return stats_paths

    bike_paths, weather_paths = run_concurrently(
        session, *(partial(load_days, feed.kind) for feed in FEEDS)
    )
    return spark.read.schema(_FIELD_STATS_SCHEMA).parquet(*bike_paths, *weather_paths)


def _parse_files(files: DataFrame, kind: str) -> DataFrame:
    """Add `is_well_formed` and the marked `rows` of valid files; keep `body` only if malformed."""
    # One day's files are stored contiguously, in too few input splits to use all cores.
    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id"
    )
    is_valid = col("is_well_formed")
    return repartitioned.withColumn(
        "is_well_formed", is_well_formed("body")
    ).withColumns(
        {
            "rows": when(is_valid, _marked_rows(kind)),
            "body": when(~is_valid, col("body")),
        }
    )


def _marked_rows(kind: str) -> Column:
    """Return an array of the bike document or weather station objects, with leaves marked."""
    marked_json = mark_leaf_values("body", _MARK)
    if kind == BIKE.kind:
        return array(ltrim(marked_json, lit(" \t\r\n")))
    response = from_json(
        marked_json, build_nested_schema(WEATHER_STATIONS_PATH, ArrayType(StringType()))
    )
    stations = reduce(
        lambda parent, key: parent[key], WEATHER_STATIONS_PATH.split("."), response
    )
    return F.filter(stations, lambda station: station.startswith("{"))


def _iter_leaves(
    values: Column, data_type: DataType, path: str
) -> Iterator[tuple[Column, str, str]]:
    """Yield the value array, type and path of each leaf field in an array column."""
    if isinstance(data_type, ArrayType):
        elements = flatten(array_compact(values))
        yield from _iter_leaves(elements, data_type.elementType, path + LIST_STEP)
    elif isinstance(data_type, StructType):
        for child in data_type:
            yield from _iter_leaves(
                values[child.name], child.dataType, f"{path}.{child.name}"
            )
    else:
        yield values, data_type.simpleString(), path[1:]


def _describe_values(values: Column, stored_type: str, path: str) -> Column:
    def describe_value(value: Column) -> Column:
        is_numeric = stored_type in ("bigint", "double")
        # Use epoch micros, as timestamp strings depend on the time zone. Adding 0 normalises -0.0.
        comparable = unix_micros(value) if stored_type == "timestamp" else value
        return F.struct(
            lit(path).alias("field_path"),
            lit(stored_type).alias("stored_type"),
            (value + 0 if is_numeric else comparable).cast("string").alias("text"),
            (value if is_numeric else lit(None)).cast("double").alias("number"),
        )

    return transform(values, describe_value)
