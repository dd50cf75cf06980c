"""JSON Lines tables partitioned by day. Each line holds a document and a source metadata header.

A document that is safe for Spark's JSON reader is embedded verbatim, as in
`{"document":{...},"file_id":1,...}`, so it is read in one pass with a declared nested schema and
its original number formatting. Any other document (truncated, multiline or irregularly structured)
is stored as the JSON string `text` and parsed by the slower, exact expressions. In both cases the
text round-trips byte for byte.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, to_json, when
from pyspark.sql.types import ArrayType, DataType, DateType, StringType, StructType

from dockwind.functions.json_text import (
    is_well_formed,
    extract_array_elements,
    build_nested_schema,
    parse,
)
from dockwind.store import Store, Table

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

Days = Iterable[date] | None


@dataclass(frozen=True)
class JsonLines:
    """A JSON Lines table with the `header` fields, a `folder_day` and a document in `column`."""

    name: str
    header: StructType
    column: str

    @property
    def table(self) -> Table:
        return Table(self.name, partition_by=("folder_day",), format="text")

    def encode(self, df: DataFrame, can_embed: Column) -> DataFrame:
        """Encode the rows as JSON lines, ready to be written to `table`."""
        text = expr(f"if(embedded, NULL, {self.column}) AS text")
        return (
            df.withColumn("embedded", can_embed)
            .withColumn(
                "header", to_json(struct(*self.header.names, text), _TIMESTAMP_OPTIONS)
            )
            .selectExpr(
                f"""if(embedded, concat('{{"document":', {self.column}, ',', substr(header, 2)),
                       header) AS value""",
                "folder_day",
            )
        )

    def texts(self, store: Store, days: Days = None) -> DataFrame:
        """Return the rows with each document as its original text."""
        return self._select(
            self._scan(store, days, StringType()), coalesce("document", "text")
        )

    def malformed(self, store: Store, days: Days = None) -> DataFrame:
        """Return the rows whose document is not exactly one JSON object."""
        text_df = self._scan(store, days, StringType()).filter("document IS NULL")
        return self._select(text_df.filter(~is_well_formed("text")), col("text"))

    def documents(self, store: Store, days: Days, schema: StructType) -> DataFrame:
        """Return the rows with a well-formed document, parsed with the semantics of `parse`."""
        fallback = parse("irregular", build_nested_schema("document", schema))[
            "document"
        ]
        document = when(col("irregular").isNull(), col("document")).otherwise(fallback)
        return self._select(self._well_formed(store, days, schema), document)

    def lists(self, store: Store, days: Days, path: str) -> DataFrame:
        """Extract the array at `path` from each well-formed document, as JSON strings.

        `plain` is true if the document was safe for Spark's JSON reader, so its elements are too.
        """
        df = self._well_formed(
            store, days, build_nested_schema(path, ArrayType(StringType()))
        )
        is_reader_safe = col("irregular").isNull()
        fallback = extract_array_elements("irregular", f"document.{path}")
        elements = when(is_reader_safe, col(f"document.{path}")).otherwise(fallback)
        return self._select(df, elements, is_reader_safe.alias("plain"))

    def _select(
        self, df: DataFrame, document: Column, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            *self.header.names, document.alias(self.column), "folder_day", *extra_cols
        )

    def _scan(self, store: Store, days: Days, document_type: DataType) -> DataFrame:
        schema = (
            StructType(list(self.header))
            .add("document", document_type)
            .add("text", StringType())
            .add("misfit", StringType())
            .add("folder_day", DateType())
        )
        reader = store.spark.read.format("json").schema(schema)
        reader = reader.options(
            columnNameOfCorruptRecord="misfit", **_TIMESTAMP_OPTIONS
        )
        return store.load(self.table, reader, store.folders(self.table, days))

    def _well_formed(self, store: Store, days: Days, schema: StructType) -> DataFrame:
        """Read well-formed rows; `irregular` is the JSON to reparse, null if `document` is valid."""
        return (
            self._scan(store, days, schema)
            .filter(
                expr("document IS NOT NULL OR misfit IS NOT NULL")
                | is_well_formed("text")
            )
            .selectExpr(
                "*",
                """coalesce(misfit, concat('{"document":', text, '}')) AS irregular""",
            )
        )
