"""The star schema for each feed: its staging table, station dimension and fact table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockwind.functions.clock import local_day
from dockwind.models.dimensions import (
    BIKE_ATTRIBUTES,
    DIM_BIKE,
    DIM_WEATHER,
    WEATHER_ATTRIBUTES,
    bike_dimension,
    weather_dimension,
)
from dockwind.models.facts import (
    BIKE_MEASURES,
    FACT_BIKE,
    FACT_WEATHER,
    WEATHER_MEASURES,
    bike_fact,
    weather_fact,
)
from dockwind.models.feeds import BIKE, WEATHER, Feed
from dockwind.models.staging import stage_rows
from dockwind.operators.incremental import with_landing_day
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently


@dataclass(frozen=True)
class Mart:
    """A feed's tables and the transformations that build them from its staged rows.

    The transformations need only the feed's keys and `fields`. Summaries average the fact's
    `main_measure` and group by the dimension's `area`.
    """

    feed: Feed
    fields: tuple[str, ...]
    staging: Table
    dimension: Table
    dimension_rows: Callable[[DataFrame], DataFrame]
    fact: Table
    fact_rows: Callable[[DataFrame], DataFrame]
    station_key: str
    main_measure: str
    area: str


MARTS = (
    Mart(
        feed=BIKE,
        fields=(*BIKE_ATTRIBUTES, *BIKE_MEASURES, "city"),
        staging=Table("bike_staging"),
        dimension=DIM_BIKE,
        dimension_rows=bike_dimension,
        fact=FACT_BIKE,
        fact_rows=bike_fact,
        station_key="station_id_key",
        main_measure="available_bikes",
        area="district",
    ),
    Mart(
        feed=WEATHER,
        fields=(*WEATHER_ATTRIBUTES, *WEATHER_MEASURES),
        staging=Table("weather_staging"),
        dimension=DIM_WEATHER,
        dimension_rows=weather_dimension,
        fact=FACT_WEATHER,
        fact_rows=weather_fact,
        station_key="weather_station_id_key",
        main_measure="air_temperature",
        area="county_name",
    ),
)


def build_models(
    spark: SparkSession, data_dir: str, root: str, without: Collection[Table] = ()
) -> Store:
    """Build and publish facts from all landing days and dimensions from the latest one.

    Each raw table is read once, and staging stores only the fields that downstream models need.
    `without` lists the dimension or fact tables to skip.
    """

    def build_mart(store: Store, mart: Mart) -> None:
        feed, metrics = mart.feed, Observation()
        raw = feed.read(spark, data_dir).observe(
            metrics, F.max(local_day("landed_at")).alias("day")
        )
        columns = (*feed.lineage(raw), feed.place, *feed.keys, *mart.fields)
        store.replace(
            mart.staging, with_landing_day(stage_rows(feed, raw).select(*columns))
        )
        staged = store.read(mart.staging)
        # `landing_day` is a stored column, so Parquet statistics let the scan skip earlier days.
        latest_load = staged.filter(col("landing_day") == lit(metrics.get["day"]))
        models = {
            mart.dimension: mart.dimension_rows(latest_load),
            mart.fact: mart.fact_rows(staged),
        }
        targets = (table for table in models if table not in without)
        run_concurrently(
            spark, *(partial(store.replace, table, models[table]) for table in targets)
        )

    with Store(spark, root) as store:
        run_concurrently(spark, *(partial(build_mart, store, mart) for mart in MARTS))
    return store
