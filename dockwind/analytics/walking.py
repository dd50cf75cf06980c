"""Walking-distance analytics for bike stations: clusters, nearby alternatives and transfers.

Stations with identical coordinates form a site, identified by its minimum station id. Distances
are computed between sites, so co-located stations add no extra cost.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from dockwind.functions.clock import HOUR, MINUTE, slot
from dockwind.functions.geo import grid_cell_id
from dockwind.models.feeds import BIKE
from dockwind.models.readings import (
    POSITION_COLUMNS,
    load_bike_readings,
    is_usable,
    aggregate_hourly,
    get_station_positions,
)
from dockwind.operators.components import connected_components
from dockwind.operators.graph import partition_edges, compute_shortest_paths
from dockwind.operators.matching import greedy_matching
from dockwind.operators.series import with_lag_lead
from dockwind.operators.spatial import find_pairs_within_radius
from dockwind.workspace import checkpointed, run_concurrently, written

WALK_RADIUS_M = 500
TRANSFER_RADIUS_M = 1000
MIN_HUB_DOCKS = 40
MAX_STATUS_AGE = 15 * MINUTE
# Side length of a cubic grid cell (patch) in which any two stations are within walking distance.
PATCH_SIZE_M = math.floor(WALK_RADIUS_M / math.sqrt(3))
# Edges are partitioned by region to keep each town's edges together.
REGION_SIZE_M = 30_000


def with_sites(positions: DataFrame) -> DataFrame:
    """Add `site`, `site_size`, `patch` and `region` to station positions and materialize them."""
    positions = checkpointed(positions)
    sites = positions.groupBy(*POSITION_COLUMNS).agg(
        F.min("station_id").alias("site"), count("*").alias("site_size")
    )
    grid_cols = {
        "patch": grid_cell_id(*POSITION_COLUMNS, PATCH_SIZE_M),
        "region": grid_cell_id(*POSITION_COLUMNS, REGION_SIZE_M),
    }
    return written(
        positions.join(written(sites), list(POSITION_COLUMNS)).withColumns(grid_cols)
    )


def _find_site_pairs(station_sites: DataFrame, radius_m: float) -> DataFrame:
    return find_pairs_within_radius(station_sites.filter("station_id = site"), radius_m)


def find_walk_clusters(readings: DataFrame) -> DataFrame:
    """Return each station's connected component, component size and degree in the walking graph.

    Stations without coordinates are excluded. Each patch is fully connected, so only patch-level
    edges are kept. This bounds the number of edges per patch regardless of station density.
    """
    station_sites = with_sites(get_station_positions(readings, BIKE.instant))
    sites = checkpointed(
        _find_site_pairs(station_sites, WALK_RADIUS_M)
        .groupBy("site", "site_size", "patch")
        .agg(
            (F.sum("other_site_size") - 1).alias("link_count"),
            collect_set("other_patch").alias("reached"),
        )
    )
    edges = sites.selectExpr("patch AS source", "explode(reached) AS target").distinct()
    sites = sites.join(connected_components(edges).toDF("patch", "network"), "patch")
    clusters = written(
        sites.groupBy("network").agg(
            F.min("site").alias("cluster_id"), F.sum("site_size").alias("cluster_size")
        )
    )
    return station_sites.join(sites.join(clusters, "network"), "site").select(
        "station_id", "cluster_id", "cluster_size", "link_count"
    )


def compute_hub_distances(readings: DataFrame) -> DataFrame:
    """Compute shortest-path distance and minimum hops to a hub per station with coordinates."""
    positions = get_station_positions(readings, BIKE.instant, "total_docks")
    station_sites = with_sites(
        positions.withColumn("is_hub", zeroifnull("total_docks") >= MIN_HUB_DOCKS)
    )
    edges = _find_site_pairs(station_sites, WALK_RADIUS_M).selectExpr(
        "site AS source", "other_site AS target", "distance_m", "region", "patch"
    )
    partitioned_edges = partition_edges(edges, "region", "patch")
    hubs = station_sites.filter("is_hub").select(col("site").alias("node")).distinct()
    distances, hop_counts = run_concurrently(
        readings.sparkSession,
        lambda: compute_shortest_paths(
            partitioned_edges, hubs.selectExpr("*", "0D AS value"), col("distance_m")
        ),
        lambda: compute_shortest_paths(
            partitioned_edges, hubs.selectExpr("*", "0 AS value"), lit(1)
        ),
    )
    return (
        station_sites.join(distances.toDF("site", "path_m"), "site", "left")
        .join(hop_counts.toDF("site", "min_links"), "site", "left")
        .select("station_id", "is_hub", "path_m", "min_links")
        # A non-hub station that shares a site with a hub is still one hop away from it.
        .withColumn("min_links", expr("if(min_links = 0 AND NOT is_hub, 1, min_links)"))
    )


def _find_in_stock_periods(
    usable_readings: DataFrame, station_sites: DataFrame
) -> DataFrame:
    """Return the in-stock station count and minimum station id per site and inclusive interval."""
    intervals = with_lag_lead(
        usable_readings,
        ["station_id"],
        BIKE.instant,
        MAX_STATUS_AGE,
        following={"next_at": BIKE.instant},
    )
    valid_until = timestamp_micros(
        coalesce(unix_micros("next_at") - 1, unix_micros(BIKE.instant) + MAX_STATUS_AGE)
    )
    return (
        intervals.filter("available_bikes > 0")
        .join(station_sites, "station_id")
        .groupBy(
            "site",
            *POSITION_COLUMNS,
            col(BIKE.instant).alias("since"),
            valid_until.alias("until"),
        )
        .agg(
            count("*").alias("stations"),
            F.min("station_id").alias("first"),
            min_by("available_bikes", "station_id").alias("bikes"),
        )
    )


def find_alternatives(readings: DataFrame) -> DataFrame:
    """Find in-stock stations within walking distance for each usable reading with no bikes."""
    readings = checkpointed(
        readings.select(
            *BIKE.keys,
            *POSITION_COLUMNS,
            "available_bikes",
            is_usable().alias("usable"),
        )
    )
    usable_readings = readings.filter("usable").drop(*POSITION_COLUMNS)
    station_sites = with_sites(get_station_positions(readings, BIKE.instant)).select(
        "station_id", "site", *POSITION_COLUMNS
    )
    stockouts = usable_readings.filter("available_bikes = 0").join(
        station_sites, "station_id", "left"
    )
    slots = sequence(slot("since", MAX_STATUS_AGE), slot("until", MAX_STATUS_AGE))
    in_stock_periods = _find_in_stock_periods(
        usable_readings, station_sites
    ).withColumn("slot", explode(slots))
    # An empty station is never its own alternative, so one lookup per site and timestamp is enough.
    query_points = stockouts.dropna(subset="site").select(
        "site",
        *POSITION_COLUMNS,
        BIKE.instant,
        slot(BIKE.instant, MAX_STATUS_AGE).alias("slot"),
    )
    nearest_fields = (
        "distance_m, other_first AS alternative_id, other_bikes AS alternative_bikes"
    )
    alternatives = (
        find_pairs_within_radius(
            query_points.distinct(),
            WALK_RADIUS_M,
            written(in_stock_periods),
            on=["slot"],
        )
        .filter("api_request_at BETWEEN other_since AND other_until")
        .groupBy("site", BIKE.instant)
        .agg(
            F.sum("other_stations").alias("stations"),
            expr(f"min(struct({nearest_fields})) AS nearest"),
        )
    )
    return stockouts.join(alternatives, ["site", BIKE.instant], "left").selectExpr(
        *BIKE.keys,
        "coalesce(stations, 0) AS alternative_count",
        "nearest.alternative_id",
        "nearest.distance_m",
        "nearest.alternative_bikes",
    )


def propose_transfers(readings: DataFrame) -> DataFrame:
    """Propose hourly transfers from nearly full to nearly empty stations, closest pairs first."""
    usable_at = when(is_usable(), col(BIKE.instant))
    hourly_status = checkpointed(
        aggregate_hourly(
            readings,
            BIKE.instant,
            max_by("available_bikes", usable_at).alias("bikes"),
            max_by("total_docks", usable_at).alias("docks"),
        )
    )
    station_sites = with_sites(get_station_positions(hourly_status, "hour_start"))
    candidates = written(
        hourly_status.filter("5 * bikes >= 4 * docks OR 5 * bikes <= docks")
        .drop(*POSITION_COLUMNS)
        .join(station_sites, "station_id")
        .select(
            slot("hour_start", HOUR).alias("period"),
            col("station_id").alias("member"),
            "site",
            *POSITION_COLUMNS,
            expr("5 * bikes >= 4 * docks AS is_donor"),
            expr("abs(bikes - docks div 2) AS off_target"),
        )
    )
    donors, receivers = (
        candidates.filter(condition)
        .select("period", "site", *POSITION_COLUMNS)
        .distinct()
        for condition in ("is_donor", "NOT is_donor")
    )
    routes = find_pairs_within_radius(
        donors, TRANSFER_RADIUS_M, receivers, on=["period"]
    ).selectExpr(
        "period",
        "site AS donor_site",
        "other_site AS receiver_site",
        "floor(distance_m + 0.5D) AS distance",
    )
    pairs = greedy_matching(candidates, written(routes))
    for role in ("donor", "receiver"):
        imbalances = candidates.selectExpr(
            "period", f"member AS {role}", f"off_target AS {role}_needs"
        )
        pairs = pairs.join(imbalances, ["period", role])
    return pairs.selectExpr(
        f"timestamp_micros(period * {HOUR}) AS hour_start",
        "donor AS donor_id",
        "receiver AS receiver_id",
        "distance AS distance_m",
        "least(donor_needs, receiver_needs) AS bikes_to_move",
    )


def station_walk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of bike stations connected by short walks, including singleton clusters."""
    return find_walk_clusters(load_bike_readings(spark, data_dir))


def hub_walk_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike station's shortest-path distance to a hub in the walking graph."""
    return compute_hub_distances(load_bike_readings(spark, data_dir))


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest in-stock station for each reading in which a station was empty."""
    return find_alternatives(load_bike_readings(spark, data_dir))


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proposed hourly transfers from nearly full stations to nearly empty ones nearby."""
    return propose_transfers(load_bike_readings(spark, data_dir))
