"""Map export and spatial analysis of address statuses: street ranges, outage areas and nearest neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    shiftright,
    struct,
    when,
)

from porchlight.functions.geo import grid_cell, has_valid_coordinates
from porchlight.functions.status import is_error_text, is_pending, is_outage
from porchlight.functions.text import normalize_name, has_text
from porchlight.operators.graphs import connected_components
from porchlight.operators.joins import salted_join
from porchlight.operators.nearest import nearest_site
from porchlight.operators.runs import collapse_runs
from porchlight.plans.addresses.cities import with_city_key
from porchlight.schemas import DEGREES, LONG, TEXT, build_schema
from porchlight.session import run_concurrently
from porchlight.sources.geojson import MapLayers
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store

MAP_FEATURE_SCHEMA = build_schema(
    object_id=LONG,
    city_key=TEXT,
    longitude=DEGREES,
    latitude=DEGREES,
    full_address=TEXT,
    status=TEXT,
)

_STREET_COLUMNS = (
    "prefix_type",
    "prefix_direction",
    "street_name",
    "street_type",
    "suffix_direction",
)
_COORDINATE_COLUMNS = ["latitude", "longitude"]
# (row, column) offsets to four of a cell's eight neighbours. Adjacency is symmetric, so the other four are redundant.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def export_map(worklist: DataFrame, store: Store) -> MapLayers:
    """Write addresses with valid coordinates to the ``status_map`` folder and the rest to ``unmapped_addresses``."""
    addresses = worklist.withColumn(
        "city_key", when(has_text("city"), normalize_name("city")).otherwise("UNKNOWN")
    )
    layers = MapLayers(store.spark, f"{store.folder}/status_map", MAP_FEATURE_SCHEMA)
    run_concurrently(
        store.spark,
        lambda: layers.replace(addresses.filter(has_valid_coordinates())),
        lambda: store.table("unmapped_addresses", MAP_FEATURE_SCHEMA).overwrite(
            addresses.filter(~has_valid_coordinates())
        ),
    )
    return layers


def find_outage_street_ranges(worklist: DataFrame) -> DataFrame:
    """Find the house number ranges without power on each street. Only a listed number with power splits a range."""
    street = concat_ws(
        " ", *(when(has_text(part), normalize_name(part)) for part in _STREET_COLUMNS)
    )
    house_statuses = (
        with_city_key(worklist)
        .filter(has_text("street_name") & col("street_number").rlike(r"\A[0-9]{1,9}\z"))
        .groupBy(
            "city_key",
            street.alias("street"),
            col("street_number").cast("int").alias("number"),
        )
        .agg(bool_or(is_outage()).alias("off"))
    )
    ranges = collapse_runs(
        house_statuses, ["city_key", "street"], ["number"], "off"
    ).filter("value")
    return ranges.selectExpr(
        "city_key",
        "street",
        "first.number AS from_number",
        "last.number AS to_number",
        "rows AS numbers",
    )


def find_outage_areas(worklist: DataFrame, cell_degrees: float = 0.002) -> DataFrame:
    """Cluster adjacent grid cells containing outages into areas, each identified by its minimum ``object_id``."""
    bbox_aggs = {
        f"{agg_fn.__name__}_{name}": (agg_fn, name)
        for name in _COORDINATE_COLUMNS
        for agg_fn in (F.min, F.max)
    }
    cells = checkpoint(
        worklist.filter(is_outage() & has_valid_coordinates())
        .groupBy(grid_cell(cell_degrees).alias("cell"))
        .agg(
            F.min("object_id").alias("area_id"),
            count("*").alias("addresses"),
            *(agg_fn(name).alias(alias) for alias, (agg_fn, name) in bbox_aggs.items()),
        )
        .withColumn("node", _grid_block(col("cell")))
    )
    row = col("cell.row")
    column = col("cell.column")
    neighbour_cells = [
        struct((row + row_offset).alias("row"), (column + col_offset).alias("column"))
        for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = cells.select(
        col("node").alias("other"), explode(array(*neighbour_cells)).alias("cell")
    ).join(cells, "cell")
    return (
        cells.join(connected_components(edges.select("node", "other")), "node", "left")
        .groupBy(coalesce("component", "node").alias("area"))
        .agg(
            F.min("area_id").alias("area_id"),
            count("*").alias("cells"),
            F.sum("addresses").alias("addresses"),
            *(agg_fn(alias).alias(alias) for alias, (agg_fn, _) in bbox_aggs.items()),
        )
        .drop("area")
    )


def _grid_block(cell: Column) -> Column:
    """Return the 2x2 block containing a cell. Its cells are mutually adjacent, so they can share one graph node."""
    return struct(
        shiftright(cell["row"], 1).alias("row"),
        shiftright(cell["column"], 1).alias("column"),
    )


def suggest_from_neighbours(worklist: DataFrame, radius_m: float = 250) -> DataFrame:
    """Return each unresolved address with its nearest resolved neighbour's status, or nulls if none is in range."""
    geocoded = worklist.filter(has_valid_coordinates())
    unresolved = geocoded.filter(is_pending()).select("object_id", *_COORDINATE_COLUMNS)
    resolved = geocoded.filter(~is_pending() & ~is_error_text()).selectExpr(
        "object_id AS site_id", *_COORDINATE_COLUMNS, "status"
    )
    nearest = checkpoint(nearest_site(unresolved, resolved, radius_m))
    suggestions = salted_join(
        nearest, resolved.select("site_id", "status"), ["site_id"]
    )
    return salted_join(unresolved, suggestions, _COORDINATE_COLUMNS, "left").selectExpr(
        "object_id", "site_id AS neighbour_id", "status", "distance_m"
    )
