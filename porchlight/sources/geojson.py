"""Map layers stored as line-delimited GeoJSON points, partitioned by city."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    regexp_replace,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from porchlight.schemas import DEGREES, TEXT, build_schema
from porchlight.session import get_shuffle_partitions
from porchlight.sources import files

_LOCATION_COLUMNS = ("city_key", "longitude", "latitude")


@dataclass(frozen=True)
class MapLayers:
    """Reads and writes GeoJSON features under ``path``, which holds only the latest export.

    The schema must include ``city_key``, ``longitude`` and ``latitude``. The remaining columns become feature
    properties, the first of which is the feature's identifier.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def replace(self, df: DataFrame) -> None:
        """Stage an export next to ``path``, then swap it in. The previous export is archived in ``PATH_earlier``."""
        property_columns = self._properties().names
        export_id = uuid4().hex
        # Range partitioning keeps each small city in one file while splitting a large city across many tasks.
        features = df.repartitionByRange(
            get_shuffle_partitions(self.spark), "city_key", property_columns[0]
        ).select(
            lit("Feature").alias("type"),
            expr(
                "named_struct('type', 'Point', 'coordinates', array(longitude, latitude))"
            ).alias("geometry"),
            struct(*property_columns).alias("properties"),
            "city_key",
            _safe_folder_name(col("city_key")).alias("city"),
        )
        features.write.partitionBy("city").json(
            f"{self.path}_drafts/{export_id}", ignoreNullFields=False
        )
        if files.exists(self.spark, self.path):
            files.move(self.spark, self.path, f"{self.path}_earlier/{export_id}")
        files.move(self.spark, f"{self.path}_drafts/{export_id}", self.path)

    def read(self) -> DataFrame:
        """Read the features back as flat rows matching ``schema``."""
        point_schema = build_schema(type=TEXT, coordinates=ArrayType(DEGREES))
        feature_schema = build_schema(
            type=TEXT,
            geometry=point_schema,
            properties=self._properties(),
            city_key=TEXT,
        )
        features = self.spark.read.json(
            self.path, feature_schema, mode="FAILFAST", recursiveFileLookup=True
        )
        location_exprs = (
            "city_key",
            "geometry.coordinates[0] AS longitude",
            "geometry.coordinates[1] AS latitude",
        )
        return features.selectExpr("properties.*", *location_exprs).select(
            self.schema.names
        )

    def _properties(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in _LOCATION_COLUMNS]
        )


def _safe_folder_name(city_key: Column) -> Column:
    """Return the key if it is a portable folder name; otherwise sanitize it and append a hash to avoid collisions."""
    sanitized = concat(
        substring(regexp_replace(city_key, "[^A-Z0-9]+", "_"), 1, 50),
        lit("~"),
        md5(city_key),
    )
    return when(city_key.rlike(r"\A[A-Z0-9][A-Z0-9 -]{0,49}\z"), city_key).otherwise(
        sanitized
    )
