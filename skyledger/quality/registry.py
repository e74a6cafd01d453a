"""Data quality checks on the manually maintained city registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.names import slug_to_file_name, slug_of, star_name
from skyledger.operators.skew import salted_join


def audit_registry(cities: DataFrame, history: DataFrame) -> DataFrame:
    """Check each city for slug collisions, a star schema name mismatch, invalid coordinates and missing history."""
    with_slugs = cities.withColumn("city_slug", slug_of("city"))
    slug_counts = with_slugs.groupBy("city_slug").agg(
        F.count("*").alias("names_on_file")
    )
    stored_slugs = (
        history.select("city_slug").distinct().withColumn("stored", F.lit(True))
    )
    return (
        salted_join(
            with_slugs,
            slug_counts.join(stored_slugs, "city_slug", "left"),
            ["city_slug"],
        )
        .withColumn("file_name", slug_to_file_name("city_slug"))
        .withColumn("star_name", star_name("file_name"))
        .select(
            "city",
            "city_slug",
            "file_name",
            "star_name",
            (F.col("star_name") != F.col("city")).alias("renamed"),
            "names_on_file",
            has_valid_coordinates().alias("coordinates_ok"),
            F.col("stored").isNotNull().alias("has_history"),
        )
    )
