"""Declared schemas of the source tables and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column names and types of every raw source, as the warehouse job receives them.
SOURCE_DDL: dict[str, str] = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars int, useful int, "
        "funny int, cool int, text string, date timestamp, spark_partition int"
    ),
    "members": (
        "user_id string, name string, member_since date, review_count int, useful int, "
        "funny int, cool int, fans int, average_stars double"
    ),
    "elite_years": "user_id string, year int",
    "friendships": "user_id string, friend_id string, spark_partition int",
    "businesses": (
        "business_id string, name string, address string, city string, state string, "
        "postal_code string, latitude double, longitude double, stars double, "
        "review_count bigint, is_open int, categories string, "
        "hours struct<monday:string,tuesday:string,wednesday:string,thursday:string,"
        "friday:string,saturday:string,sunday:string>"
    ),
    "checkins": "business_id string, date string",
    "tips": (
        "tip_id bigint, user_id string, business_id string, date timestamp, text string, "
        "compliment_count int"
    ),
    "sentiment_lexicon": "term string, weight int",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)


def source_schema(name: str) -> StructType:
    """The declared StructType of a source table."""
    return StructType.fromDDL(SOURCE_DDL[name])
