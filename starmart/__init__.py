"""starmart: a review-site data warehouse built as Spark DataFrame jobs.

The package turns the raw sources of a review site (members, reviews, elite
years, friendships, businesses, check-ins, tips and a sentiment word list) into
a Kimball warehouse with two marts: a user star and a business snowflake. Every
transformation is a lazy function from DataFrames to DataFrames, so Catalyst
plans the whole job; only the connectors in ``starmart.sources`` touch storage.
"""

__all__ = ["schemas", "storage"]
