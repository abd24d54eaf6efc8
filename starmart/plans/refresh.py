"""Bringing an existing warehouse up to date when new source rows arrive.

The rows of every load are landed once below the target. Reviews are landed as sums
per author and year and per business and quarter, which add up over loads, so
a refresh never reads old reviews again. From the new rows follow the tables that can
change, and in the facts the members and businesses that can:

* a member's fact row changes with new reviews (also reviews that came before the
  member), a new elite year or a new member row;
* a business's quarters change with new reviews of them, however old these are;
* everything keyed by location is rebuilt when businesses arrive.

Rows of other members and businesses are carried over from the current version, and
tables without any change stay where they are. All new versions are published
together, so readers see the warehouse before or after a load. A load that is run
again changes nothing; one that was stopped goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import business_mart as bm
from starmart.plans import sentiment as st
from starmart.plans import user_mart as um
from starmart.plans.incremental import quarter_partials, ratings_view
from starmart.plans.warehouse import WAREHOUSE_TABLES, replace_tables, table_builders, table_counts, tables_from
from starmart.sources.tablestore import TableStore
from starmart.storage import materialize

#: What reviews are landed as, with the keys that their sums belong to.
REVIEW_SUMS = {
    "user_years": (um.user_year_reviews, ["user_id", "year"]),
    "business_quarters": (quarter_partials, ["business_id", "year", "quarter"]),
}
LOADS_TABLE = "loads"


class Landed:
    """Source rows by load, in a folder of the warehouse."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self.store = TableStore(spark, f"{target_dir.rstrip('/')}/landed")

    def add(self, load_id: str, arrived: Mapping[str, DataFrame]) -> None:
        for name, rows in arrived.items():
            if name == "reviews":
                for sums, (summed, _) in REVIEW_SUMS.items():
                    self.store.write(sums, summed(rows), load_id)
            else:
                self.store.write(name, rows, load_id)

    def rows(self, name: str, loads: Sequence[str]) -> DataFrame | None:
        """The rows of ``name`` from all ``loads``, or None if no load had any."""
        paths = [self.store.path(name, load) for load in loads if self.store.has(name, load)]
        if not paths:
            return None
        rows = self.store.spark.read.parquet(*paths)
        if name not in REVIEW_SUMS:
            return rows
        keys = REVIEW_SUMS[name][1]
        return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in rows.columns if c not in keys])

    def arrived(self, load_id: str) -> set[str]:
        """The sources of which the load has rows."""
        names = {"user_years": "reviews"}
        every = ("members", "elite_years", "businesses", "checkins", "tips", "sentiment_lexicon", "user_years")
        return {names.get(name, name) for name in every
                if self.store.has(name, load_id) and self.store.read(name, load_id).head(1)}


def _touched(landed: Landed, key: str, names: Sequence[str], load_id: str) -> DataFrame:
    """Distinct values of ``key`` in what the load brought; written, so the planner knows how few they are."""
    new = [rows.select(key) for name in names if (rows := landed.rows(name, [load_id])) is not None]
    return materialize(reduce(DataFrame.union, new).distinct(), "touched_keys")


def _carried(old: DataFrame, new: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """``old`` with the rows of touched keys replaced by ``new``."""
    return old.join(touched, key, "left_anti").select(*new.columns).unionByName(new)


def _builders(store: TableStore, landed: Landed, loads: Sequence[str], load_id: str,
              arrived: set[str]) -> dict[str, Callable[[], DataFrame]]:
    """How each table comes from its current version and the load."""
    src = SimpleNamespace(**{name: landed.rows(name, loads) for name in (
        "members", "elite_years", "businesses", "checkins", "tips", "sentiment_lexicon", *REVIEW_SUMS)})
    new = SimpleNamespace(**{name: landed.rows(name, [load_id]) for name in ("members", "tips")})
    full = table_builders(src)
    full["fact_user"] = lambda: um.fact_user(src.members, None, src.elite_years, per_year=src.user_years)
    full["fact_business_stage"] = lambda: bm.fact_business_stage(
        None, src.businesses, ratings_view(src.business_quarters))
    if len(loads) == 1:
        return full

    def dim_since() -> DataFrame:
        return store.read("dim_since").unionByName(um.dim_since(new.members)).distinct()

    def dim_user() -> DataFrame:
        return store.read("dim_user").unionByName(um.dim_user(new.members))

    def fact_user() -> DataFrame:
        touched = _touched(landed, "user_id", ("members", "elite_years", "user_years"), load_id)
        members, elite, years = (rows.join(touched, "user_id", "left_semi")
                                 for rows in (src.members, src.elite_years, src.user_years))
        return _carried(store.read("fact_user"), um.fact_user(members, None, elite, per_year=years), touched, "user_id")

    def fact_business_stage() -> DataFrame:
        touched = _touched(landed, "business_id", ("business_quarters",), load_id)
        ratings = ratings_view(src.business_quarters.join(touched, "business_id", "left_semi"))
        return _carried(store.read("fact_business_stage"), bm.fact_business_stage(None, src.businesses, ratings),
                        touched, "business_id")

    def tip_sentiment_scores() -> DataFrame:
        old, scored = store.read("tip_sentiment_scores"), st.tip_sentiment_scores(new.tips, src.sentiment_lexicon)
        return old.unionByName(scored.join(old, scored["tip_id"].eqNullSafe(old["tip_id"]), "left_anti"))

    changes = {"dim_since": dim_since, "dim_user": dim_user, "fact_user": fact_user}
    if "businesses" not in arrived:
        changes["fact_business_stage"] = fact_business_stage
    if "sentiment_lexicon" not in arrived:
        changes["tip_sentiment_scores"] = tip_sentiment_scores
    return {**full, **changes}


def refresh(spark: SparkSession, target_dir: str, load_id: str, arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the warehouse in ``target_dir`` up to date with the source rows of a load.

    ``arrived`` has new rows by source name; the first load needs all sources but may
    have empty ones. Returns (table_name, row_count) of the warehouse after the load.
    """
    store, landed = TableStore(spark, target_dir), Landed(spark, target_dir)
    before = [r["load_id"] for r in store.read(LOADS_TABLE).collect()] if store.run_of(LOADS_TABLE) else []
    if load_id not in before:
        landed.add(load_id, arrived)
        loads, names = [*before, load_id], landed.arrived(load_id)
        store.write(LOADS_TABLE, spark.createDataFrame([(load,) for load in loads], "load_id string").coalesce(1), load_id)
        replace_tables(store, _builders(store, landed, loads, load_id, names),
                       tables_from(names) if before else WAREHOUSE_TABLES, load_id)
    return table_counts(store, WAREHOUSE_TABLES)
