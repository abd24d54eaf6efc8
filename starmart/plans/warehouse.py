"""The whole warehouse job: extract, build both marts, audit, publish.

A run writes every table into a folder of its own. Tables that depend on others
(the quarter dimension and the finished business fact) are built from the written
staged fact, which also cuts the plan's lineage. One job then counts the missing values of
all tables, and the run's tables replace those of the run before at once.
A run that was stopped goes on when it is started again with its id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import missing_profile, preview, union_all
from starmart.plans import business_mart as bm
from starmart.plans import sentiment as st
from starmart.plans import user_mart as um
from starmart.sources import jdbc
from starmart.sources.tables import Sources
from starmart.sources.tablestore import TableStore, new_run_id

USER_TABLES = ("dim_since", "dim_user", "fact_user")
BUSINESS_TABLES = (
    "dim_zone", "dim_category", "bridge_category", "dim_business", "fact_business_stage",
    "dim_quarter", "fact_business",
)
WAREHOUSE_TABLES = USER_TABLES + BUSINESS_TABLES + ("tip_sentiment_scores",)
AUDIT_TABLE = "missing_audit"


#: Tables written at the same time.
TOGETHER = 4
#: The sources whose rows decide each table.
INPUTS: dict[str, tuple[str, ...]] = {
    "dim_since": ("members",),
    "dim_user": ("members",),
    "fact_user": ("members", "reviews", "elite_years"),
    "dim_zone": ("businesses",),
    "dim_category": ("businesses",),
    "bridge_category": ("businesses",),
    "dim_business": ("businesses", "checkins"),
    "fact_business_stage": ("reviews", "businesses"),
    "dim_quarter": ("reviews", "businesses"),
    "fact_business": ("reviews", "businesses"),
    "tip_sentiment_scores": ("tips", "sentiment_lexicon"),
}


def tables_from(sources: Iterable[str]) -> list[str]:
    """The warehouse tables that change when rows of ``sources`` do."""
    return [table for table in WAREHOUSE_TABLES if set(INPUTS[table]) & set(sources)]


def table_builders(src: Sources | SimpleNamespace) -> dict[str, Callable[[], DataFrame]]:
    """How each table that needs no other one is built from the sources."""
    return {
        "dim_since": lambda: um.dim_since(src.members),
        "dim_user": lambda: um.dim_user(src.members),
        "fact_user": lambda: um.fact_user(src.members, src.reviews, src.elite_years),
        "dim_zone": lambda: bm.dim_zone(src.businesses),
        "dim_category": lambda: bm.dim_category(src.businesses),
        "bridge_category": lambda: bm.bridge_category(src.businesses),
        "dim_business": lambda: bm.dim_business(src.businesses, src.checkins),
        "fact_business_stage": lambda: bm.fact_business_stage(src.reviews, src.businesses),
        "tip_sentiment_scores": lambda: st.tip_sentiment_scores(src.tips, src.sentiment_lexicon),
    }


def build(spark: SparkSession, source_dir: str, target_dir: str,
          tables: Iterable[str] = WAREHOUSE_TABLES, run_id: str | None = None,
          audit: Iterable[str] | None = None, show_preview: Iterable[str] = (),
          on_table: Callable[[str], None] | None = None) -> DataFrame:
    """Replace ``tables`` in ``target_dir`` by those built from the sources in ``source_dir``.

    Returns (table_name, row_count). ``on_table`` is called after each table is
    written. Pass the ``run_id`` of a stopped run to resume it.
    """
    tables, run_id = list(tables), run_id or new_run_id()
    src, store = Sources(spark, source_dir), TableStore(spark, target_dir)
    src.all()
    write_tables(store, table_builders(src), tables, run_id, audit, on_table)
    store.publish(run_id)
    for name in show_preview:
        preview(store.read(name, run_id), 20).show(20, truncate=False)
    return table_counts(store, tables, run_id)


def write_tables(store: TableStore, builders: Mapping[str, Callable[[], DataFrame]], tables: Iterable[str], run_id: str,
                 audit: Iterable[str] | None = None, on_table: Callable[[str], None] | None = None,
                 profiles: Sequence[DataFrame] = ()) -> None:
    """Write ``tables`` and their missing-value audit as parts of a run, without publishing it.

    ``profiles`` of other tables join the audit.

    Tables that need no other one are written side by side, ``TOGETHER`` at a time, since
    few of them keep a cluster busy. Missing values are counted in the written tables.
    ``DataFrame.observe`` would save that read, but a session that has used it can't apply
    freshly trained Spark ML models any more: their summaries hold the session, which Spark
    then fails to serialize.
    """
    tables = set(tables)
    audited = tables if audit is None else set(audit)
    finishers = {"dim_quarter": bm.dim_quarter, "fact_business": bm.fact_business}
    needed = sorted(tables | ({"fact_business_stage"} if finishers.keys() & tables else set()), key=WAREHOUSE_TABLES.index)

    def write(name: str) -> None:
        if not store.has(name, run_id):
            df = finishers[name](store.read("fact_business_stage", run_id)) if name in finishers else builders[name]()
            store.write(name, df, run_id)

    for ready in ([n for n in needed if n not in finishers], [n for n in needed if n in finishers]):
        pool = ThreadPoolExecutor(TOGETHER)
        try:
            for name, job in [(name, pool.submit(write, name)) for name in ready]:
                job.result()
                if on_table is not None:
                    on_table(name)
        finally:
            pool.shutdown(cancel_futures=True)
    found = [missing_profile(store.read(name, run_id), name) for name in needed if name in audited]
    store.write(AUDIT_TABLE, union_all([*found, *profiles]).coalesce(1), run_id)


def replace_tables(store: TableStore, builders: Mapping[str, Callable[[], DataFrame]], tables: Iterable[str],
                   run_id: str) -> None:
    """Publish new versions of ``tables``, with all other warehouse tables as they are."""
    tables = list(tables)
    kept = store.run_of(*(table for table in WAREHOUSE_TABLES if table not in tables))
    known = [store.read(AUDIT_TABLE).where(F.col("table_name").isin(list(kept)))] if kept else []
    write_tables(store, builders, tables, run_id, profiles=known)
    store.publish(run_id, kept)


def table_counts(store: TableStore, tables: Iterable[str], run_id: str | None = None) -> DataFrame:
    """(table_name, row_count) of the ``run_id`` or current versions, as one lazy aggregation job."""
    return union_all([
        store.read(name, run_id).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
        for name in tables
    ])


def build_user_mart(spark: SparkSession, source_dir: str, target_dir: str,
                    run_id: str | None = None) -> DataFrame:
    """The user star, with its audit of dim_user and fact_user and printed previews."""
    return build(spark, source_dir, target_dir, USER_TABLES, run_id,
                 audit=("dim_user", "fact_user"), show_preview=USER_TABLES)


def build_business_mart(spark: SparkSession, source_dir: str, target_dir: str,
                        run_id: str | None = None) -> DataFrame:
    """The business snowflake."""
    return build(spark, source_dir, target_dir, BUSINESS_TABLES, run_id)


def text_widths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, max_chars, max_bytes) of every string column, in one pass per table."""
    found = []
    for table, df in tables.items():
        texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        if texts:
            widths = df.agg(*[F.struct(F.max(F.length(c)).alias("max_chars"), F.max(F.octet_length(c)).alias("max_bytes"))
                              .alias(c) for c in texts])
            found.append(widths.select(F.inline(F.array(*[F.struct(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), f"{c}.max_chars", f"{c}.max_bytes")
                for c in texts]))))
    return union_all(found)


def load_types(widths: DataFrame) -> DataFrame:
    """(table_name, column_name, load_type): a type that holds the longest value of each string column.

    It is as wide as the longest value has bytes, which also suits databases that count characters.
    """
    return widths.select("table_name", "column_name", F.concat(
        F.lit("VARCHAR("), F.greatest(F.coalesce("max_bytes", F.lit(1)), F.lit(1)), F.lit(")")).alias("load_type"))


def load_to_database(spark: SparkSession, target_dir: str, url: str,
                     properties: dict[str, str] | None = None,
                     tables: Iterable[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Replace each warehouse table in the database at ``url`` with its current version.

    Text columns are created as wide as their longest value; the result is
    (table_name, row_count) as read back from the database.
    """
    store, tables = TableStore(spark, target_dir), list(tables)
    frames = {name: store.read(name) for name in tables}
    types: dict[str, dict[str, str]] = {}
    for r in load_types(text_widths(frames)).collect():
        types.setdefault(r["table_name"], {})[r["column_name"]] = r["load_type"]
    for name, df in frames.items():
        jdbc.overwrite_table(df, url, name, properties, jdbc.column_types(df, types.get(name, {})))
    return union_all([
        jdbc.read_table(spark, url, name, properties).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
        for name in tables
    ])
