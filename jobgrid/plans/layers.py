"""The layered pipeline: source files -> bronze -> silver -> gold.

Three namespaces (``<prefix>_bronze``, ``<prefix>_silver``,
``<prefix>_gold``) are created with explicit locations, so the tables
land where the caller says and not in whatever warehouse the session
happens to use.

* Bronze is loaded file by file, exactly once (:mod:`jobgrid.plans.incremental`),
  so a rerun adds only newly arrived files.
* Silver tables and two gold facts (by size, by work type) are created
  only if absent; the other two facts (analysis by industry, postings by
  industry) are replaced on every run.  A full refresh rebuilds every
  layer from all source files.

Layers run strictly in order and an exception in one stops the rest.

Every table keeps its rows in version folders below the location.  A
version counts once it is marked complete; the newest complete one is the
table, and the catalog only points to it.  So a session with an empty
catalog finds all tables again, and a failed write leaves the table as it
was.  Older versions stay on storage; remove them when no reader needs them.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobgrid.operators import gold
from jobgrid.operators.silver import SILVER_JOBS
from jobgrid.plans.incremental import load_many, read_loaded
from jobgrid.sources.specs import SOURCES

# Marks a version folder whose rows are all there.
_COMPLETE = "_COMPLETE"

# Gold facts: name, builder over the silver tables, replaced on every run?
GOLD_FACTS = (
    ("fact_job_analysis_by_industry", lambda s: gold.fact_job_analysis_by_industry(s["job_postings"], s["company_industries"]), True),
    ("fact_postings_by_company_size", lambda s: gold.fact_postings_by_company_size(s["job_postings"], s["companies"]), False),
    ("fact_postings_by_industry", lambda s: gold.fact_postings_by_industry(s["job_postings"], s["company_industries"]), True),
    ("fact_postings_by_work_type", lambda s: gold.fact_postings_by_work_type(s["job_postings"]), False),
)


@dataclass(frozen=True)
class Layout:
    """Where one pipeline instance keeps its namespaces, tables and progress."""

    prefix: str
    location: str

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def folder(self, layer: str, name: str) -> str:
        return f"{self.location}/{self.schema(layer)}/{name}"

    def checkpoint(self, name: str, version: str) -> str:
        return f"{self.location}/_progress/{self.prefix}/{name}/{version.rsplit('/', 1)[-1]}"


def _path(spark: SparkSession, name: str):
    """A Hadoop path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(folder: str) -> str:
    """A folder for the next version of the table kept in ``folder``."""
    return f"{folder}/v{time.time_ns()}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of the table kept in ``folder``."""
    path, files = _path(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    complete = [n for n in names if files.exists(_path(spark, f"{folder}/{n}/{_COMPLETE}")[0])]
    return f"{folder}/{max(complete)}" if complete else None


def mark_complete(spark: SparkSession, version: str) -> None:
    marker, files = _path(spark, f"{version}/{_COMPLETE}")
    if not files.exists(marker):
        files.create(marker).close()


def publish(spark: SparkSession, table: str, version: str, schema: StructType) -> None:
    """Mark a version complete and let the catalog's table point to it."""
    mark_complete(spark, version)
    if spark.catalog.tableExists(table) and spark.table(table).schema == schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=version, source="parquet", schema=schema)
    spark.catalog.refreshTable(table)


def create_layers(spark: SparkSession, layout: Layout) -> None:
    """Create the three namespaces if absent."""
    for layer in ("bronze", "silver", "gold"):
        name = layout.schema(layer)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{layout.location}/{name}'")


def load_bronze_layer(
    spark: SparkSession, layout: Layout, landing_root: str, full_refresh: bool = False, accept: dict[str, Column] | None = None
) -> None:
    """Load newly arrived files of every source into its bronze table.

    The eight sources load concurrently, each into its table's current
    version.  A full refresh loads every file again, into a new version
    with its own progress tracking.  ``accept`` names, for some sources, the
    condition that raw rows must meet; others are left out.
    """
    loads = []
    for spec in SOURCES:
        folder = layout.folder("bronze", spec.name)
        version = (None if full_refresh else current_version(spark, folder)) or new_version(folder)
        loads.append((spec, f"{landing_root}/{spec.name}", version, layout.checkpoint(spec.name, version)))
    load_many(spark, loads, accept)
    for spec, _, version, _ in loads:
        publish(spark, layout.table("bronze", spec.name), version, spec.bronze_schema())


def bronze_frames(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Committed bronze rows of every source, read through the load log."""
    return {s.name: read_loaded(spark, s, current_version(spark, layout.folder("bronze", s.name))) for s in SOURCES}


def silver_frame(spark: SparkSession, layout: Layout, source: str) -> DataFrame:
    """Committed silver rows that came from ``source``."""
    spec = next(s for s in SOURCES if s.name == source)
    schema = SILVER_JOBS[source](spark.createDataFrame([], spec.bronze_schema())).schema
    return spark.read.schema(schema).parquet(current_version(spark, layout.folder("silver", spec.silver_table)))


def write_tables(spark: SparkSession, layout: Layout, layer: str, writes: list[tuple[str, DataFrame, bool]]) -> None:
    """Write ``(name, frame, replace)`` as tables of a layer, in concurrent Spark jobs.

    Without ``replace`` an existing table keeps its rows.  The tables of one
    layer do not depend on each other, so their jobs share the cluster
    instead of queueing; the first failure is raised after all writes have
    finished.
    """
    def write(item: tuple[str, DataFrame, bool]) -> None:
        name, df, replace = item
        folder = layout.folder(layer, name)
        version = None if replace else current_version(spark, folder)
        if version is None:
            version = new_version(folder)
            df.write.parquet(version)
        publish(spark, layout.table(layer, name), version, spark.read.parquet(version).schema)

    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        for future in [pool.submit(write, w) for w in writes]:
            future.result()


def build_silver_layer(spark: SparkSession, layout: Layout, full_refresh: bool = False) -> None:
    """Clean each bronze table into silver; existing silver tables are kept unless refreshing."""
    bronze = bronze_frames(spark, layout)
    writes = [(s.silver_table, SILVER_JOBS[s.name](bronze[s.name]), full_refresh) for s in SOURCES]
    write_tables(spark, layout, "silver", writes)


def build_gold_layer(spark: SparkSession, layout: Layout, full_refresh: bool = False) -> None:
    """Aggregate silver into the four fact tables."""
    silver = {spec.name: spark.table(layout.table("silver", spec.silver_table)) for spec in SOURCES}
    write_tables(spark, layout, "gold", [(name, build(silver), replace or full_refresh) for name, build, replace in GOLD_FACTS])


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """``(layer, table_name, row_count)`` for every table the pipeline writes."""
    parts = []
    bronze = bronze_frames(spark, layout)
    for spec in SOURCES:
        parts.append(("bronze", spec.name, bronze[spec.name]))
    for spec in SOURCES:
        parts.append(("silver", spec.silver_table, spark.table(layout.table("silver", spec.silver_table))))
    for name, _, _ in GOLD_FACTS:
        parts.append(("gold", name, spark.table(layout.table("gold", name))))
    frames = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in parts
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def refresh_all_layers(
    spark: SparkSession,
    landing_root: str,
    location: str,
    prefix: str = "jobgrid",
    full_refresh: bool = False,
) -> DataFrame:
    """Run bronze, silver and gold in order; return each written table's row count.

    ``landing_root/<source>`` holds each source's files (CSV or JSON
    arrays); ``location`` is the folder that holds the namespaces.
    """
    layout = Layout(prefix, location.rstrip("/"))
    create_layers(spark, layout)
    load_bronze_layer(spark, layout, landing_root, full_refresh)
    build_silver_layer(spark, layout, full_refresh)
    build_gold_layer(spark, layout, full_refresh)
    return table_counts(spark, layout)


def gold_reports(spark: SparkSession, location: str, prefix: str = "jobgrid", industry: str | None = None) -> dict[str, DataFrame]:
    """The dashboard's reports read from the stored gold tables.

    The four gold tables are cached in the session (and re-cached, so a
    rebuild is picked up), since every report reads one of them.  Each
    report is a lazy DataFrame.
    """
    from jobgrid.operators import reports

    layout = Layout(prefix, location.rstrip("/"))
    facts = {}
    for name, _, _ in GOLD_FACTS:
        table = layout.table("gold", name)
        spark.catalog.refreshTable(table)
        if spark.catalog.isCached(table):
            spark.catalog.uncacheTable(table)
        spark.catalog.cacheTable(table)
        facts[name] = spark.table(table)
    analysis = facts["fact_job_analysis_by_industry"]
    out = {
        "report_company_sizes": reports.report_company_sizes(facts["fact_postings_by_company_size"]),
        "report_top_industries": reports.report_top_industries(facts["fact_postings_by_industry"]),
        "report_work_types": reports.report_work_types(facts["fact_postings_by_work_type"]),
        "report_work_type_share": reports.report_work_type_share(facts["fact_postings_by_work_type"]),
        "report_industry_list": reports.report_industry_list(analysis),
        "report_top_titles_all": reports.report_top_titles_all(analysis),
        "report_top_salaries_all": reports.report_top_salaries_all(analysis),
    }
    if industry:
        out["report_industry_detail"] = reports.report_industry_detail(analysis, industry)
        out["report_top_titles"] = reports.report_top_titles(analysis, industry)
        out["report_top_salaries"] = reports.report_top_salaries(analysis, industry)
    return out
