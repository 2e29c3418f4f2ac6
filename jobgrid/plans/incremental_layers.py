"""The layered pipeline following its sources: every run carries only what is new through all layers.

Each layer is a stream that reads the one below and remembers how far it has
come, so a run that stops anywhere goes on from there, and a run without new
files changes nothing.

* Bronze takes newly arrived files, silver newly arrived bronze rows; both
  are appended to and never written again.
* Gold is kept current from changes.  New postings are counted once per
  company, title and work type; these counts are stored.  A new posting meets
  all companies known so far, and a company that arrives after its postings
  meets the stored counts of these, not the postings themselves.

The totals behind gold hold sums and maxima, which new rows only add to.  One
figure can also lose rows: a title's postings at companies without an
industry, when such a company gets one.  It is counted anew, for the titles
concerned.

Postings whose text cannot be typed would stop the load.  On request they are
set aside instead, each once, with the rules they break; corrected rows come
in again with a later file.

The namespaces are those of :mod:`jobgrid.plans.layers`, but a prefix belongs
to one way of refreshing: here all four gold tables follow every arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgrid.functions import to_integer
from jobgrid.operators.silver import SILVER_JOBS
from jobgrid.operators.validation import broken_typing_rules
from jobgrid.plans.incremental import ANY_AGE, raw_stream
from jobgrid.plans.layers import (
    Layout,
    create_layers,
    current_version,
    load_bronze_layer,
    mark_complete,
    new_version,
    publish,
)
from jobgrid.sources.specs import SOURCES, SourceSpec

MEASURES = "n_jobs long, salary_max long, salary_sum long, salary_n long"
POSTING_COUNTS = f"company_id long, title string, formatted_work_type string, {MEASURES}, batch long"
COMPANY_LABELS = "kind string, company_id long, label string, listed long, batch long"
#: ``kind`` is industry, size or work_type; unlisted holds postings whose company has no industry.
TOTALS = f"kind string, title string, label string, {MEASURES}, batch long"
QUARANTINE = "job_postings_quarantine"
GOLD_TABLES = [
    "fact_job_analysis_by_industry",
    "fact_postings_by_company_size",
    "fact_postings_by_industry",
    "fact_postings_by_work_type",
]


def _silver_rows(spark: SparkSession, spec: SourceSpec, bronze: DataFrame | None = None) -> DataFrame:
    return SILVER_JOBS[spec.name](bronze if bronze is not None else spark.createDataFrame([], spec.bronze_schema()))


def _new_rows(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows that a stream appends to ``folder``, as a stream."""
    return spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(folder)


def load_bronze_with_quarantine(spark: SparkSession, layout: Layout, landing_root: str) -> None:
    """Load new files into bronze, and postings with typing errors into the quarantine table.

    Both read the same files and remember by themselves which they have
    read, so a stop between them neither loses nor repeats a row.
    """
    load_bronze_layer(spark, layout, landing_root, accept={"job_postings": F.size(broken_typing_rules()) == 0})
    folder = layout.folder("bronze", QUARANTINE)
    version = current_version(spark, folder) or new_version(folder)
    spec = next(s for s in SOURCES if s.name == "job_postings")
    raw = raw_stream(spark, spec, f"{landing_root}/{spec.name}")
    bad = raw.select("*", broken_typing_rules().alias("broken_rules"), F.col("_metadata.file_name").alias("source_file")).where("size(broken_rules) > 0")
    writer = bad.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
    query = writer.option("checkpointLocation", layout.checkpoint(QUARANTINE, version)).start(version)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    publish(spark, layout.table("bronze", QUARANTINE), version, bad.schema)


def quarantined_postings(spark: SparkSession, layout: Layout) -> DataFrame:
    """The raw postings set aside so far, with ``broken_rules`` and the file that brought them."""
    return spark.read.schema(spark.table(layout.table("bronze", QUARANTINE)).schema).parquet(current_version(spark, layout.folder("bronze", QUARANTINE)))


def append_silver(spark: SparkSession, layout: Layout) -> None:
    """Clean the bronze rows that are new since the last run and append them to all eight silver tables."""
    queries = []
    for spec in SOURCES:
        folder = layout.folder("silver", spec.silver_table)
        version = current_version(spark, folder) or new_version(folder)
        rows = _new_rows(spark, current_version(spark, layout.folder("bronze", spec.name)), spec.bronze_schema())
        writer = _silver_rows(spark, spec, rows).writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
        writer = writer.option("checkpointLocation", layout.checkpoint(f"silver-{spec.silver_table}", version))
        queries.append((spec, version, writer.start(version)))
    for _, _, query in queries:
        query.awaitTermination()
    for spec, version, query in queries:
        if query.exception() is not None:
            raise query.exception()
        publish(spark, layout.table("silver", spec.silver_table), version, _silver_rows(spark, spec).schema)


def _added(rows: DataFrame, *keys: str) -> DataFrame:
    """Measures of several groups of postings taken together."""
    return rows.groupBy(*keys).agg(
        F.sum("n_jobs").alias("n_jobs"),
        F.max("salary_max").alias("salary_max"),
        F.sum("salary_sum").alias("salary_sum"),
        F.sum("salary_n").alias("salary_n"),
    )


def _at_labels(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Totals of postings under their company's labels; a label listed twice counts its postings twice."""
    return postings.join(labels.drop("batch"), "company_id").select(
        "kind",
        F.when(F.col("kind") == "industry", F.col("title")).alias("title"),
        "label",
        "salary_max",
        *((F.col(c) * F.col("listed")).alias(c) for c in ("n_jobs", "salary_sum", "salary_n")),
    )


def _unlisted(before: DataFrame, postings: DataFrame, industries: DataFrame, is_new: Column) -> DataFrame:
    """Totals per title of postings whose company has no industry.

    Titles at companies that just got their first industry are counted from
    all stored postings, the others from ``before`` and the new ones.
    """
    known = industries.where(~is_new).select("company_id").distinct()
    found = industries.where(is_new).select("company_id").distinct().join(known, "company_id", "left_anti")
    recount = postings.where(~is_new).join(found, "company_id", "left_semi").select(F.col("title").alias("again")).distinct()
    same = F.col("title").eqNullSafe(F.col("again"))
    without = postings.join(industries.select("company_id").distinct(), "company_id", "left_anti").select("title", "is_new", *before.columns[1:])
    kept = before.withColumn("is_new", F.lit(True)).unionByName(without.where("is_new")).join(recount, same, "left_anti")
    return _added(kept.unionByName(without.join(recount, same, "left_semi")), "title")


def _changes(spark: SparkSession, layout: Layout) -> DataFrame:
    """One stream of what is new for gold: postings, industries of companies and sizes of companies."""

    def silver(name: str) -> DataFrame:
        spec = next(s for s in SOURCES if s.name == name)
        return _new_rows(spark, current_version(spark, layout.folder("silver", spec.silver_table)), _silver_rows(spark, spec).schema)

    postings = silver("job_postings").select(
        F.lit("posting").alias("kind"), "company_id", "title", "formatted_work_type", "job_id", F.col("max_salary").cast("long").alias("max_salary")
    )
    company = to_integer("company_id").alias("company_id")
    industries = silver("company_industries").select(F.lit("industry").alias("kind"), company, F.col("industry").alias("label"))
    sizes = silver("companies").where("company_size IS NOT NULL")
    sizes = sizes.select(F.lit("size").alias("kind"), company, F.col("company_size").cast("long").cast("string").alias("label"))
    return postings.unionByName(industries, True).unionByName(sizes, True)


def _update_gold(layout: Layout, changes: DataFrame, batch: int) -> None:
    """Bring totals and gold tables from the state after the batch before to the state after this one.

    Everything is written under the batch's number, so a batch that is
    repeated after a stop replaces what it had written.
    """
    spark = changes.sparkSession
    folder = {name: layout.folder("state", name) for name in ("posting_counts", "company_labels", "totals")}
    counts = changes.where("kind = 'posting'").groupBy("company_id", "title", "formatted_work_type").agg(
        F.count("job_id").alias("n_jobs"),
        F.max("max_salary").alias("salary_max"),
        F.sum("max_salary").alias("salary_sum"),
        F.count("max_salary").alias("salary_n"),
    )
    counts.write.mode("overwrite").parquet(f"{folder['posting_counts']}/batch={batch}")
    labels = changes.where("kind != 'posting' AND company_id IS NOT NULL").groupBy("kind", "company_id", "label")
    labels.agg(F.count("*").alias("listed")).write.mode("overwrite").parquet(f"{folder['company_labels']}/batch={batch}")

    is_new = F.col("batch") == batch
    postings = spark.read.schema(POSTING_COUNTS).parquet(folder["posting_counts"]).where(F.col("batch") <= batch)
    labels = spark.read.schema(COMPANY_LABELS).parquet(folder["company_labels"]).where(F.col("batch") <= batch)
    if batch:
        before = spark.read.schema(TOTALS).parquet(f"{folder['totals']}/batch={batch - 1}").drop("batch")
    else:
        before = spark.createDataFrame([], TOTALS).drop("batch")

    work_types = postings.where(is_new & F.col("formatted_work_type").isNotNull())
    grown = (
        before.where("kind != 'unlisted'")
        .unionByName(_at_labels(postings.where(is_new), labels))
        .unionByName(_at_labels(postings.where(~is_new), labels.where(is_new)))
        .unionByName(work_types.withColumns({"kind": F.lit("work_type"), "title": F.lit(None), "label": F.col("formatted_work_type")}).select(before.columns))
    )
    unlisted = _unlisted(
        before.where("kind = 'unlisted'").drop("kind", "label"), postings.withColumn("is_new", is_new), labels.where("kind = 'industry'"), is_new
    )
    totals = _added(grown, "kind", "title", "label").unionByName(unlisted.withColumn("kind", F.lit("unlisted")), True)
    totals.write.mode("overwrite").parquet(f"{folder['totals']}/batch={batch}")

    versions = {name: f"{layout.folder('gold', name)}/v{batch:019d}" for name in GOLD_TABLES}
    for name, rows in _gold_from_totals(spark.read.schema(TOTALS).parquet(f"{folder['totals']}/batch={batch}")).items():
        rows.write.mode("overwrite").parquet(versions[name])
    for version in versions.values():
        mark_complete(spark, version)


def _gold_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    analysis = _added(totals.where("kind IN ('industry', 'unlisted')"), "title", F.col("label").alias("industry"))
    by_label = {kind: _added(totals.where(F.col("kind") == kind), "label") for kind in ("size", "industry", "work_type")}
    return {
        "fact_job_analysis_by_industry": analysis.select(
            "title",
            "industry",
            F.col("n_jobs").alias("total_postings"),
            F.col("salary_max").alias("peak_salary"),
            F.try_divide(F.col("salary_sum").cast("double"), F.col("salary_n")).alias("avg_max_salary"),
        ),
        "fact_postings_by_company_size": by_label["size"]
        .select(F.col("label").cast("long").alias("company_size"), F.col("n_jobs").alias("job_count"))
        .orderBy("company_size"),
        "fact_postings_by_industry": by_label["industry"]
        .select(F.col("label").alias("industry"), F.col("n_jobs").alias("total_offers"))
        .orderBy(F.desc("total_offers"), F.asc_nulls_last("industry")),
        "fact_postings_by_work_type": by_label["work_type"]
        .select(F.col("label").alias("formatted_work_type"), F.col("n_jobs").alias("job_count"))
        .orderBy(F.desc("job_count"), "formatted_work_type"),
    }


def follow_gold(spark: SparkSession, layout: Layout) -> None:
    """Take the silver rows that are new since the last run into the four gold tables."""
    query = (
        _changes(spark, layout)
        .writeStream.foreachBatch(lambda changes, batch: _update_gold(layout, changes, batch))
        .option("checkpointLocation", layout.checkpoint("gold", "changes"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    for name in GOLD_TABLES:
        version = current_version(spark, layout.folder("gold", name))
        if version:
            publish(spark, layout.table("gold", name), version, spark.read.parquet(version).schema)


def gold_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """The rows of all four gold tables: fact, title, label, postings, peak_salary, avg_max_salary."""

    def rows(name: str, label: str, count: str, **more: str) -> DataFrame:
        nothing = {"title": "string", "peak_salary": "long", "avg_max_salary": "double"}
        known = {c: F.col(c) if c in more else F.lit(None).cast(kind) for c, kind in nothing.items()}
        return spark.table(layout.table("gold", name)).select(
            F.lit(name).alias("fact"),
            known["title"].alias("title"),
            F.col(label).cast("string").alias("label"),
            F.col(count).alias("postings"),
            known["peak_salary"].alias("peak_salary"),
            known["avg_max_salary"].alias("avg_max_salary"),
        )

    return (
        rows("fact_job_analysis_by_industry", "industry", "total_postings", title="", peak_salary="", avg_max_salary="")
        .unionByName(rows("fact_postings_by_company_size", "company_size", "job_count"))
        .unionByName(rows("fact_postings_by_industry", "industry", "total_offers"))
        .unionByName(rows("fact_postings_by_work_type", "formatted_work_type", "job_count"))
    )


def refresh_layers_incrementally(
    spark: SparkSession, landing_root: str, location: str, prefix: str = "jobgrid", quarantine: bool = False
) -> DataFrame:
    """Carry newly arrived files of ``landing_root/<source>`` through all layers; return the gold rows.

    ``location`` is the folder that holds the namespaces.  With
    ``quarantine`` postings with typing errors are set aside; without it they
    fail the run.
    """
    layout = Layout(prefix, location.rstrip("/"))
    create_layers(spark, layout)
    if quarantine:
        load_bronze_with_quarantine(spark, layout, landing_root)
    else:
        load_bronze_layer(spark, layout, landing_root)
    append_silver(spark, layout)
    follow_gold(spark, layout)
    return gold_rows(spark, layout)
