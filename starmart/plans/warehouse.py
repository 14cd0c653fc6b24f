"""Warehouse jobs: bronze and silver loads, full and incremental gold builds.

A ``Warehouse`` is a folder with one subfolder per layer and table. Jobs
replace tables through staging folders, record a load log, and keep the
state an incremental run needs (the delivered lines and the high-water
mark) next to the fact, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

import datetime as _dt
import time
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY, join_key
from starmart.operators import incremental
from starmart.plans import deltas as deltas_sql
from starmart.plans import marts, order_feeds, staging
from starmart.plans.checks import CHECKS, ROW_CHECKS, Layers, faulty_rows
from starmart.plans.clock import EXTRACT_CLOCK, Clock
from starmart.plans.deliveries import next_delivery_reader, next_delivery_sql
from starmart.schemas import BRONZE_DDL, EXTRACTS, FACT_COLUMNS, GOLD_DDL, LINE_CHANGES_DDL, SILVER_DDL
from starmart.session import work_folder
from starmart.sources import csv as csv_source
from starmart.sources import delta_files, storage
from starmart.sources.storage import MONTH_COLUMN
from starmart.sources.tables import read_extract

FACT_KEYS = ["order_number"]
# Files are ordered by customer then product; the order number only spreads rows
# that share both keys (such as lines on two unknown members) over several tasks.
FACT_CLUSTER = ["customer_key", "product_key", "order_number"]

# Every delta line that the fact has taken in or rejected, as parsed.
DELIVERED_DDL = (
    "file_name STRING, line_no INT, accepted BOOLEAN, reason STRING, "
    + ", ".join(f"{name} {kind}" for name, kind in delta_files.DELTA_FIELDS)
    + ", delivered_at TIMESTAMP_NTZ, line STRING"
)
MARK_DDL = "mark TIMESTAMP_NTZ, rows BIGINT, recorded_at TIMESTAMP_NTZ"
LOAD_LOG_DDL = (
    "job STRING, run_id STRING, table_name STRING, rows BIGINT, status STRING, "
    "started_at TIMESTAMP_NTZ, seconds DOUBLE, error STRING"
)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of a warehouse: ``<root>/<layer>/<table>``.

    The fact is partitioned by order month. With ``order_buckets`` a full
    build also splits each month into so many hash buckets of the order
    number, and a merge of re-sent orders rewrites only the (month, bucket)
    folders holding them; use it once months have grown to many files.
    Merges follow the layout that the stored fact has. With ``change_log``,
    a folder, each merge into the fact records there which rows it removed and
    added.
    """

    root: str
    order_buckets: int = 0
    change_log: str | None = None

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def scratch(self) -> str:
        return self.root

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))

    def fact(self, spark: SparkSession) -> DataFrame:
        """The stored fact with the fact's columns (the month column left out)."""
        return self.read(spark, "gold", "fact_sales").select(*FACT_COLUMNS)


# ------------------------------------------------------------------ load log


@dataclass
class LogEntry:
    table_name: str
    rows: int | None
    status: str
    started_at: _dt.datetime
    seconds: float
    error: str | None = None


def _write_log(spark: SparkSession, wh: Warehouse, job: str, run_id: str, entries: list[LogEntry]) -> None:
    rows = [(job, run_id, e.table_name, e.rows, e.status, e.started_at, e.seconds, e.error) for e in entries]
    spark.createDataFrame(rows, LOAD_LOG_DDL).write.mode("append").parquet(wh.path("logs", "load_log"))


def _run_logged(
    spark: SparkSession,
    wh: Warehouse,
    job: str,
    steps: list[tuple[str, Callable[[], int]]],
) -> list[LogEntry]:
    """Run table loads in order, logging rows and duration per table and in total.

    A failure is logged with status ``failed``; later tables are not
    attempted and the error is raised after the log is written.
    """
    run_id = uuid.uuid4().hex
    entries: list[LogEntry] = []
    job_start, t_job = _dt.datetime.now(), time.monotonic()
    failure: Exception | None = None
    for table, step in steps:
        start, t0 = _dt.datetime.now(), time.monotonic()
        try:
            rows = step()
            entries.append(LogEntry(table, rows, "ok", start, time.monotonic() - t0))
        except Exception as exc:
            entries.append(LogEntry(table, None, "failed", start, time.monotonic() - t0, f"{type(exc).__name__}: {exc}"))
            failure = exc
            break
    total_status = "failed" if failure else "ok"
    total_rows = sum(e.rows or 0 for e in entries)
    _write_log(spark, wh, job, run_id, [*entries, LogEntry("*", total_rows, total_status, job_start, time.monotonic() - t_job)])
    if failure is not None:
        raise failure
    return entries


def load_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, "logs", "load_log")


# ------------------------------------------------------------------- loads


def parquet_extract_reader(spark: SparkSession, root: str) -> Callable[[str], DataFrame]:
    return lambda table: read_extract(spark, root, table)


class CsvExtractReader:
    """Reads CSV extracts by table name; parsed rows are staged under ``scratch``."""

    def __init__(self, spark: SparkSession, paths: dict[str, str], scratch: str, max_errors: int = 0):
        self.spark, self.paths, self.scratch, self.max_errors = spark, paths, scratch, max_errors
        self.staged: list[str] = []

    def __call__(self, table: str) -> DataFrame:
        staging = storage.new_staging_path(self.scratch, f"csv-{table}")
        self.staged.append(staging)
        return csv_source.csv_bulk_load(self.spark, self.paths[table], BRONZE_DDL[table], staging, self.max_errors)

    def cleanup(self) -> None:
        for path in self.staged:
            if storage.path_exists(self.spark, path):
                storage.remove_staging(self.spark, path)
        self.staged = []


def csv_extract_reader(spark: SparkSession, paths: dict[str, str], scratch: str, max_errors: int = 0) -> CsvExtractReader:
    return CsvExtractReader(spark, paths, scratch, max_errors)


def load_bronze(spark: SparkSession, wh: Warehouse, reader: Callable[[str], DataFrame]) -> DataFrame:
    """Replace the six bronze tables with the extracts, unchanged; return the load log.

    Each table is written to staging first, so a failed table keeps its old
    contents while the tables loaded before it keep their new ones.
    """
    steps = [
        (t, (lambda t=t: storage.staged_replace(spark, reader(t).select(*[c.split()[0] for c in BRONZE_DDL[t].split(", ")]), wh.path("bronze", t), wh.scratch)))
        for t in EXTRACTS
    ]
    try:
        entries = _run_logged(spark, wh, "load_bronze", steps)
    finally:
        cleanup = getattr(reader, "cleanup", None)
        if cleanup is not None:
            cleanup()
    return spark.createDataFrame(
        [(e.table_name, e.rows, e.status) for e in entries], "table_name STRING, rows_loaded BIGINT, status STRING"
    )


def bronze_reader(spark: SparkSession, wh: Warehouse) -> Callable[[str], DataFrame]:
    return lambda table: spark.read.schema(BRONZE_DDL[table]).parquet(wh.path("bronze", table))


def silver_models(read: Callable[[str], DataFrame], clock: Clock, variant: str = "declarative") -> dict[str, DataFrame]:
    return staging.silver_models(read, clock, variant)


def load_silver(spark: SparkSession, wh: Warehouse, clock: Clock = EXTRACT_CLOCK, variant: str = "declarative") -> DataFrame:
    """Rebuild the six silver tables from bronze; return the load log."""
    models = silver_models(bronze_reader(spark, wh), clock, variant)
    steps = [(t, (lambda t=t: storage.staged_replace(spark, models[t], wh.path("silver", t), wh.scratch))) for t in EXTRACTS]
    entries = _run_logged(spark, wh, "load_silver", steps)
    return spark.createDataFrame([(e.table_name, e.rows) for e in entries], "table_name STRING, rows_written BIGINT")


def silver_reader(spark: SparkSession, wh: Warehouse) -> Callable[[str], DataFrame]:
    return lambda table: spark.read.schema(SILVER_DDL[table]).parquet(wh.path("silver", table))


# ------------------------------------------------------------------- gold


def dimension_rows(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Stored dimension rows without their unknown members (product, customer)."""
    products = wh.read(spark, "gold", "dim_products").where(F.col("product_key") != UNKNOWN_KEY)
    customers = wh.read(spark, "gold", "dim_customers").where(F.col("customer_key") != UNKNOWN_KEY)
    return products, customers


def dimension_models(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_customers": marts.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": marts.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
    }


def build_warehouse_full(spark: SparkSession, wh: Warehouse, silver: dict[str, DataFrame]) -> DataFrame:
    """Write both dimensions and the month-partitioned, clustered fact; return row counts.

    All three tables are written to staging folders first and replace the
    stored ones only after every one has succeeded. The fact is built from
    the staged dimensions, so dimension logic runs once. The incremental
    state is reset before the swap: should the job stop in between, the next
    run applies the delta files to the old fact again, which changes nothing.
    """
    staged = {name: storage.stage_rows(df, wh.scratch, name) for name, df in dimension_models(silver).items()}
    products = spark.read.parquet(staged["dim_products"]).where(F.col("product_key") != UNKNOWN_KEY)
    customers = spark.read.parquet(staged["dim_customers"]).where(F.col("customer_key") != UNKNOWN_KEY)
    fact = storage.with_partitions(
        marts.fact_sales(silver["crm_sales_details"], products, customers, marts.busy_customers(silver["crm_sales_details"])), "order_date", "order_number", wh.order_buckets
    )
    staged["fact_sales"] = storage.stage_table(
        fact, wh.scratch, "fact_sales", storage.partition_columns(wh.order_buckets), FACT_CLUSTER, hash_keys=["customer_key", "product_key"]
    )

    reset_incremental_state(spark, wh)
    for name, path in staged.items():
        storage.swap_table(spark, path, wh.path("gold", name), wh.scratch)
    counts = [(name, wh.read(spark, "gold", name).count()) for name in staged]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def build_warehouse(
    spark: SparkSession,
    wh: Warehouse,
    silver: dict[str, DataFrame],
    delta_lines: DataFrame | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """The daily run: bring the gold layer up to the silver tables, then apply delta files.

    The first run, or one with ``full_refresh``, builds everything. Later
    runs replace the dimensions, re-key the stored lines that this affects
    and merge the delta lines not yet applied. Returns the stored fact.
    """
    if full_refresh or not storage.is_table(spark, wh.path("gold", "fact_sales")):
        build_warehouse_full(spark, wh, silver)
    else:
        refresh_dimensions(spark, wh, silver)
    if delta_lines is not None:
        apply_delta_files(spark, wh, delta_lines)
    return wh.fact(spark)


def refresh_dimensions(spark: SparkSession, wh: Warehouse, silver: dict[str, DataFrame]) -> list[object]:
    """Replace both dimensions and re-key the fact lines that now match other rows; return the rewritten months.

    Only orders with a line of a changed customer or product number are
    keyed again. The dimensions are swapped last: a run that stops before
    finds the same changes when it starts again.
    """
    staged = {name: storage.stage_rows(df, wh.scratch, name) for name, df in dimension_models(silver).items()}
    products = spark.read.parquet(staged["dim_products"]).where(F.col("product_key") != UNKNOWN_KEY)
    customers = spark.read.parquet(staged["dim_customers"]).where(F.col("customer_key") != UNKNOWN_KEY)
    old_products, old_customers = dimension_rows(spark, wh)

    def versions(rows: DataFrame) -> DataFrame:
        return rows.select(join_key("product_number").alias("number"), "product_key", "valid_from", "valid_to")

    no_flag = F.lit(False)
    ids = incremental.changed_keys(old_customers, customers, ["customer_id"], ["customer_key"], no_flag)
    numbers = incremental.changed_keys(
        versions(old_products), versions(products), ["number"], ["product_key", "valid_from", "valid_to"], no_flag
    )
    sales = current_sales(spark, wh, silver["crm_sales_details"])
    found: list[str] = []

    def kept(rows: DataFrame, name: str) -> DataFrame:
        found.append(storage.stage_rows(rows, wh.scratch, name))
        return spark.read.parquet(found[-1])

    ids = kept(ids.where("customer_id IS NOT NULL").select(F.col("customer_id").alias("sls_cust_id")), "changed-customers")
    numbers = kept(numbers.where("number IS NOT NULL").select("number"), "changed-products")
    keyed = sales.select("sls_ord_num", "sls_cust_id", join_key("sls_prd_key").alias("number"))
    affected = incremental.few_rows_of_keys(keyed.select("sls_ord_num", "sls_cust_id"), ids, ["sls_cust_id"]).select("sls_ord_num").union(
        incremental.few_rows_of_keys(keyed.select("sls_ord_num", "number"), numbers, ["number"]).select("sls_ord_num")
    )
    orders = kept(affected.distinct(), "affected-orders")
    fresh = marts.fact_sales(incremental.few_rows_of_keys(sales, orders, ["sls_ord_num"]), products, customers)
    months = incremental.merge_into_month_table(
        spark, wh.path("gold", "fact_sales"), fresh, FACT_KEYS, FACT_COLUMNS, wh.scratch, cluster_by=FACT_CLUSTER,
        change_log=wh.change_log,
    )
    for path in found:
        storage.remove_staging(spark, path)
    for name, path in staged.items():
        storage.swap_table(spark, path, wh.path("gold", name), wh.scratch)
    return months


def write_fact_month_partitioned(spark: SparkSession, fact: DataFrame, path: str, scratch: str) -> DataFrame:
    """Store the fact partitioned by order month and clustered by its keys; report each month.

    The report reads back the stored table: only the month column (from the
    folder names) and the amount column are scanned.
    """
    storage.staged_replace(spark, storage.with_month(fact, "order_date"), path, scratch, [MONTH_COLUMN], FACT_CLUSTER)
    return (
        spark.read.parquet(path)
        .groupBy(MONTH_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("bigint").alias("sales_amount_sum"))
    )


# ------------------------------------------------------------ incremental


# What an incremental run remembers: the lines and changes taken in, which feed spoke last on each order, and the marks.
STATE_DDL = {
    "delivered_lines": DELIVERED_DDL, "line_changes": LINE_CHANGES_DDL, "order_ledger": order_feeds.LEDGER_DDL, "high_water_mark": MARK_DDL,
}


def reset_incremental_state(spark: SparkSession, wh: Warehouse) -> None:
    """Forget both feeds, so that the next runs apply them to the new fact from the start."""
    for name, ddl in STATE_DDL.items():
        storage.staged_replace(spark, spark.createDataFrame([], ddl), wh.path("state", name), wh.scratch)


def state(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return spark.read.schema(STATE_DDL[name]).parquet(wh.path("state", name))


def delivered_lines(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The delta lines that earlier runs have applied or rejected."""
    return state(spark, wh, "delivered_lines")


WITHDRAWN_DDL = "file_name STRING, withdrawn_at TIMESTAMP_NTZ"


def standing_lines(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Delta lines without those of withdrawn files. Withdrawals outlast a full build, which applies all other files again."""
    path = wh.path("state", "withdrawn_files")
    if not storage.is_table(spark, path):
        return lines
    return lines.join(spark.read.schema(WITHDRAWN_DDL).parquet(path).select("file_name").distinct(), "file_name", "left_anti").select(*lines.columns)


def applied_files(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The delta files of which lines have been applied or rejected."""
    return delivered_lines(spark, wh).groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("lines")
    )


def stored_mark(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The mark recorded last."""
    return state(spark, wh, "high_water_mark").orderBy(F.desc("recorded_at")).limit(1).select("mark", "rows")


def current_sales(spark: SparkSession, wh: Warehouse, base: DataFrame) -> DataFrame:
    """The staged lines behind the stored fact: of each order what the feeds last said, or its lines in the base extract."""
    ledger = state(spark, wh, "order_ledger")
    decided = order_feeds.decided_lines(ledger, standing_lines(spark, wh, delivered_lines(spark, wh)), state(spark, wh, "line_changes"))
    return incremental.rows_of_keys(base, ledger, order_feeds.ORDER, "left_anti").unionByName(decided)


def apply_feed(spark: SparkSession, wh: Warehouse, new: DataFrame, log: str, named: DataFrame, time: str, feed: str) -> tuple[list[object], object]:
    """Bring every order that ``named`` rows of a feed speak of up to date; return the rewritten months and the newest stamp.

    ``new`` rows go to the feed's log. Each order is built from all that both
    feeds have said about it. The merge comes first, then the ledger, then the
    log: a job that stops in between takes the rows in again, which gives the
    same fact.
    """
    logs = {name: state(spark, wh, name) for name in ("delivered_lines", "line_changes")}
    logs[log] = logs[log].unionByName(new)
    entries = order_feeds.ledger_entries(named, time, feed)
    ledger = incremental.rows_of_keys(state(spark, wh, "order_ledger"), named, order_feeds.ORDER).unionByName(entries)
    lines = order_feeds.decided_lines(ledger, standing_lines(spark, wh, logs["delivered_lines"]), logs["line_changes"])
    observed = Observation("batch_stamps")
    months = incremental.merge_into_month_table(
        spark, wh.path("gold", "fact_sales"), marts.fact_sales(lines, *dimension_rows(spark, wh)), FACT_KEYS, FACT_COLUMNS, wh.scratch,
        removals=named.select(F.col("sls_ord_num").alias("order_number")), cluster_by=FACT_CLUSTER,
        observe=(observed, [F.max("dwh_create_date").alias("mark")]), change_log=wh.change_log,
    )
    entries.write.mode("append").parquet(wh.path("state", "order_ledger"))
    new.write.mode("append").parquet(wh.path("state", log))
    return months, observed.get.get("mark")


def delta_batch(accepted: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows of the latest delivery of each order among ``accepted`` lines.

    Files order by (delivered_at, file_name); an order keeps only the lines
    of the last file containing it, repeats included.
    """
    return marts.fact_sales(order_feeds.latest_deliveries(accepted), products, customers)


def apply_delta_files(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    max_rejects: int = 0,
) -> list[object]:
    """Apply delta lines to the stored fact; lines applied before are skipped.

    A line is known by its file and number, so a file may arrive in parts.
    Each order that new lines name is built from all its delivered lines,
    old and new: its latest delivery counts, whatever order the files arrive
    in, unless the feed of line changes has spoken of it since. New lines are
    recorded after the merge, rejected ones with their reason. Returns the
    touched months.
    """
    seen = delivered_lines(spark, wh)
    position = ["file_name", "line_no"]
    parsed = delta_files.parse_delta_lines(lines.dropDuplicates(position), keep_source=True)
    staged = storage.stage_rows(parsed.join(seen.select(*position), position, "left_anti"), wh.scratch, "deltas")
    new = spark.read.schema(DELIVERED_DDL).parquet(staged)
    months, stamp = [], None
    try:
        if not new.isEmpty():
            delta_files.enforce_reject_limit(new.select(*lines.columns), max_rejects)
            named = standing_lines(spark, wh, new.where("accepted"))
            months, stamp = apply_feed(spark, wh, new, "delivered_lines", named, "delivered_at", order_feeds.DELTA_FILES)
        elif not stored_mark(spark, wh).isEmpty():
            return []
        record_high_water_mark(spark, wh, stamp)
    finally:
        storage.remove_staging(spark, staged)
    return months


def record_high_water_mark(spark: SparkSession, wh: Warehouse, batch_mark: object = None) -> None:
    """Store the fact's newest load stamp and row count for the next incremental run.

    An order only gives way to a later delivery, so the mark only moves
    forward: the new mark is the larger
    of the stored one and the batch's newest stamp. Without a stored mark the
    fact's stamp column is scanned once. The row count comes from Parquet
    footers.
    """
    previous = stored_mark(spark, wh).first()
    if previous is None or previous["mark"] is None:
        mark = wh.fact(spark).agg(F.max("dwh_create_date")).first()[0]
    else:
        mark = previous["mark"]
    if batch_mark is not None and (mark is None or batch_mark > mark):
        mark = batch_mark
    rows = wh.fact(spark).count()
    spark.createDataFrame([(mark, rows, _dt.datetime.now())], MARK_DDL).write.mode("append").parquet(wh.path("state", "high_water_mark"))


def replay_by_applying(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Apply the delta files one delivery day at a time; report the fact after each day.

    This is the operational loop (one distributed merge per delivery day, as
    a daily schedule would run it); ``replay_report`` computes the same
    report in a single pass.
    """
    days = [r[0] for r in lines.select(F.to_date("delivered_at").alias("d")).distinct().orderBy("d").collect()]
    report = []
    for day in days:
        todays = lines.where(F.to_date("delivered_at") == F.lit(day))
        orders = (
            delta_files.accepted_lines(todays).where(F.col("sls_ord_num").isNotNull())
            .select(F.col("sls_ord_num").alias("order_number")).distinct()
        )
        stored = wh.fact(spark).select("order_number").distinct().withColumn("_known", F.lit(True))
        counts = (
            orders.join(stored, "order_number", "left")
            .agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("_known")).alias("known"))
            .first()
        )
        apply_delta_files(spark, wh, todays)
        report.append((day, counts["known"], counts["all"] - counts["known"], wh.fact(spark).count()))
    return spark.createDataFrame(report, REPLAY_DDL)


REPLAY_DDL = "delivery_day DATE, orders_replaced BIGINT, orders_added BIGINT, fact_rows BIGINT"


def replay_report(base_fact: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact's size and order changes after each delivery day, in one pass.

    For each (order, day) the day's last file gives the order's fact lines
    after that day; the change against the previous state of the order (its
    previous day, or its base lines) comes from a per-order ``lag``. Daily
    changes then accumulate over the delivery days, a list bounded by the
    calendar.
    """
    accepted = delta_files.accepted_lines(lines).withColumn("day", F.to_date("delivered_at"))
    day_last = incremental.last_delivery_per_key(accepted, ["sls_ord_num", "day"], ["delivered_at", "file_name"])
    staged = order_feeds.stage_lines(day_last, "delivered_at").withColumn("day", F.to_date("dwh_create_date"))
    fact_lines = marts.sales_star(staged.drop("day"), products, customers)
    per_day = fact_lines.groupBy("order_number", F.to_date("dwh_create_date").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    touched = per_day.select("order_number").distinct()
    base_rows = (
        base_fact.join(touched, base_fact["order_number"].eqNullSafe(touched["order_number"]), "left_semi")
        .groupBy("order_number").agg(F.count(F.lit(1)).alias("base_rows"))
    )
    w = Window.partitionBy("order_number").orderBy("day")
    with_prev = (
        per_day.join(base_rows, per_day["order_number"].eqNullSafe(base_rows["order_number"]), "left")
        .select(per_day["order_number"], "day", "rows", F.coalesce("base_rows", F.lit(0)).alias("base_rows"))
        .withColumn("_prev", F.lag("rows").over(w))
    )
    changes = with_prev.select(
        "order_number",
        "day",
        (F.col("rows") - F.coalesce(F.col("_prev"), F.col("base_rows"))).alias("delta"),
        (F.col("_prev").isNotNull() | (F.col("base_rows") > 0)).alias("known"),
    )
    daily = changes.groupBy("day").agg(
        F.count_if(F.col("order_number").isNotNull() & F.col("known")).alias("orders_replaced"),
        F.count_if(F.col("order_number").isNotNull() & ~F.col("known")).alias("orders_added"),
        F.sum("delta").alias("delta"),
    )
    days = lines.select(F.to_date("delivered_at").alias("day")).distinct()
    base_total = base_fact.select(F.count(F.lit(1))).scalar()
    # One row per delivery day: a running total over this tiny table needs no partitioning.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(daily, "day", "left")
        .select(
            F.col("day").alias("delivery_day"),
            F.coalesce("orders_replaced", F.lit(0)).cast("bigint").alias("orders_replaced"),
            F.coalesce("orders_added", F.lit(0)).cast("bigint").alias("orders_added"),
            (base_total + F.sum(F.coalesce("delta", F.lit(0))).over(running)).cast("bigint").alias("fact_rows"),
        )
    )


def replay_deltas_daily(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Report the fact after each delivery day, then bring the stored fact to the last day.

    Applying the files day by day or all at once gives the same fact, so the
    stored fact is updated by one merge and the per-day report comes from
    ``replay_report`` (stored before the merge, since it reads the base fact).
    """
    products, customers = dimension_rows(spark, wh)
    report_path = wh.path("reports", "replay_deltas_daily")
    replay_report(wh.fact(spark), lines, products, customers).write.mode("overwrite").parquet(report_path)
    apply_delta_files(spark, wh, lines)
    return spark.read.parquet(report_path)


# ----------------------------------------------------------- quality suite


def stored_layers(spark: SparkSession, wh: Warehouse, clock: Clock = EXTRACT_CLOCK) -> Layers:
    bronze = {t: bronze_reader(spark, wh)(t) for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details")}
    silver = {t: silver_reader(spark, wh)(t) for t in EXTRACTS}
    gold = {
        "dim_customers": spark.read.schema(GOLD_DDL["dim_customers"]).parquet(wh.path("gold", "dim_customers")),
        "dim_products": spark.read.schema(GOLD_DDL["dim_products"]).parquet(wh.path("gold", "dim_products")),
        "fact_sales": wh.fact(spark),
    }
    return Layers(bronze, silver, gold, clock)


SUITE_LOG_DDL = "check_name STRING, failures BIGINT, passed BOOLEAN, error STRING"


def run_quality_suite(spark: SparkSession, layers: Layers, out_path: str, parallel_checks: int = 4) -> DataFrame:
    """Run every check, store its violating rows, report one failure count per check.

    Each silver table is first scanned once for all checks that look at single
    rows; these then read only the faulty rows found. Checks are independent, so
    up to ``parallel_checks`` of them run as concurrent Spark jobs. A check that
    errors is reported as failed with a NULL count, and the suite always runs to
    the end. ``suite_log`` beside the violations keeps the report with the errors.
    """
    root = out_path.rstrip("/")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    def run_one(name: str) -> tuple[str, int | None, bool, str | None]:
        check, measure = CHECKS[name]
        try:
            found = store(check(only_faulty if name in ROW_CHECKS and only_faulty else layers), name)
            failures = found.count() if measure == "rows" else found.agg(F.coalesce(F.sum(measure), F.lit(0))).first()[0]
            return name, int(failures), int(failures) == 0, None
        except Exception as error:
            logging.getLogger(__name__).exception("check %s failed to run", name)
            return name, None, False, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(max_workers=max(1, parallel_checks)) as pool:
        only_faulty = None
        try:
            faulty = faulty_rows(layers)
            only_faulty = replace(layers, silver=dict(zip(faulty, pool.map(lambda t: store(faulty[t], f"faulty_{t}").drop("failed_checks"), faulty))))
        except Exception:
            # One table cannot be read: each check then reads the tables itself, so that only those that need this one fail.
            logging.getLogger(__name__).exception("no common scan of the silver tables")
        report = spark.createDataFrame(list(pool.map(run_one, CHECKS)), SUITE_LOG_DDL)
    return store(report, "suite_log").drop("error")


def create_layer_tables(spark: SparkSession, wh: Warehouse, replace: bool = False) -> None:
    """Register the stored layers as catalog namespaces and tables over their folders.

    The partitioned fact's months are synchronized with its folder; call
    ``sync_partitions`` again after later merges add or drop months.
    """
    layers = {"bronze": BRONZE_DDL, "silver": SILVER_DDL, "gold": GOLD_DDL}
    for layer, ddls in layers.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        for table, ddl in ddls.items():
            if replace:
                spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
            part = ""
            cols = ddl
            if layer == "gold" and table == "fact_sales":
                parts = storage.partition_columns(storage.bucket_count(wh.read(spark, layer, table)))
                cols = ddl + "".join(f", {c} {'DATE' if c == MONTH_COLUMN else 'INT'}" for c in parts)
                part = f" PARTITIONED BY ({', '.join(parts)})"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {layer}.{table} ({cols}) USING parquet{part} "
                f"LOCATION '{wh.path(layer, table)}'"
            )
            if part:
                sync_partitions(spark, f"{layer}.{table}")


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Make the catalog's month list match the table folder (after builds and merges)."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a view evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df


# ------------------------------------------------------------------ runners


def job_warehouse(spark: SparkSession, job: str, root: str) -> Warehouse:
    return Warehouse(work_folder(spark, job, root))


def build_full_from_extracts(spark: SparkSession, wh: Warehouse, root: str) -> None:
    silver = silver_models(parquet_extract_reader(spark, root), EXTRACT_CLOCK)
    build_warehouse_full(spark, wh, silver)


def run_load_bronze(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "load_bronze", root)
    return load_bronze(spark, wh, parquet_extract_reader(spark, root))


def run_load_silver(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "load_silver", root)
    load_bronze(spark, wh, parquet_extract_reader(spark, root))
    return load_silver(spark, wh)


def run_build_warehouse_full(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "build_warehouse_full", root)
    silver = silver_models(parquet_extract_reader(spark, root), EXTRACT_CLOCK)
    return build_warehouse_full(spark, wh, silver)


def run_write_fact_month_partitioned(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "write_fact_month_partitioned", root)
    fact = marts.Star.for_extracts(spark, root).fact()
    return write_fact_month_partitioned(spark, fact, wh.path("gold", "fact_sales"), wh.scratch)


def run_build_warehouse_incremental(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "build_warehouse_incremental", root)
    build_full_from_extracts(spark, wh, root)
    apply_delta_files(spark, wh, delta_files.read_delta_lines(spark, root))
    return wh.fact(spark)


def run_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "high_water_mark", root)
    build_full_from_extracts(spark, wh, root)
    apply_delta_files(spark, wh, delta_files.read_delta_lines(spark, root))
    return stored_mark(spark, wh)


# The delivery day whose files form the sample batch of the merge run.
SAMPLE_BATCH_DAY = "2025-01-02"


def run_merge_sales_batch(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "merge_sales_batch", root)
    build_full_from_extracts(spark, wh, root)
    lines = delta_files.read_delta_lines(spark, root)
    day = lines.where(F.to_date("delivered_at") == F.lit(SAMPLE_BATCH_DAY).cast("date"))
    products, customers = dimension_rows(spark, wh)
    batch = delta_batch(delta_files.accepted_lines(day), products, customers)
    incremental.merge_into_month_table(
        spark, wh.path("gold", "fact_sales"), batch, FACT_KEYS, FACT_COLUMNS, wh.scratch, cluster_by=FACT_CLUSTER,
    )
    return wh.fact(spark)


def run_replay_deltas_daily(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "replay_deltas_daily", root)
    build_full_from_extracts(spark, wh, root)
    return replay_deltas_daily(spark, wh, delta_files.read_delta_lines(spark, root))


def run_run_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "run_quality_suite", root)
    load_bronze(spark, wh, parquet_extract_reader(spark, root))
    load_silver(spark, wh)
    build_warehouse_full(spark, wh, {t: silver_reader(spark, wh)(t) for t in EXTRACTS})
    return run_quality_suite(spark, stored_layers(spark, wh), wh.path("quality", "violations"))


def fact_month_slice(spark: SparkSession, wh: Warehouse, month: str) -> DataFrame:
    """The stored fact lines of one order month; only that month's folder is read."""
    return wh.read(spark, "gold", "fact_sales").where(F.col(MONTH_COLUMN) == F.lit(month).cast("date")).select(*FACT_COLUMNS)


# The month the registered slice reads: the last full month of the extracts.
SAMPLE_MONTH = "2024-12-01"


def run_fact_month_slice(spark: SparkSession, root: str) -> DataFrame:
    wh = job_warehouse(spark, "fact_month_slice", root)
    if not storage.is_table(spark, wh.path("gold", "fact_sales")):
        build_full_from_extracts(spark, wh, root)
    return fact_month_slice(spark, wh, SAMPLE_MONTH)


def quarantine_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The delta lines that were rejected: file, line, reason and raw text."""
    return delivered_lines(spark, wh).where("NOT accepted").select("file_name", "line_no", "reason", "line")


def run_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """The lines that an incremental run would quarantine; nothing but the delta lines is read."""
    rejected = delta_files.rejected_lines(delta_files.read_delta_lines(spark, root))
    return rejected.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", "reason", "line")


def run_daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """A warehouse built from the extracts, after the day on which their next deliveries and all delta files arrive."""
    wh = job_warehouse(spark, "daily_warehouse_run", root)
    build_full_from_extracts(spark, wh, root)
    silver = silver_models(next_delivery_reader(spark, root), EXTRACT_CLOCK)
    return build_warehouse(spark, wh, silver, delta_files.read_delta_lines(spark, root))


# ------------------------------------------------------- equivalent SQL (DuckDB)

LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded, 'ok' AS status FROM {t}" for t in EXTRACTS
)

_SILVER_MODEL = {
    "crm_cust_info": "stage_customers",
    "crm_prd_info": "stage_products",
    "crm_sales_details": "stage_sales",
    "erp_cust_az12": "stage_demographics",
    "erp_loc_a101": "stage_locations",
    "erp_px_cat_g1v2": "stage_categories",
}

LOAD_SILVER_SQL = marts.STAGED_CTES.rstrip().rstrip(",") + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {m}" for t, m in _SILVER_MODEL.items()
)

BUILD_WAREHOUSE_FULL_SQL = marts.STAR_CTES + """
SELECT 'dim_customers' AS table_name, (SELECT count(*) + 1 FROM customer_rows) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) + 1 FROM product_rows)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM star)
"""

WRITE_FACT_MONTH_PARTITIONED_SQL = marts.STAR_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS row_count,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount_sum
FROM star GROUP BY 1
"""


def incremental_sql(delta_filter: str) -> str:
    """Final fact after applying the accepted delta lines that pass ``delta_filter``."""
    return marts.STAR_CTES + ", " + deltas_sql.PARSED_LINES_BODY.strip() + f""",
acc AS (SELECT * FROM parsed WHERE accepted AND ({delta_filter})),
latest AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY sls_ord_num ORDER BY delivered_at DESC, file_name DESC) AS rk
                 FROM acc) WHERE rk = 1),
delta_staged AS ({staging.stage_sales_sql("latest", "delivered_at")}),
delta_star AS ({marts.star_select_sql("delta_staged")}),
result AS (
  SELECT * FROM star
  WHERE NOT EXISTS (SELECT 1 FROM latest d WHERE d.sls_ord_num IS NOT DISTINCT FROM star.order_number)
  UNION ALL
  SELECT * FROM delta_star)
"""


FACT_SELECT = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       dwh_create_date
FROM result
"""

BUILD_WAREHOUSE_INCREMENTAL_SQL = incremental_sql("true") + FACT_SELECT

DAILY_WAREHOUSE_RUN_SQL = next_delivery_sql(BUILD_WAREHOUSE_INCREMENTAL_SQL)

MERGE_SALES_BATCH_SQL = incremental_sql(f"CAST(delivered_at AS DATE) = DATE '{SAMPLE_BATCH_DAY}'") + FACT_SELECT

HIGH_WATER_MARK_SQL = incremental_sql("true") + """
SELECT max(dwh_create_date) AS mark, count(*) AS rows FROM result
"""

FACT_MONTH_SLICE_SQL = marts.STAR_CTES + f"""
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       dwh_create_date
FROM star WHERE CAST(date_trunc('month', order_date) AS DATE) = DATE '{SAMPLE_MONTH}'
"""

QUARANTINE_REPORT_SQL = deltas_sql.PARSED_LINES_CTE + """
SELECT p.file_name, p.line_no, p.reason, r.line
FROM parsed p JOIN crm_sales_delta_lines r ON r.file_name = p.file_name AND r.line_no = p.line_no
WHERE NOT p.accepted
"""
