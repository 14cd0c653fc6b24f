"""Two feeds change stored orders: delta files send whole orders, line changes name single lines.

The later word on an order wins. A ledger keeps, for each order, when each feed
last spoke of it. An order's lines come from the feed that spoke last, and from
that feed alone, whatever order files and changes arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import incremental
from starmart.plans import staging
from starmart.plans.clock import EXTRACT_CLOCK
from starmart.sources.delta_files import SALES_COLUMNS

ORDER = ["sls_ord_num"]
LEDGER_DDL = "sls_ord_num STRING, decided_at TIMESTAMP_NTZ, feed STRING"
# At equal times the greater name decides: line changes.
DELTA_FILES, LINE_CHANGES = "delta files", "line changes"


def ledger_entries(rows: DataFrame, time: str, feed: str) -> DataFrame:
    """When ``feed`` last spoke of each order in ``rows``."""
    return rows.groupBy(*ORDER).agg(F.max(time).alias("decided_at")).withColumn("feed", F.lit(feed))


def stage_lines(lines: DataFrame, time: str, carry: Sequence[str] = ()) -> DataFrame:
    """Lines of a feed staged like the sales extract, stamped with ``time``; columns in ``carry`` stay as they are."""
    return staging.stage_sales(lines.select(*SALES_COLUMNS, *carry, F.col(time).alias("dwh_create_date")), EXTRACT_CLOCK.run_ts)


def remaining_lines(changes: DataFrame) -> DataFrame:
    """The order lines left after all changes, each stamped with the time of the change that wrote it.

    Changes count in the order of ``change_seq``. A deletion without a line
    number deletes all lines that its order has at that point. The last
    change of each line and the last such deletion of each order are partial
    aggregates, so an order with very many changes is reduced before the
    shuffle.
    """
    last = changes.groupBy("sls_ord_num", "sls_line_no").agg(
        F.max_by(F.struct("change_seq", "changed_at", "op", *[c for c in SALES_COLUMNS if c != "sls_ord_num"]), "change_seq").alias("last")
    )
    wiped = (
        changes.where("op = 'D' AND sls_line_no IS NULL")
        .groupBy("sls_ord_num").agg(F.max("change_seq").alias("wiped_at"))
    )
    lines = last.select("sls_ord_num", "last.*").join(wiped, "sls_ord_num", "left")
    return lines.where("op != 'D' AND (wiped_at IS NULL OR change_seq > wiped_at)").select(
        *SALES_COLUMNS, F.col("changed_at").alias("dwh_create_date")
    )


def latest_deliveries(accepted: DataFrame) -> DataFrame:
    """The staged lines of each order's latest delivery; files order by time, then name."""
    return stage_lines(incremental.last_delivery_per_key(accepted, ORDER, ["delivered_at", "file_name"]), "delivered_at")


def decided_lines(ledger: DataFrame, delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """The staged lines of every order in the ledger; none for an order whose last changes left it without lines."""
    last = ledger.groupBy(*ORDER).agg(F.max(F.struct("decided_at", "feed")).alias("last"))
    of_feed = lambda rows, feed: incremental.rows_of_keys(rows, last.where(F.col("last.feed") == feed), ORDER)
    return latest_deliveries(of_feed(delivered.where("accepted"), DELTA_FILES)).unionByName(
        stage_lines(remaining_lines(of_feed(changes, LINE_CHANGES)), "dwh_create_date")
    )
