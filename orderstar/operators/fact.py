"""The sales fact: order lines, freight shares, the staging fact and the log.

The versioned fact log is append-only: one row per (OrderID, ProductID,
CDCVersion). Its current state is the newest version of each line with
tombstones dropped after ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import date_key, ntz_literal
from orderstar.functions.money import freight_share, with_line_financials
from orderstar.functions.text import clean_key
from orderstar.operators.keys import weighted_starts
from orderstar.operators.lookups import MATCH_COLUMNS, digest, geography_match_side, of_orders, ship_match_columns, small_side

STAGING_FACT_COLUMNS = (
    "SalesKey", "OrderID", "ProductKey", "CustomerKey", "EmployeeKey",
    "OrderDateKey", "RequiredDateKey", "ShippedDateKey", "GeographyKey",
    "UnitPrice", "Quantity", "Discount",
    "GrossSales", "DiscountAmount", "NetSales", "AllocatedFreight",
)

FACT_LOG_COLUMNS = (
    "SalesKey", "OrderID", "ProductID", "ProductKey", "CustomerKey", "EmployeeKey",
    "OrderDateKey", "RequiredDateKey", "ShippedDateKey", "GeographyKey",
    "UnitPrice", "Quantity", "Discount",
    "GrossSales", "DiscountAmount", "NetSales", "AllocatedFreight",
    "CDCOperation", "CDCVersion", "IsDeleted", "CDCProcessedAt",
    "CDCStartLSN", "CDCSeqVal", "CDCSourceTable",
)


def order_lines(orders: DataFrame, details: DataFrame, header_cols: Sequence[str] = ()) -> DataFrame:
    """Lines whose order exists, with the requested header columns.

    An inner equi-join on OrderID: orders without lines and lines without an
    order vanish. Only the named header columns are read.
    """
    hdr = orders.select("OrderID", *header_cols)
    return details.join(hdr, "OrderID")


def sales_lines(orders: DataFrame, details: DataFrame, header_cols: Sequence[str] = ()) -> DataFrame:
    """Priced order lines: gross, discount amount and net per line."""
    return with_line_financials(order_lines(orders, details, header_cols))


def line_financials(details: DataFrame) -> DataFrame:
    """GrossSales, DiscountAmount and NetSales of every order line."""
    priced = with_line_financials(details)
    return priced.select("OrderID", "ProductID", "GrossSales", "DiscountAmount", "NetSales")


def with_freight_share(lines: DataFrame) -> DataFrame:
    """Add LineCount and AllocatedFreight, r2(Freight / lines of the order).

    The window is partitioned by OrderID, which the preceding join on
    OrderID already hash-partitioned, so it adds no shuffle.
    """
    per_order = Window.partitionBy("OrderID")
    return lines.withColumn("LineCount", F.count(F.lit(1)).over(per_order)).withColumn(
        "AllocatedFreight", freight_share(F.col("Freight"), F.col("LineCount"))
    )


def allocate_freight(orders: DataFrame, details: DataFrame) -> DataFrame:
    """One row per order with lines: LineCount and its per-line freight share."""
    counts = details.groupBy("OrderID").agg(F.count(F.lit(1)).alias("LineCount"))
    return orders.select("OrderID", "Freight").join(counts, "OrderID").select(
        "OrderID", "LineCount", freight_share(F.col("Freight"), F.col("LineCount")).alias("AllocatedFreight")
    )


def build_fact_sales(
    orders: DataFrame,
    details: DataFrame,
    stage_product: DataFrame,
    stage_customer: DataFrame,
    stage_employee: DataFrame,
    stage_geography: DataFrame,
    numbered: bool = True,
) -> DataFrame:
    """The 16-column staging fact: one row per line whose order exists.

    Numbering the lines takes a pass over all order ids, so a reader that
    needs no SalesKey leaves it out with ``numbered=False``. A numbered fact is
    sorted by (OrderID, ProductID), each partition holding a range of orders.

    Keys come from the staged dimensions (product, cleaned customer id,
    employee), the calendar (dates off the calendar give NULL) and the
    ship-to geography. SalesKey numbers lines by (OrderID, ProductID).
    Required lookups are checked separately before anything is written.

    Plan shape: every per-order lookup (customer, employee, geography,
    dates) runs on the orders table, which is smaller than the lines; the
    product keys are sent to the lines. Lines are shuffled once, with the
    columns of their source, to meet their orders; amounts, freight shares and
    SalesKey are worked out there.
    """
    hdr = _order_side(orders)
    hdr = hdr.select("*", *digest("_c", "_cust"), *digest("_g", *MATCH_COLUMNS)).drop("_cust", *MATCH_COLUMNS)
    cust = stage_customer.select(*digest("_c", "CustomerID"), "CustomerKey")
    emp = stage_employee.select(F.col("EmployeeID").alias("_eid"), "EmployeeKey")
    geo = geography_match_side(stage_geography).select(*digest("_g", *MATCH_COLUMNS), "GeographyKey")
    hdr = (
        hdr.join(small_side(cust), ["_c1", "_c2"], "left")
        .join(emp, F.col("_emp") == emp._eid, "left")
        .drop("_c1", "_c2", "_emp", "_eid")
        .join(geo, ["_g1", "_g2"], "left").drop("_g1", "_g2")
    )
    prod = stage_product.select(F.col("ProductID").alias("_pid"), "ProductKey")
    sold = details.select("OrderID", "ProductID", "UnitPrice", "Quantity", "Discount")
    sold = sold.join(small_side(prod), F.col("ProductID") == prod._pid, "left").drop("_pid")
    lines = numbered_lines(sold, hdr, orders) if numbered else with_freight_share(sold.join(hdr, "OrderID"))
    return with_line_financials(lines).select(
        *([F.col("SalesKey").cast("long")] if numbered else []),
        F.col("OrderID").cast("long"),
        F.col("ProductKey").cast("long"),
        F.col("CustomerKey").cast("long"),
        F.col("EmployeeKey").cast("long"),
        "OrderDateKey", "RequiredDateKey", "ShippedDateKey",
        F.col("GeographyKey").cast("long"),
        "UnitPrice", "Quantity", "Discount",
        "GrossSales", "DiscountAmount", "NetSales", "AllocatedFreight",
    )


def _order_side(orders: DataFrame) -> DataFrame:
    """Per-order columns of the fact, with the cleaned ship-to match keys."""
    keys = ship_match_columns()
    return orders.select(
        "OrderID",
        clean_key("CustomerID").alias("_cust"),
        F.col("EmployeeID").alias("_emp"),
        date_key("OrderDate").alias("OrderDateKey"),
        date_key("RequiredDate").alias("RequiredDateKey"),
        date_key("ShippedDate").alias("ShippedDateKey"),
        "Freight",
        *keys,
    )


def numbered_lines(lines: DataFrame, headers: DataFrame, orders: DataFrame, block: int = 512) -> DataFrame:
    """Lines joined to ``headers`` on OrderID, with AllocatedFreight and SalesKey, the rank of (OrderID, ProductID) from 1.

    ``orders`` has the OrderID of every header. Ids fall into blocks of
    ``block`` orders. A line's key is its block's start (the number of lines in
    all smaller blocks, plus one) plus the lines before it in the block. Lines,
    headers and starts are shuffled together, by ranges of blocks, and sorted
    once: that is the join, and it leaves the lines in order.
    """
    def in_blocks(df: DataFrame) -> DataFrame:
        return df.filter(F.col("OrderID").isNotNull()).withColumn("_block", F.col("OrderID") - F.pmod("OrderID", F.lit(block)))

    # Two bytes for each line and header reach the count: the order's place in its block, below zero for headers.
    place = F.pmod("OrderID", F.lit(block)).cast("short")
    ids = in_blocks(lines.select("OrderID", F.lit(True).alias("_l")).unionByName(orders.select("OrderID", F.lit(False).alias("_l"))))
    packed = ids.groupBy("_block").agg(F.collect_list(F.when(F.col("_l"), place).otherwise((-1 - place).cast("short"))).alias("_places"))
    is_line = F.col("_p") >= 0
    per_order = packed.select("_block", F.explode("_places").alias("_p")).groupBy("_block", F.when(is_line, F.col("_p")).otherwise(-1 - F.col("_p"))).agg(
        (F.count_if(is_line) * F.count_if(~is_line)).alias("_lines")
    )
    starts = weighted_starts(per_order.groupBy("_block").agg(F.sum("_lines").alias("_lines")), "_block", "_lines", "_start")

    header = F.struct(*[c for c in headers.columns if c != "OrderID"]).alias("_header")
    together = (
        in_blocks(lines.withColumn("_line", F.lit(True)))
        .unionByName(in_blocks(headers.select("OrderID", header)), allowMissingColumns=True)
        .unionByName(starts, allowMissingColumns=True)
        .repartitionByRange("_block")
        .sortWithinPartitions("_block", "OrderID", "ProductID")
    )
    order = Window.partitionBy("_block", "OrderID")
    # The start of a block has no OrderID, so it comes before the block's lines.
    so_far = Window.partitionBy("_block").orderBy("OrderID", "ProductID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = F.when(F.col("_line"), F.size("_headers"))
    met = (
        together.withColumn("_headers", F.collect_list("_header").over(order))
        .withColumn("LineCount", F.count("_line").over(order) * F.size("_headers"))
        .withColumn("_first", F.max("_start").over(so_far) + F.sum(copies).over(so_far) - copies)
        .filter("_line")
        .select(*lines.columns, "LineCount", "_first", F.posexplode("_headers").alias("_copy", "_header"))
    )
    return met.select(*lines.columns, "LineCount", "_header.*", (F.col("_first") + F.col("_copy")).alias("SalesKey")).withColumn(
        "AllocatedFreight", freight_share(F.col("Freight"), F.col("LineCount"))
    )


def fact_baseline(fact: DataFrame, stage_product: DataFrame, run_ts) -> DataFrame:
    """The warehouse fact log from a staging fact: every line at version 1.

    ProductID is recovered through ProductKey (an inner join, so a line
    without a product is dropped); the change columns are literals.
    """
    prod = small_side(stage_product.select(F.col("ProductKey").alias("_pk"), "ProductID"))
    joined = fact.join(prod, fact.ProductKey == prod._pk)
    return joined.select(
        "SalesKey", "OrderID", F.col("ProductID").cast("long"), *STAGING_FACT_COLUMNS[2:],
        F.lit("I").alias("CDCOperation"),
        F.lit(1).cast("long").alias("CDCVersion"),
        F.lit(0).alias("IsDeleted"),
        ntz_literal(run_ts).alias("CDCProcessedAt"),
        F.lit(None).cast("string").alias("CDCStartLSN"),
        F.lit(None).cast("string").alias("CDCSeqVal"),
        F.lit(None).cast("string").alias("CDCSourceTable"),
    )


def fact_current(fact_log: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Newest version of each (OrderID, ProductID); tombstones dropped after ranking."""
    newest = Window.partitionBy("OrderID", "ProductID").orderBy(F.col("CDCVersion").desc())
    ranked = fact_log.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")
    return ranked if include_deleted else ranked.filter(F.col("IsDeleted") != 1)


def live_fact(baseline: DataFrame, versions: DataFrame, moved: DataFrame) -> DataFrame:
    """``fact_current`` of a published baseline and its later versions.

    Only the orders in ``moved`` are compared, those of ``orders_to_rank``; the
    other lines stay where they lie.
    """
    ranked = fact_current(of_orders(baseline, moved).unionByName(of_orders(versions, moved)))
    return of_orders(baseline, moved, others=True).unionByName(ranked)


def orders_to_rank(baseline: DataFrame, versions: DataFrame) -> DataFrame:
    """OrderID of every order with a later version, or with a line that the baseline holds more than once."""
    repeated = F.size(F.collect_set("ProductID")) < F.count(F.lit(1))
    twice = baseline.groupBy("OrderID").agg(repeated.alias("_twice")).filter("_twice").select("OrderID")
    return versions.select("OrderID").unionByName(twice).distinct()


def position_at_or_before(lsn_col: str, seq_col: str, lsn: str, seq: str):
    """(lsn_col, seq_col) <= (lsn, seq), compared as text; NULL positions count as before."""
    lc, sc = F.col(lsn_col), F.col(seq_col)
    return lc.isNull() | (lc < F.lit(lsn)) | ((lc == F.lit(lsn)) & (sc <= F.lit(seq)))


def fact_as_of(fact_log: DataFrame, lsn: str, seq: str) -> DataFrame:
    """The live fact as it stood at position (lsn, seq).

    Baseline rows (NULL position) precede every position. Per line the
    highest version at or before the position is taken; a tombstone drops
    the line.
    """
    upto = fact_log.filter(position_at_or_before("CDCStartLSN", "CDCSeqVal", lsn, seq))
    return fact_current(upto)
