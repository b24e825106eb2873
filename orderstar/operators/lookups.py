"""Key lookups of the full load and of change capture.

Every lookup is a set join. Growing dimensions (customers, geography) are
left to adaptive execution, which broadcasts a side only once its measured
size is under the broadcast threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import date_key, outside_calendar
from orderstar.functions.text import clean_key, normalize_text, trim_spaces
from orderstar.operators.dimensions import GEOGRAPHY_COLUMNS, SHIP_TO_COLUMNS
from orderstar.sources.tables import scan_current

# Ship-to columns in the order of GEOGRAPHY_COLUMNS.
_SHIP = dict(zip(GEOGRAPHY_COLUMNS, SHIP_TO_COLUMNS))


# Rows of two numbers that any executor can hold beside its work.
SMALL_SIDE = 4_000_000


class LookupError_(RuntimeError):
    """A required key could not be resolved; the job must stop."""


def small_side(keys: DataFrame) -> DataFrame:
    """``keys``, a few numbers per row, sent to every executor if there are at most SMALL_SIDE of them.

    The order lines they are joined to then stay where they are. Adaptive
    execution alone learns the size of the keys only after it has shuffled both.
    """
    return F.broadcast(keys) if keys.limit(SMALL_SIDE + 1).count() <= SMALL_SIDE else keys


def of_orders(rows: DataFrame, orders: DataFrame, block: int = 1024, others: bool = False) -> DataFrame:
    """The ``rows`` whose OrderID is among ``orders``, found where they lie; with ``others``, all the rest.

    The ids are packed by blocks of ``block`` orders, two bytes each, so that
    millions of them can be sent to every executor. Ids scattered over too many
    blocks for that are joined with a shuffle.
    """
    place = F.pmod("OrderID", F.lit(block)).cast("short")
    named = orders.select("OrderID").filter(F.col("OrderID").isNotNull())
    packed = small_side(named.groupBy((F.col("OrderID") - place).alias("_first")).agg(F.collect_set(place).alias("_places")))
    mine = ((F.col("OrderID") - place) == F.col("_first")) & F.array_contains("_places", place)
    return rows.join(packed, mine, "left_anti" if others else "left_semi")


def missing_required_lookups(
    orders: DataFrame, details: DataFrame, products: DataFrame,
    customers: DataFrame, employees: DataFrame,
) -> DataFrame:
    """Order lines whose product, customer or employee does not resolve.

    A line counts when its order exists. The customer id is cleaned
    (NULL or '' to NULL, edge white space removed) and matched exactly.

    The full lines-to-orders join is avoided: lines with an unknown product
    are found by an anti-join against the product ids, orders with an
    unknown customer or employee on the orders table; only those few rows
    meet the other side.
    """
    prod = small_side(products.select(F.col("ProductID").alias("_pid")).distinct())
    bad_orders = unresolved_orders(orders, customers, employees)
    lines = details.select("OrderID", "ProductID")
    bad_products = lines.join(prod, lines.ProductID == prod._pid, "left_anti").join(
        orders.select("OrderID"), "OrderID", "left_semi"
    )
    candidates = bad_products.unionByName(lines.join(bad_orders.select("OrderID"), "OrderID", "left_semi"))
    flagged = (
        candidates.dropDuplicates(["OrderID", "ProductID"])
        .join(prod, F.col("ProductID") == prod._pid, "left")
        .join(bad_orders, "OrderID", "left")
    )
    return flagged.select(
        "OrderID", "ProductID",
        F.col("_pid").isNull().alias("MissingProduct"),
        F.coalesce("_mc", F.lit(False)).alias("MissingCustomer"),
        F.coalesce("_me", F.lit(False)).alias("MissingEmployee"),
    )


def unresolved_orders(orders: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """OrderID of orders with an unknown customer (``_mc``) or employee (``_me``)."""
    cust = small_side(customers.select(*digest("_c", "CustomerID"), F.lit(True).alias("_cid")).distinct())
    emp = small_side(employees.select(F.col("EmployeeID").alias("_eid")).distinct())
    hdr = orders.select("OrderID", clean_key("CustomerID").alias("_cust"), F.col("EmployeeID").alias("_emp"))
    return (
        hdr.select("OrderID", "_emp", *digest("_c", "_cust")).join(cust, ["_c1", "_c2"], "left")
        .join(emp, F.col("_emp") == emp._eid, "left")
        .select("OrderID", F.col("_cid").isNull().alias("_mc"), F.col("_eid").isNull().alias("_me"))
        .filter(F.col("_mc") | F.col("_me"))
    )


def all_lookups_resolve(
    orders: DataFrame, details: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame,
) -> bool:
    """Whether every order and every line, matched to each other or not, resolves.

    If so, ``missing_required_lookups`` is empty, and no line had to be moved to find out.
    """
    prod = small_side(products.select("ProductID").distinct())
    return details.join(prod, "ProductID", "left_anti").isEmpty() and unresolved_orders(orders, customers, employees).isEmpty()


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise when ``violations`` has any row (stops at the first one found)."""
    sample = violations.take(5)
    if sample:
        raise LookupError_(f"{what}: unresolved rows, for example {sample}")


def ship_match_columns() -> list:
    """Order side of the ship-to match: cleaned, NULL read as '' where allowed."""
    c = {g: clean_key(_SHIP[g]) for g in GEOGRAPHY_COLUMNS}
    return [
        c["Country"].alias("_mCountry"),
        c["City"].alias("_mCity"),
        F.coalesce(c["Region"], F.lit("")).alias("_mRegion"),
        F.coalesce(c["PostalCode"], F.lit("")).alias("_mPostalCode"),
        F.coalesce(c["Address"], F.lit("")).alias("_mAddress"),
    ]


def ship_match_keys(orders: DataFrame) -> DataFrame:
    """OrderID with the order side of the ship-to match."""
    return orders.select("OrderID", *ship_match_columns())


def geography_match_side(geo: DataFrame) -> DataFrame:
    """Member side of the ship-to match, reduced to the lowest key per match key."""
    t = {g: trim_spaces(g) for g in GEOGRAPHY_COLUMNS}
    return (
        geo.select(
            "GeographyKey",
            t["Country"].alias("_mCountry"),
            t["City"].alias("_mCity"),
            F.coalesce(t["Region"], F.lit("")).alias("_mRegion"),
            F.coalesce(t["PostalCode"], F.lit("")).alias("_mPostalCode"),
            F.coalesce(t["Address"], F.lit("")).alias("_mAddress"),
        )
        .filter(F.col("_mCountry").isNotNull() & F.col("_mCity").isNotNull())
        .groupBy("_mCountry", "_mCity", "_mRegion", "_mPostalCode", "_mAddress")
        .agg(F.min("GeographyKey").alias("GeographyKey"))
    )


MATCH_COLUMNS = ["_mCountry", "_mCity", "_mRegion", "_mPostalCode", "_mAddress"]


def digest(name: str, *cols: str) -> list[Column]:
    """Two independent 64-bit hashes that stand for text columns in a join, NULL if the first two columns have a NULL.

    They take 16 bytes wherever rows are moved, however long the texts are.
    In the other columns NULL equals NULL only.
    """
    known = F.col(cols[0]).isNotNull() & F.col(cols[min(1, len(cols) - 1)]).isNotNull()
    nulls = [F.col(c).isNull() for c in cols[2:]]  # the hash alone passes over them
    return [F.when(known, F.xxhash64(F.lit(seed), *cols, *nulls)).alias(f"{name}{seed}") for seed in (1, 2)]


def lookup_ship_geography(orders: DataFrame, geo: DataFrame) -> DataFrame:
    """(OrderID, GeographyKey) for every order, as the full load resolves it.

    Order side cleaned (any Unicode edge white space, '' to NULL); member
    side trimmed of U+0020. Country and city use plain equality, so NULL
    never matches; region, postal code and address read NULL as ''. The
    lowest matching key wins; a miss gives NULL.
    """
    keys = ship_match_keys(orders)
    return keys.join(geography_match_side(geo), MATCH_COLUMNS, "left").select(
        "OrderID", "GeographyKey"
    )


def normalized_address(df: DataFrame, cols=GEOGRAPHY_COLUMNS) -> list:
    """The five address columns normalized (NFC, trimmed, '' to NULL) then NULL as ''."""
    return [F.coalesce(normalize_text(c), F.lit("")) for c in cols]


ADDRESS_COLUMNS = [f"_n{c}" for c in GEOGRAPHY_COLUMNS]


def address_keys(geo: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One key for every normalized address: the one in ``known``, or the lowest among the members ``geo``.

    An address keeps its key for good once it is known, whichever of its
    spellings are members later. On later nights ``geo`` needs to hold only
    the members that are new.
    """
    named = geo.select("GeographyKey", *[e.alias(n) for e, n in zip(normalized_address(geo), ADDRESS_COLUMNS)])
    keys = named.groupBy(*ADDRESS_COLUMNS).agg(F.min("GeographyKey").alias("GeographyKey"))
    if known is None:
        return keys
    return known.unionByName(keys.join(known, ADDRESS_COLUMNS, "left_anti"))


def with_address_key(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """Customers with GeographyKey, the key of their normalized address (0 if it has none)."""
    named = customers.select("*", *[e.alias(n) for e, n in zip(normalized_address(customers), ADDRESS_COLUMNS)])
    return named.join(keys, ADDRESS_COLUMNS, "left").select(*customers.columns, F.coalesce("GeographyKey", F.lit(0).cast("long")).alias("GeographyKey"))


def lookup_customer_geography(customers: DataFrame, geo: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """(CustomerID normalized, GeographyKey) with 0 for an unknown address.

    Both sides are normalized (NFC, edge white space removed, '' to NULL,
    then NULL read as ''), so NULL city matches NULL city. Case matters.
    """
    found = with_address_key(customers, address_keys(geo))
    return found.select(normalize_text(id_col).alias("CustomerID"), "GeographyKey")


def order_date_keys(orders: DataFrame) -> DataFrame:
    """Order, required and shipped date keys; NULL when NULL or off-calendar."""
    return orders.select(
        "OrderID",
        date_key("OrderDate").alias("OrderDateKey"),
        date_key("RequiredDate").alias("RequiredDateKey"),
        date_key("ShippedDate").alias("ShippedDateKey"),
    )


def off_calendar_dates(events: DataFrame, cols=("OrderDate", "RequiredDate", "ShippedDate")) -> DataFrame:
    """Rows with a non-NULL date outside the calendar (an error under change capture)."""
    cond = None
    for c in cols:
        term = outside_calendar(c)
        cond = term if cond is None else cond | term
    return events.filter(cond)


def current_keys(history: DataFrame, alternate: str, key: str) -> DataFrame:
    """Key of each business key's current version, the latest StartDate winning."""
    return (
        scan_current(history)
        .groupBy(alternate)
        .agg(F.max_by(key, "StartDate").alias(key))
    )


def lookup_geography_null_safe(events: DataFrame, geo_history: DataFrame) -> DataFrame:
    """Change-capture geography lookup: no trimming, NULL differs from ''.

    Country and city match by equality; region, postal code and address
    are equal or both NULL. The latest current member wins; a miss is NULL.
    Returns the events with a GeographyKey column added. Addresses meet by
    their digests, so a caller that drops the texts moves none of them.
    """
    texts = ("Country", "City", "Region", "PostalCode", "Address")
    members = (
        scan_current(geo_history)
        .select(*digest("_a", *texts), "StartDate", "GeographyKey")
        .groupBy("_a1", "_a2")
        .agg(F.max_by("GeographyKey", F.struct("StartDate", "GeographyKey")).alias("GeographyKey"))
    )
    named = events.select("*", *digest("_a", *[_SHIP[c] for c in texts]))
    return named.join(members, ["_a1", "_a2"], "left").select(*events.columns, "GeographyKey")
