"""Staging dimensions: source copies with dense surrogate keys, and geography.

Each stage function takes ``known``, the members of earlier nights with their
keys: they keep them, and newcomers are numbered after the greatest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.keys import dense_rank_keys, distinct_keys, max_key

GEOGRAPHY_COLUMNS = ("Country", "Region", "City", "PostalCode", "Address")
SHIP_TO_COLUMNS = ("ShipCountry", "ShipRegion", "ShipCity", "ShipPostalCode", "ShipAddress")


def keep_keys(source: DataFrame, order_cols: Sequence[str], key_name: str, known: DataFrame | None) -> DataFrame:
    """``source`` with ``key_name``: the key in ``known`` (order_cols, key), or one after the greatest.

    Newcomers are ranked by ``order_cols`` (NULL equals NULL and sorts first).
    Without ``known``, every row is a newcomer.
    """
    if known is None:
        return dense_rank_keys(source, order_cols, key_name, unique=True).select(key_name, *source.columns)
    old = known.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)], F.col(key_name).cast("long")).distinct()
    match = reduce(and_, [source[c].eqNullSafe(old[f"_k{i}"]) for i, c in enumerate(order_cols)])
    joined = source.join(old, match, "left").select(key_name, *source.columns)
    new = joined.filter(F.col(key_name).isNull()).drop(key_name)
    ranked = dense_rank_keys(new, order_cols, key_name, start=max_key(known, key_name) + 1, unique=True)
    return joined.filter(F.col(key_name).isNotNull()).unionByName(ranked)


def _stage(source: DataFrame, business_key: str, key_name: str, known: DataFrame | None = None) -> DataFrame:
    return keep_keys(source, [business_key], key_name, known)


def stage_category(categories: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Categories with CategoryKey, the rank of CategoryID."""
    return _stage(categories, "CategoryID", "CategoryKey", known)


def stage_supplier(suppliers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Suppliers with SupplierKey, the rank of SupplierID."""
    return _stage(suppliers, "SupplierID", "SupplierKey", known)


def stage_employee(employees: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Employees with EmployeeKey, the rank of EmployeeID; ReportsTo is not followed."""
    return _stage(employees, "EmployeeID", "EmployeeKey", known)


def stage_customer(customers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Customers with CustomerKey, the rank of CustomerID by code point."""
    return _stage(customers, "CustomerID", "CustomerKey", known)


def stage_product(products: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Products with ProductKey; supplier and category stay source ids."""
    return _stage(products, "ProductID", "ProductKey", known)


def geography_members(
    customers: DataFrame, suppliers: DataFrame, employees: DataFrame, orders: DataFrame
) -> DataFrame:
    """Every distinct address tuple, as stored, of the four sources.

    Only the ship-to branch drops rows without a country. NULL equals NULL
    for distinctness; values are not cleaned.
    """
    cols = list(GEOGRAPHY_COLUMNS)
    ship = orders.filter(F.col("ShipCountry").isNotNull()).select(
        *[F.col(s).alias(c) for s, c in zip(SHIP_TO_COLUMNS, cols)]
    )
    return (
        customers.select(*cols)
        .unionByName(suppliers.select(*cols))
        .unionByName(employees.select(*cols))
        .unionByName(ship)
        .distinct()
    )


def stage_geography(
    customers: DataFrame, suppliers: DataFrame, employees: DataFrame, orders: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Geography members with GeographyKey, the rank of the tuple.

    Ordered by Country, Region, City, PostalCode, Address with NULL first.
    """
    members = geography_members(customers, suppliers, employees, orders)
    if known is not None:
        return keep_keys(members, list(GEOGRAPHY_COLUMNS), "GeographyKey", known)
    keyed = distinct_keys(members, list(GEOGRAPHY_COLUMNS), "GeographyKey")
    return keyed.select("GeographyKey", *GEOGRAPHY_COLUMNS)
