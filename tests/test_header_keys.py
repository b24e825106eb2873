"""Key resolution of header upserts against first-night histories, checked
against a plain-Python lookup of the same rows."""

from __future__ import annotations

import datetime as dt

from orderstar.operators import cdc as C
from orderstar.plans import changes as P
from orderstar.sources.tables import SourceTables


def _date_key(v):
    if v is None:
        return None
    d = v.date()
    assert dt.date(1990, 1, 1) <= d <= dt.date(2030, 12, 31)
    return d.year * 10000 + d.month * 100 + d.day


def test_header_keys_match_plain_lookup(spark, small):
    t = SourceTables(spark, small)
    got = {(r.StartLSN, r.SeqVal, r.Operation): r for r in P.cdc_header_key_lookup_job(spark, small).collect()}
    hist = P.first_night_histories(t)
    cust = {r.CustomerAlternateKey: r.CustomerKey for r in hist["customer"].filter("IsCurrent = 1").collect()}
    emp = {r.EmployeeAlternateKey: r.EmployeeKey for r in hist["employee"].filter("IsCurrent = 1").collect()}
    geo = {}
    for r in hist["geography"].filter("IsCurrent = 1").collect():
        geo[(r.Country, r.Region, r.City, r.PostalCode, r.Address)] = r.GeographyKey
    events = C.cdc_clean(t.order_changes).filter("Operation IN (2, 4)").collect()
    assert len(got) == len(events) > 0
    for e in events:
        row = got[(e.StartLSN, e.SeqVal, e.Operation)]
        assert row.CustomerKey == (cust[e.CustomerID] if e.CustomerID is not None else None)
        assert row.EmployeeKey == (emp[e.EmployeeID] if e.EmployeeID is not None else None)
        assert (row.OrderDateKey, row.RequiredDateKey, row.ShippedDateKey) == (
            _date_key(e.OrderDate), _date_key(e.RequiredDate), _date_key(e.ShippedDate))
        ship = (e.ShipCountry, e.ShipRegion, e.ShipCity, e.ShipPostalCode, e.ShipAddress)
        want = geo.get(ship) if e.ShipCountry is not None and e.ShipCity is not None else None
        assert row.GeographyKey == want
