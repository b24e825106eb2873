-- Customer history over normalized text for the first two nights.
WITH s0 AS (SELECT * FROM customer_snapshots WHERE SnapshotAt IN (SELECT SnapshotAt FROM (SELECT DISTINCT SnapshotAt FROM customer_snapshots ORDER BY SnapshotAt LIMIT 2))),
n AS (SELECT SnapshotAt, CustomerID AS raw_id, nullif(regexp_replace(nfc_normalize(CustomerID), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS alt, nullif(regexp_replace(nfc_normalize(CompanyName), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS CompanyName, nullif(regexp_replace(nfc_normalize(ContactName), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS ContactName, nullif(regexp_replace(nfc_normalize(ContactTitle), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS ContactTitle, nullif(regexp_replace(nfc_normalize(Phone), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS Phone, nullif(regexp_replace(nfc_normalize(Fax), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS Fax,
             coalesce(nullif(regexp_replace(nfc_normalize(Country), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS a_Country, coalesce(nullif(regexp_replace(nfc_normalize(Region), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS a_Region, coalesce(nullif(regexp_replace(nfc_normalize(City), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS a_City, coalesce(nullif(regexp_replace(nfc_normalize(PostalCode), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS a_PostalCode, coalesce(nullif(regexp_replace(nfc_normalize(Address), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS a_Address FROM s0),
g AS (SELECT *, dense_rank() OVER (ORDER BY a_Country, a_Region, a_City, a_PostalCode, a_Address) AS geo FROM n),
s AS (SELECT DISTINCT ON (alt, SnapshotAt) * FROM g ORDER BY alt, SnapshotAt, raw_id),
l AS (SELECT *, row_number() OVER w AS rn, lag(CompanyName) OVER w AS p_CompanyName, lag(ContactName) OVER w AS p_ContactName, lag(ContactTitle) OVER w AS p_ContactTitle, lag(Phone) OVER w AS p_Phone, lag(Fax) OVER w AS p_Fax, lag(a_Country) OVER w AS p_a_Country, lag(a_Region) OVER w AS p_a_Region, lag(a_City) OVER w AS p_a_City, lag(a_PostalCode) OVER w AS p_a_PostalCode, lag(a_Address) OVER w AS p_a_Address
      FROM s WINDOW w AS (PARTITION BY alt ORDER BY SnapshotAt)),
v AS (SELECT * FROM l WHERE rn = 1 OR CompanyName IS DISTINCT FROM p_CompanyName OR ContactName IS DISTINCT FROM p_ContactName OR ContactTitle IS DISTINCT FROM p_ContactTitle OR Phone IS DISTINCT FROM p_Phone OR Fax IS DISTINCT FROM p_Fax OR a_Country IS DISTINCT FROM p_a_Country OR a_Region IS DISTINCT FROM p_a_Region OR a_City IS DISTINCT FROM p_a_City OR a_PostalCode IS DISTINCT FROM p_a_PostalCode OR a_Address IS DISTINCT FROM p_a_Address),
vv AS (SELECT *, row_number() OVER w AS Version, lead(SnapshotAt) OVER w AS EndDate, min(SnapshotAt) OVER (PARTITION BY alt) AS first_night
       FROM v WINDOW w AS (PARTITION BY alt ORDER BY SnapshotAt)),
k AS (SELECT alt, row_number() OVER (ORDER BY first_night, alt) AS CustomerKey FROM (SELECT DISTINCT alt, first_night FROM vv))
SELECT CAST(k.CustomerKey AS BIGINT) AS CustomerKey, vv.alt AS CustomerAlternateKey, CAST(vv.geo AS BIGINT) AS GeographyKey,
       vv.CompanyName, vv.ContactName, vv.ContactTitle, vv.Phone, vv.Fax, vv.SnapshotAt AS StartDate, vv.EndDate,
       CASE WHEN vv.EndDate IS NULL THEN 1 ELSE 0 END AS IsCurrent, CAST(vv.Version AS BIGINT) AS Version
FROM vv JOIN k ON vv.alt = k.alt
