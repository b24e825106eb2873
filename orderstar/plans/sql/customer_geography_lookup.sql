-- Normalized address of each customer resolved to the lowest geography key, 0 when unknown.
WITH members AS (
  SELECT DISTINCT Country, Region, City, PostalCode, Address FROM (
    SELECT Country, Region, City, PostalCode, Address FROM customers
    UNION ALL SELECT Country, Region, City, PostalCode, Address FROM suppliers
    UNION ALL SELECT Country, Region, City, PostalCode, Address FROM employees
    UNION ALL SELECT ShipCountry, ShipRegion, ShipCity, ShipPostalCode, ShipAddress FROM order_headers WHERE ShipCountry IS NOT NULL)
), geo AS (
  SELECT CAST(row_number() OVER (ORDER BY Country ASC NULLS FIRST, Region ASC NULLS FIRST, City ASC NULLS FIRST,
                                  PostalCode ASC NULLS FIRST, Address ASC NULLS FIRST) AS BIGINT) AS GeographyKey,
         Country, Region, City, PostalCode, Address
  FROM members
), norm_members AS (
  SELECT coalesce(nullif(regexp_replace(nfc_normalize(Country), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS c, coalesce(nullif(regexp_replace(nfc_normalize(Region), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS r, coalesce(nullif(regexp_replace(nfc_normalize(City), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS ci,
         coalesce(nullif(regexp_replace(nfc_normalize(PostalCode), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS p, coalesce(nullif(regexp_replace(nfc_normalize(Address), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') AS a, min(GeographyKey) AS GeographyKey
  FROM geo GROUP BY ALL
), cust_geo AS (
  SELECT nullif(regexp_replace(nfc_normalize(x.CustomerID), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS CustomerID, CAST(coalesce(m.GeographyKey, 0) AS BIGINT) AS GeographyKey
  FROM customers x LEFT JOIN norm_members m
    ON coalesce(nullif(regexp_replace(nfc_normalize(x.Country), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') = m.c AND coalesce(nullif(regexp_replace(nfc_normalize(x.Region), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') = m.r AND coalesce(nullif(regexp_replace(nfc_normalize(x.City), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') = m.ci
   AND coalesce(nullif(regexp_replace(nfc_normalize(x.PostalCode), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') = m.p AND coalesce(nullif(regexp_replace(nfc_normalize(x.Address), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), '') = m.a
) SELECT * FROM cust_geo
