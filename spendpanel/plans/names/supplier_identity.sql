-- uses: staffing_sales
-- This lists every pair of connected names, so use it only where the groups are small.
WITH RECURSIVE registrations AS (
    SELECT DISTINCT supplier, org_number FROM invoice_ledger WHERE supplier IS NOT NULL
), links(a, b) AS (
    SELECT x.supplier, y.supplier FROM registrations x JOIN registrations y USING (org_number)
), reach(supplier, other) AS (
    SELECT supplier, supplier FROM registrations
    UNION SELECT supplier, b FROM reach JOIN links ON a = other
), firms AS (
    SELECT supplier, min(other) AS firm FROM reach GROUP BY supplier
), sizes AS (
    SELECT firm, count(DISTINCT supplier) AS n_names, count(DISTINCT org_number) AS n_org_numbers
    FROM firms JOIN registrations USING (supplier) GROUP BY firm
), sales AS (
    SELECT firm, sum(revenue) AS sold FROM firms JOIN staffing_sales USING (supplier) GROUP BY firm
)
SELECT supplier, firm, n_names, n_org_numbers, coalesce(sold, 0)::DOUBLE AS firm_revenue
FROM firms JOIN sizes USING (firm) LEFT JOIN sales USING (firm)
