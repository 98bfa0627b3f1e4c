-- uses: exact_amounts
-- Ledger lines, each with the number and time of the first arrival of its content.
SELECT *, first_value(line_no) OVER copies AS original_line_no,
    first_value(received_at) OVER copies AS original_received_at
FROM exact_amounts
WINDOW copies AS (
    PARTITION BY org_form, supplier, larger_companies, fiscal_year, original_municipality_id,
        new_municipality_id, municipality, county_number, county, revenue, num_invoices,
        function_code, account_code, ncode1, regi_friv, regi_vat, main_area, industry_text,
        function_area, account_name, original_municipality, supplier_group, org_number
    ORDER BY received_at, line_no
)
