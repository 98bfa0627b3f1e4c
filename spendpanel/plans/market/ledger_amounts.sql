-- uses: exact_amounts
SELECT line_no, amount::DOUBLE AS amount FROM exact_amounts
