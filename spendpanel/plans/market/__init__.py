"""Market shares and market structure, from the invoice ledger."""
