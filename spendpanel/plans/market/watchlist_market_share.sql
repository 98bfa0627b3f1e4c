-- uses: ledger_market_share
SELECT * FROM ledger_market_share WHERE supplier IN (SELECT supplier FROM supplier_watchlist)
