-- Each report that has an order, once.
SELECT DISTINCT * FROM all_pairs
