-- Each order once.
SELECT DISTINCT * FROM typed_orders
