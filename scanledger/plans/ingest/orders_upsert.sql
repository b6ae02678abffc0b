SELECT * FROM corrected_orders
