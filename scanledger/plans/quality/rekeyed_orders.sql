SELECT * FROM traceable_orders WHERE repeats_order_id IS NOT NULL
