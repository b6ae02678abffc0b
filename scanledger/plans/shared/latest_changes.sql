-- The change that counts for each order.
SELECT * FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
