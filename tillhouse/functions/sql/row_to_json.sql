SELECT
    to_json(struct_pack(
        customer_id, discount_pct, order_date, order_id, product_id, quantity, status, unit_price
    ))::VARCHAR AS raw_data,
    order_id,
    unit_price,
    status,
    (8 - list_count([
        order_id, customer_id, product_id, quantity, unit_price, order_date, status, discount_pct
    ]))::INTEGER AS null_fields
FROM raw_orders
