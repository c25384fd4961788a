SELECT
    order_id, customer_id, product_id, order_date, status, quantity, net_revenue, category, supplier, city, tier,
    (SELECT count(*) FROM kept_returns r WHERE r.order_id = o.order_id) AS return_count
FROM described_lines o
