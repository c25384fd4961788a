SELECT
    'gold' AS layer, 'gold.' || name AS table_name, stored AS rows_in, stored AS rows_out, 0::BIGINT AS bad_rows,
    coalesce(total, 0)::DOUBLE AS amount_total
FROM (
    SELECT 'daily_revenue_summary', count(*), sum(gross_revenue::DECIMAL(18, 2)) FROM daily_revenue_summary
    UNION ALL SELECT 'product_performance', count(*), sum(total_revenue::DECIMAL(18, 2)) FROM product_performance
    UNION ALL
    SELECT 'customer_lifetime_value', count(*), sum(lifetime_value::DECIMAL(18, 2)) FROM customer_lifetime_value
    UNION ALL SELECT 'city_revenue_summary', count(*), sum(total_revenue::DECIMAL(18, 2)) FROM city_revenue_summary
    UNION ALL SELECT 'return_analysis', count(*), sum(total_refunded::DECIMAL(18, 2)) FROM return_analysis
) AS totals(name, stored, total)
