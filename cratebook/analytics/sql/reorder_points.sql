WITH recent AS (
    SELECT l_partkey AS p_partkey, l_shipdate, l_quantity, l_receiptdate - l_shipdate AS days
    FROM current_lines
    WHERE l_partkey IS NOT NULL AND l_quantity > 0 AND l_shipdate > (SELECT max(l_shipdate) - 365 FROM current_lines)
), demand AS (
    SELECT p_partkey, sum(units) / 365 AS daily_units, sum(units * units) / 365 - daily_units ** 2 AS daily_variance
    FROM (SELECT p_partkey, sum(l_quantity) AS units FROM recent GROUP BY p_partkey, l_shipdate)
    GROUP BY p_partkey
), leads AS (
    SELECT
        p_partkey,
        coalesce(avg(days) FILTER (days >= 0), (SELECT avg(days) FROM recent WHERE days >= 0)) AS lead_days,
        coalesce(var_pop(days) FILTER (days >= 0), (SELECT var_pop(days) FROM recent WHERE days >= 0)) AS lead_variance
    FROM recent
    GROUP BY p_partkey
), stock AS (
    SELECT ps_partkey AS p_partkey, sum(ps_availqty) AS units FROM current_offers WHERE ps_availqty > 0 GROUP BY ALL
)
SELECT
    p_partkey,
    coalesce(units, 0)::BIGINT AS available,
    daily_units,
    lead_days,
    -- The standard normal distribution's 95% quantile.
    1.6448536269514722 * sqrt(lead_days * daily_variance + daily_units ** 2 * lead_variance) AS safety_stock,
    daily_units * lead_days + safety_stock AS reorder_point,
    available < reorder_point AS reorder_now
FROM demand
JOIN leads USING (p_partkey)
LEFT JOIN stock USING (p_partkey)
