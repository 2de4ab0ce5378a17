WITH sold AS (
    SELECT
        l_partkey,
        l_shipdate,
        l_quantity::DECIMAL(18, 2) AS units,
        (coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0)))::DECIMAL(28, 4) AS net
    FROM current_lines
    WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity > 0
), span AS (
    SELECT min(l_shipdate) AS first_day, max(l_shipdate) AS last_day FROM sold
), sales AS (
    SELECT l_partkey, year(l_shipdate)::INTEGER AS ship_year, sum(units) AS units, sum(net) AS net
    FROM sold
    GROUP BY ALL
), year_before AS (
    SELECT l_partkey, year(l_shipdate)::INTEGER + 1 AS ship_year, sum(units) AS old_units, sum(net) AS old_net
    FROM sold, span
    WHERE l_shipdate + INTERVAL 1 YEAR <= last_day
    GROUP BY ALL
), bridge AS (
    SELECT
        p_type,
        ship_year,
        coalesce(sum(old_net), 0)::DOUBLE AS prior_revenue,
        coalesce(sum(units::DOUBLE * old_net / old_units - old_net), 0) AS volume_effect,
        coalesce(sum(net - units::DOUBLE * old_net / old_units), 0) AS price_effect,
        coalesce(sum(net) FILTER (old_net IS NULL), 0)::DOUBLE AS new_products,
        coalesce(-sum(old_net) FILTER (net IS NULL), 0)::DOUBLE AS lost_products,
        coalesce(sum(net), 0)::DOUBLE AS revenue
    FROM sales
    FULL JOIN year_before USING (l_partkey, ship_year)
    LEFT JOIN current_parts ON p_partkey = l_partkey
    GROUP BY ALL
)
SELECT
    p_type,
    ship_year,
    if(ship_year > year(first_day), prior_revenue, NULL) AS prior_revenue,
    if(ship_year > year(first_day), volume_effect, NULL) AS volume_effect,
    if(ship_year > year(first_day), price_effect, NULL) AS price_effect,
    if(ship_year > year(first_day), new_products, NULL) AS new_products,
    if(ship_year > year(first_day), lost_products, NULL) AS lost_products,
    revenue,
    last_day < make_date(ship_year, 12, 31) AS is_unfinished
FROM bridge, span
