WITH journeys AS (
    SELECT l_shipdate, l_receiptdate, count(*) AS lines, sum(l_extendedprice::DECIMAL(18, 2)) AS amount
    FROM current_lines
    WHERE l_shipdate IS NOT NULL AND (l_receiptdate IS NULL OR l_receiptdate >= l_shipdate)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(l_shipdate), max(coalesce(l_receiptdate, l_shipdate)), INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM journeys
)
SELECT
    calendar_day,
    coalesce(sum(lines) FILTER (l_shipdate = calendar_day), 0)::BIGINT AS shipped_lines,
    coalesce(sum(lines) FILTER (l_receiptdate = calendar_day), 0)::BIGINT AS received_lines,
    coalesce(sum(lines) FILTER (l_receiptdate IS DISTINCT FROM calendar_day), 0)::BIGINT AS transit_lines,
    coalesce(sum(amount) FILTER (l_receiptdate IS DISTINCT FROM calendar_day), 0)::DOUBLE AS transit_value
FROM calendar
LEFT JOIN journeys ON calendar_day BETWEEN l_shipdate AND coalesce(l_receiptdate, DATE '9999-12-31')
GROUP BY calendar_day
