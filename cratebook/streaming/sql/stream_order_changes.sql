WITH changes AS (
    SELECT DISTINCT * FROM raw_order_changes
), moves AS (
    SELECT ch_orderkey AS moved_order
    FROM changes
    WHERE ch_op <> 'D'
    WINDOW in_sequence AS (PARTITION BY ch_orderkey ORDER BY ch_seq)
    QUALIFY row_number() OVER in_sequence > 1 AND ch_orderstatus IS DISTINCT FROM lag(ch_orderstatus) OVER in_sequence
)
SELECT
    ch_orderkey,
    count(*) OVER (PARTITION BY ch_orderkey) AS change_count,
    ch_seq AS last_seq,
    ch_op = 'D' AS deleted,
    CASE WHEN ch_op <> 'D' THEN ch_orderstatus END AS last_status,
    CASE WHEN ch_op <> 'D' THEN ch_totalprice END AS last_totalprice,
    (SELECT count(*) FROM moves WHERE moved_order = ch_orderkey) AS status_moves
FROM changes
QUALIFY ch_seq = max(ch_seq) OVER (PARTITION BY ch_orderkey)
