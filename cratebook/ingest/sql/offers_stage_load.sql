WITH split AS (
    SELECT st_recordkey, st_text, string_split(st_text, '|') AS pieces FROM stage_offer_records
), judged AS (
    SELECT
        *,
        CASE
            WHEN coalesce(st_text, '') = '' THEN 'empty'
            WHEN starts_with(st_text, 'PS_PARTKEY|') THEN 'header'
            WHEN len(pieces) < 5 THEN 'fields'
            WHEN NOT regexp_full_match(pieces[1], ' *[0-9]{1,18} *') THEN 'key'
            WHEN NOT regexp_full_match(pieces[2], ' *[0-9]{1,18} *') THEN 'key'
            WHEN NOT regexp_full_match(pieces[3], ' *(-?[0-9]{1,9})? *') THEN 'quantity'
            WHEN NOT regexp_full_match(pieces[4], ' *([0-9]{1,12}([.][0-9]{1,2})?)? *') THEN 'cost'
        END AS reject_reason
    FROM split
)
SELECT
    st_recordkey,
    trim(pieces[1], ' ')::BIGINT AS ps_partkey,
    trim(pieces[2], ' ')::BIGINT AS ps_suppkey,
    nullif(trim(pieces[3], ' '), '')::INTEGER AS ps_availqty,
    nullif(trim(pieces[4], ' '), '')::DOUBLE AS ps_supplycost,
    nullif(array_to_string(pieces[5:], '|'), '') AS ps_comment,
    reject_reason
FROM (SELECT st_recordkey, reject_reason, CASE WHEN reject_reason IS NULL THEN pieces END AS pieces FROM judged)
