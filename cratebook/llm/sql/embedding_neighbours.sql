WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), pairs AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        list_inner_product(query.vector, other.vector) / (
            sqrt(list_inner_product(query.vector, query.vector)) * sqrt(list_inner_product(other.vector, other.vector))
        ) AS score
    FROM vectors AS query
    JOIN vectors AS other ON len(query.vector) = len(other.vector) AND query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
