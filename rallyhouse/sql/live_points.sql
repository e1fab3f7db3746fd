-- The fed points whose deciding record is a put.
SELECT * FROM (
    SELECT * FROM point_feed
    WHERE match_id IS NOT NULL AND pt IS NOT NULL AND change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY match_id, pt ORDER BY recorded_at DESC NULLS LAST, feed_id DESC) = 1
) WHERE change_kind = 'put'
