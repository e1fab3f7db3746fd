WITH earlier AS $star_schema_build,
merged AS $feed_merge_into_zone,
later AS (WITH zone_points AS (SELECT * FROM merged) SELECT * FROM $star_schema_build),
copies AS (
    SELECT * EXCLUDE (synced), count(*) FILTER (NOT synced) AS held, count(*) FILTER (synced) AS wanted
    FROM (SELECT *, false AS synced FROM earlier UNION ALL SELECT *, true FROM later)
    GROUP BY ALL)
SELECT year, round_group, CAST(sum(held) AS BIGINT) AS rows_before,
       CAST(sum(wanted) AS BIGINT) AS rows_after, bool_or(held <> wanted) AS rewritten
FROM copies
GROUP BY year, round_group
