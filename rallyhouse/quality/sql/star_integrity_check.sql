(WITH matches AS (SELECT match_key_as_written AS match_key FROM $dim_match),
      fact AS $star_schema_build_as_written
 SELECT 'as_written' AS star, * FROM $star_checks)
UNION ALL
(WITH matches AS $dim_match, fact AS $star_schema_build
 SELECT 'by_round' AS star, * FROM $star_checks)
