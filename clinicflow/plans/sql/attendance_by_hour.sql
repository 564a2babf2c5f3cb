WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
t AS (SELECT *, regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g') AS s FROM cur),
h AS (
  SELECT *, CASE WHEN regexp_matches(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$') AND regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1)::INT <= 23
    AND regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2)::INT <= 59 AND regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3)::INT <= 59
    THEN regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1)::INT END AS hour FROM t
)
SELECT hour::INTEGER AS hour, count(*)::BIGINT AS appointments, count(*) FILTER (WHERE w = 'atendido')::BIGINT AS attended,
  count(*) FILTER (WHERE w = 'ausente')::BIGINT AS no_shows,
  CASE WHEN count(*) FILTER (WHERE w IN ('atendido', 'ausente')) > 0 THEN
    (count(*) FILTER (WHERE w = 'ausente'))::DOUBLE / count(*) FILTER (WHERE w IN ('atendido', 'ausente')) END AS no_show_rate
FROM h GROUP BY hour
