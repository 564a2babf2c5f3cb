WITH cur AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS w FROM appointment QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC) = 1),
t AS (
  SELECT c.facility_id, regexp_replace(c.scheduled_time, '^\s+|\s+$', '', 'g') AS s, regexp_replace(c.attended_time, '^\s+|\s+$', '', 'g') AS a
  FROM cur c JOIN calendar_day fs ON fs.date_id = c.scheduled_date_id JOIN calendar_day fa ON fa.date_id = c.attended_date_id
  WHERE c.w = 'atendido' AND fs.year IS NOT NULL AND fs.month IS NOT NULL AND fs.day IS NOT NULL
    AND fs.year = fa.year AND fs.month = fa.month AND fs.day = fa.day
), v AS (
  SELECT facility_id,
    ((regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1)::BIGINT * 60 + regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2)::BIGINT) * 60 + regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3)::BIGINT) * 1000000
      + coalesce(rpad(nullif(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 5), ''), 6, '0')::BIGINT, 0) AS sm,
    (CASE WHEN regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 6) = '-' THEN -1 ELSE 1 END) * (regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 7)::INT * 3600 + coalesce(nullif(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 9), '')::INT, 0) * 60) AS so,
    ((regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1)::BIGINT * 60 + regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2)::BIGINT) * 60 + regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3)::BIGINT) * 1000000
      + coalesce(rpad(nullif(regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 5), ''), 6, '0')::BIGINT, 0) AS am,
    (CASE WHEN regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 6) = '-' THEN -1 ELSE 1 END) * (regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 7)::INT * 3600 + coalesce(nullif(regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 9), '')::INT, 0) * 60) AS ao
  FROM t
  WHERE regexp_matches(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$') AND regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1)::INT <= 23 AND regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2)::INT <= 59 AND regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3)::INT <= 59
    AND regexp_matches(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$') AND regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1)::INT <= 23 AND regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2)::INT <= 59 AND regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3)::INT <= 59
), dl AS (SELECT facility_id, (am - ao::BIGINT * 1000000) - (sm - so::BIGINT * 1000000) AS delay FROM v)
SELECT facility_id, count(*)::BIGINT AS visits, sum(delay)::DOUBLE / count(*) / 60000000.0 AS mean_delay_minutes,
  (count(*) FILTER (WHERE delay > 15 * 60000000))::DOUBLE / count(*) AS late_share
FROM dl GROUP BY facility_id
