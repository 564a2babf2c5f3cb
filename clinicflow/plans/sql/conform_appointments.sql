WITH t AS (
  SELECT appointment_id, recorded_at,
    regexp_replace(scheduled_time, '^\s+|\s+$', '', 'g') AS s, regexp_replace(attended_time, '^\s+|\s+$', '', 'g') AS a
  FROM appointment
), v AS (
  SELECT *,
    s IS NULL OR (regexp_matches(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$') AND try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1) AS INT) <= 23 AND try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2) AS INT) <= 59 AND try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3) AS INT) <= 59) AS s_ok,
    a IS NULL OR (regexp_matches(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$') AND try_cast(regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1) AS INT) <= 23 AND try_cast(regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2) AS INT) <= 59 AND try_cast(regexp_extract(a, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3) AS INT) <= 59) AS a_ok
  FROM t
)
SELECT appointment_id, recorded_at, s_ok AND a_ok AS valid,
  CASE WHEN NOT s_ok THEN 'scheduled_time' WHEN NOT a_ok THEN 'attended_time' END AS bad_column
FROM v
