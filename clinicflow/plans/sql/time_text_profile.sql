WITH r AS (
  SELECT DISTINCT raw FROM (SELECT scheduled_time AS raw FROM appointment UNION ALL SELECT attended_time FROM appointment) WHERE raw IS NOT NULL
), t AS (SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM r),
v AS (
  SELECT *, coalesce(regexp_matches(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$') AND try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1) AS INT) <= 23 AND try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2) AS INT) <= 59 AND try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3) AS INT) <= 59, false) AS ok FROM t
)
SELECT raw, ok AS valid,
  CASE WHEN ok THEN ((try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 1) AS BIGINT) * 60 + try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 2) AS BIGINT)) * 60 + try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 3) AS BIGINT)) * 1000000
      + coalesce(rpad(nullif(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 5), ''), 6, '0')::BIGINT, 0) END AS micros_of_day,
  CASE WHEN ok THEN ((CASE WHEN regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 6) = '-' THEN -1 ELSE 1 END) * (try_cast(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 7) AS INT) * 3600 + coalesce(nullif(regexp_extract(s, '^(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?([+-])(\d{2})(:(\d{2}))?$', 9), '')::INT, 0) * 60))::INTEGER END AS utc_offset_seconds
FROM v
