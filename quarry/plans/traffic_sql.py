"""Reference SQL (DuckDB dialect) for traffic jobs, over tables registered under their
own names; used by the tests to check the Spark jobs."""

TYPED_PASSAGES_CTE = r"""
WITH raw AS (SELECT DISTINCT * FROM passages),
typed AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, monitor_id, camera_id,
         upper(regexp_replace(car, '^\s+|\s+$', '', 'g')) AS car,
         try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
         CASE WHEN regexp_full_match(regexp_replace(speed, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN try_cast(regexp_replace(speed, '^\s+|\s+$', '', 'g') AS INTEGER) END AS speed,
         road_id,
         CASE WHEN regexp_replace(area_id, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE area_id END AS area_id
  FROM raw),
p AS (SELECT * FROM typed WHERE car IS NOT NULL AND car <> '' AND speed IS NOT NULL
                           AND date IS NOT NULL AND action_time IS NOT NULL)
"""

MONITOR_FLOW_SQL = TYPED_PASSAGES_CTE + """
SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS cameras,
       CAST(count(DISTINCT camera_id) AS INTEGER) AS camera_count, count(*) AS passages, count(DISTINCT car) AS cars
FROM p GROUP BY monitor_id"""

TOP_MONITORS_SQL = TYPED_PASSAGES_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, monitor_id) AS INTEGER) AS rank, monitor_id, count(*) AS passages
  FROM p GROUP BY monitor_id) WHERE rank <= 5"""

TOP_MONITOR_DETAILS_SQL = TYPED_PASSAGES_CTE + """,
top AS (SELECT monitor_id FROM p GROUP BY monitor_id ORDER BY count(*) DESC, monitor_id LIMIT 5)
SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM p WHERE monitor_id IN (SELECT monitor_id FROM top)"""

SPEEDING_MONITORS_SQL = TYPED_PASSAGES_CTE + """,
c AS (SELECT monitor_id, count(*) FILTER (WHERE speed >= 120) AS high,
             count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS medium,
             count(*) FILTER (WHERE speed >= 60 AND speed < 90) AS normal,
             count(*) FILTER (WHERE speed < 60) AS low FROM p GROUP BY monitor_id)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id) AS INTEGER) AS rank,
                      monitor_id, high, medium, normal, low FROM c) WHERE rank <= 5"""

FASTEST_CARS_SQL = TYPED_PASSAGES_CTE + """,
c AS (SELECT monitor_id, count(*) FILTER (WHERE speed >= 120) AS high,
             count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS medium,
             count(*) FILTER (WHERE speed >= 60 AND speed < 90) AS normal,
             count(*) FILTER (WHERE speed < 60) AS low FROM p GROUP BY monitor_id),
top AS (SELECT monitor_id FROM c ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id LIMIT 5)
SELECT * FROM (
  SELECT monitor_id, CAST(row_number() OVER (PARTITION BY monitor_id ORDER BY speed DESC, action_time, car, camera_id) AS INTEGER) AS rank,
         car, speed, action_time, camera_id
  FROM p WHERE monitor_id IN (SELECT monitor_id FROM top)) WHERE rank <= 10"""

COMMON_VEHICLES_SQL = TYPED_PASSAGES_CTE + """
SELECT car FROM p WHERE area_id = '01' INTERSECT SELECT car FROM p WHERE area_id = '02'"""

VEHICLE_TRACKS_SQL = TYPED_PASSAGES_CTE + """
SELECT date, car, string_agg(monitor_id, ',' ORDER BY action_time, monitor_id, camera_id) AS track, count(*) AS passages
FROM p GROUP BY date, car"""

ROUTE_CONVERSION_SQL = TYPED_PASSAGES_CTE + """,
t AS (SELECT monitor_id AS m0,
             lead(monitor_id, 1) OVER w AS m1, lead(monitor_id, 2) OVER w AS m2,
             lead(monitor_id, 3) OVER w AS m3, lead(monitor_id, 4) OVER w AS m4
      FROM p WINDOW w AS (PARTITION BY date, car ORDER BY action_time, monitor_id, camera_id)),
c AS (SELECT count(*) FILTER (WHERE m0 = '0040') AS k1,
             count(*) FILTER (WHERE m0 = '0040' AND m1 = '0041') AS k2,
             count(*) FILTER (WHERE m0 = '0040' AND m1 = '0041' AND m2 = '0042') AS k3,
             count(*) FILTER (WHERE m0 = '0040' AND m1 = '0041' AND m2 = '0042' AND m3 = '0043') AS k4,
             count(*) FILTER (WHERE m0 = '0040' AND m1 = '0041' AND m2 = '0042' AND m3 = '0043' AND m4 = '0044') AS k5 FROM t),
s AS (SELECT 1 AS k, '0040' AS prefix, k1 AS occurrences, NULL::BIGINT AS prev FROM c
      UNION ALL SELECT 2, '0040,0041', k2, k1 FROM c
      UNION ALL SELECT 3, '0040,0041,0042', k3, k2 FROM c
      UNION ALL SELECT 4, '0040,0041,0042,0043', k4, k3 FROM c
      UNION ALL SELECT 5, '0040,0041,0042,0043,0044', k5, k4 FROM c)
SELECT CAST(k AS INTEGER) AS k, prefix, occurrences, CASE WHEN prev > 0 THEN occurrences / prev END AS rate FROM s"""

AREA_TOP_ROADS_SQL = TYPED_PASSAGES_CTE + """,
j AS (SELECT a.area_name, p.road_id, p.monitor_id FROM p JOIN areas a ON p.area_id = a.area_id WHERE p.area_id IS NOT NULL),
m AS (SELECT area_name, road_id, monitor_id, count(*) AS c FROM j GROUP BY ALL),
r AS (SELECT area_name, road_id, sum(c) AS passages,
             string_agg(monitor_id || '=' || CAST(c AS VARCHAR), '|' ORDER BY monitor_id) AS monitor_counts
      FROM m GROUP BY ALL)
SELECT area_name, rank, road_id, passages, monitor_counts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_name ORDER BY passages DESC, road_id) AS INTEGER) AS rank FROM r)
WHERE rank <= 3"""

TOP_DAYS_PER_MONTH_SQL = TYPED_PASSAGES_CTE + """,
d AS (SELECT CAST(action_time AS DATE) AS day, max(speed) AS peak_speed FROM p GROUP BY 1)
SELECT * FROM (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         CAST(row_number() OVER (PARTITION BY year(day), month(day) ORDER BY peak_speed DESC, day) AS INTEGER) AS rank,
         day, CAST(peak_speed AS INTEGER) AS peak_speed FROM d) WHERE rank <= 2"""

MONITOR_RANGE_CARS_SQL = TYPED_PASSAGES_CTE + """
SELECT monitor_id, list_sort(list_distinct(list(car))) AS cars, CAST(count(DISTINCT car) AS INTEGER) AS car_count
FROM p WHERE action_time BETWEEN TIMESTAMP '2027-01-01 08:00:00' AND TIMESTAMP '2027-01-01 09:00:00'
GROUP BY monitor_id"""

CAR_DAILY_STATS_SQL = TYPED_PASSAGES_CTE + """
SELECT date, car, count(*) AS passages, count(DISTINCT monitor_id) AS monitors, min(action_time) AS first_seen,
       max(action_time) AS last_seen, CAST(max(speed) AS INTEGER) AS max_speed FROM p GROUP BY date, car"""

UNREGISTERED_CAMERAS_SQL = TYPED_PASSAGES_CTE + """
SELECT monitor_id, camera_id, count(*) AS passages, min(action_time) AS first_seen, max(action_time) AS last_seen
FROM p WHERE NOT EXISTS (SELECT 1 FROM cameras c WHERE c.monitor_id = p.monitor_id AND c.camera_id = p.camera_id)
GROUP BY monitor_id, camera_id"""

MONITOR_HEALTH_SQL = TYPED_PASSAGES_CTE + """,
seen AS (SELECT DISTINCT monitor_id, camera_id FROM p),
r AS (SELECT DISTINCT c.monitor_id, c.camera_id, s.camera_id IS NOT NULL AS is_seen
      FROM cameras c LEFT JOIN seen s ON c.monitor_id = s.monitor_id AND c.camera_id = s.camera_id)
SELECT monitor_id, CAST(count(*) AS INTEGER) AS registered, CAST(count(*) FILTER (WHERE is_seen) AS INTEGER) AS seen,
       coalesce(list_sort(list(camera_id) FILTER (WHERE NOT is_seen)), []) AS faulty_cameras,
       count(*) FILTER (WHERE NOT is_seen) = 0 AS normal
FROM r GROUP BY monitor_id"""

ROAD_HIERARCHY_SQL = TYPED_PASSAGES_CTE + """,
l AS (SELECT DISTINCT area_id, road_id, monitor_id FROM p WHERE area_id IS NOT NULL)
SELECT 'area:' || l.area_id AS node, a.area_name AS name, list_sort(list(DISTINCT 'road:' || road_id)) AS children
FROM l LEFT JOIN areas a ON l.area_id = a.area_id GROUP BY l.area_id, a.area_name
UNION ALL
SELECT 'road:' || road_id, NULL, list_sort(list(DISTINCT 'monitor:' || monitor_id)) FROM l GROUP BY road_id"""

SPEED_QUANTILE_COUNTS_SQL = TYPED_PASSAGES_CTE + """
SELECT date, monitor_id, count(*) AS passages FROM p GROUP BY date, monitor_id"""
