"""Reference SQL (DuckDB dialect) for clickstream jobs, over the raw ``access_log``
table; used by the tests to check the Spark jobs. The common table expressions
restate the parsing rules: trim, split on the two characters ``^A``, four fields, a
decimal seconds field, a ``?`` in the request; query pairs decoded, blank or
undecodable ones skipped, the last pair of a key winning."""

LINES_CTE = r"""
lines AS (
  SELECT source_file, line_no, line, f,
         CASE WHEN line IS NULL OR regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
              WHEN len(f) <> 4 THEN 'fields'
              WHEN NOT regexp_full_match(f[2], '[0-9]+(\.[0-9]+)?') THEN 'time'
              WHEN strpos(f[4], '?') = 0 THEN 'query' END AS reason
  FROM (SELECT *, string_split_regex(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '(\^A)+$', ''), '\^A') AS f
        FROM access_log))
"""

EVENTS_CTE = "WITH " + LINES_CTE + r""",
valid AS (SELECT source_file, line_no, f[1] AS ip,
                 CAST(floor(CAST(f[2] AS DECIMAL(38, 18)) * 1000) AS BIGINT) AS s_time,
                 string_split(substr(f[4], strpos(f[4], '?') + 1), '&') AS parts
          FROM lines WHERE reason IS NULL),
pairs AS (SELECT source_file, line_no, i AS pos, parts[i] AS p FROM valid, unnest(range(1, len(parts) + 1)) AS t(i)),
kv AS (SELECT source_file, line_no, pos, substr(p, 1, strpos(p, '=') - 1) AS k, substr(p, strpos(p, '=') + 1) AS raw
       FROM pairs WHERE strpos(p, '=') > 0),
dec AS (SELECT source_file, line_no, pos, k, url_decode(replace(raw, '+', ' ')) AS v FROM kv
        WHERE NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')),
kept AS (SELECT * FROM dec WHERE regexp_matches(k, '\S') AND regexp_matches(v, '\S')),
last AS (SELECT source_file, line_no, k, arg_max(v, pos) AS v FROM kept GROUP BY ALL),
wide AS (SELECT source_file, line_no,
                max(v) FILTER (WHERE k = 'en') AS en, max(v) FILTER (WHERE k = 'pl') AS pl,
                max(v) FILTER (WHERE k = 'u_ud') AS u_ud, max(v) FILTER (WHERE k = 'u_sd') AS u_sd,
                max(v) FILTER (WHERE k = 'u_mid') AS u_mid, max(v) FILTER (WHERE k = 'p_url') AS p_url,
                max(v) FILTER (WHERE k = 'p_ref') AS p_ref, max(v) FILTER (WHERE k = 'b_iev') AS b_iev
         FROM last GROUP BY ALL),
parsed AS (SELECT v.source_file, v.line_no, v.ip, v.s_time, w.en, w.pl, w.u_ud, w.u_sd, w.u_mid, w.p_url, w.p_ref, w.b_iev
           FROM valid v LEFT JOIN wide w USING (source_file, line_no)),
ev AS (SELECT s_time, u_ud, u_mid, en,
              arg_min(pl, (source_file, line_no)) AS pl, arg_min(u_sd, (source_file, line_no)) AS u_sd,
              arg_min(p_url, (source_file, line_no)) AS p_url, arg_min(p_ref, (source_file, line_no)) AS p_ref,
              arg_min(b_iev, (source_file, line_no)) AS b_iev,
              DATE '1970-01-01' + CAST(floor(s_time / 86400000) AS INTEGER) AS day,
              CAST(floor(s_time / 3600000) % 24 AS INTEGER) AS hour
       FROM parsed WHERE en IN ('e_l', 'e_pv', 'e_crt', 'e_cs', 'e_cr', 'e_e') GROUP BY s_time, u_ud, u_mid, en),
pev AS (SELECT * FROM ev WHERE pl IS NOT NULL AND regexp_matches(pl, '\S'))
"""


def _nonblank(c: str) -> str:
    return f"{c} IS NOT NULL AND regexp_matches({c}, '\\S')"


def _platform_count(measure: str, where: str, expr: str) -> str:
    return EVENTS_CTE + f"""
SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, {expr} AS {measure}
FROM pev WHERE {where} GROUP BY GROUPING SETS ((day, pl), (day))"""


REJECT_LINES_SQL = "WITH " + LINES_CTE + """
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line, reason FROM lines WHERE reason IS NOT NULL"""

ETL_COUNTS_SQL = EVENTS_CTE + """,
kinds AS (SELECT source_file, line_no, max(en IN ('e_l', 'e_pv', 'e_crt', 'e_cs', 'e_cr', 'e_e')) AS kept
          FROM parsed GROUP BY ALL),
per_line AS (SELECT source_file, line_no, count(*) AS copies, any_value(reason) AS reason FROM lines GROUP BY ALL)
SELECT try_strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d')::DATE AS landing_day,
       sum(copies)::BIGINT AS input_rows, count(*) AS distinct_lines, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE coalesce(k.kept, false)) AS kept,
       count(*) FILTER (WHERE reason = 'empty') AS rejected_empty, count(*) FILTER (WHERE reason = 'fields') AS rejected_fields,
       count(*) FILTER (WHERE reason = 'time') AS rejected_time, count(*) FILTER (WHERE reason = 'query') AS rejected_query
FROM per_line LEFT JOIN kinds k USING (source_file, line_no) GROUP BY 1"""

ACTIVE_USERS_SQL = _platform_count("active_users", _nonblank("u_ud"), "count(DISTINCT u_ud)")
NEW_USERS_SQL = _platform_count("new_users", "en = 'e_l' AND " + _nonblank("u_ud"), "count(DISTINCT u_ud)")
ACTIVE_MEMBERS_SQL = _platform_count("active_members", "en = 'e_pv' AND " + _nonblank("u_mid"), "count(DISTINCT u_mid)")

SESSION_STATS_SQL = EVENTS_CTE + r""",
s AS (SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform,
             regexp_replace(u_sd, '^\s+|\s+$', '', 'g') AS sid, max(s_time) - min(s_time) AS len
      FROM pev WHERE u_sd IS NOT NULL AND regexp_matches(u_sd, '\S')
      GROUP BY GROUPING SETS ((day, pl, regexp_replace(u_sd, '^\s+|\s+$', '', 'g')), (day, regexp_replace(u_sd, '^\s+|\s+$', '', 'g'))))
SELECT day, platform, count(*) AS sessions, CAST(ceil(sum(len) / 1000) AS BIGINT) AS session_length
FROM s GROUP BY day, platform"""


def _depth(who: str) -> str:
    return EVENTS_CTE + f""",
c AS (SELECT day, pl, {who}, count(*) AS n FROM pev
      WHERE en = 'e_pv' AND {_nonblank(who)} AND {_nonblank('p_url')} GROUP BY ALL),
b AS (SELECT day, pl AS platform,
             count(*) FILTER (WHERE n = 1) AS pv1, count(*) FILTER (WHERE n = 2) AS pv2,
             count(*) FILTER (WHERE n = 3) AS pv3, count(*) FILTER (WHERE n = 4) AS pv4,
             count(*) FILTER (WHERE n BETWEEN 5 AND 9) AS pv5_10, count(*) FILTER (WHERE n BETWEEN 10 AND 29) AS pv10_30,
             count(*) FILTER (WHERE n BETWEEN 30 AND 59) AS pv30_60, count(*) FILTER (WHERE n >= 60) AS pv60_plus
      FROM c GROUP BY ALL)
SELECT * FROM b
UNION ALL
SELECT day, 'all', sum(pv1)::BIGINT, sum(pv2)::BIGINT, sum(pv3)::BIGINT, sum(pv4)::BIGINT, sum(pv5_10)::BIGINT,
       sum(pv10_30)::BIGINT, sum(pv30_60)::BIGINT, sum(pv60_plus)::BIGINT FROM b GROUP BY day"""


USER_VIEW_DEPTH_SQL = _depth("u_ud")
SESSION_VIEW_DEPTH_SQL = _depth("u_sd")

PAGE_PV_UV_SQL = EVENTS_CTE + f"""
SELECT day, p_url, count(*) AS pv, count(DISTINCT CASE WHEN {_nonblank('u_ud')} THEN u_ud END) AS uv
FROM ev WHERE en = 'e_pv' AND {_nonblank('p_url')} GROUP BY day, p_url"""

HOURLY_ACTIVE_USERS_SQL = EVENTS_CTE + """,
h AS (SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, hour, count(DISTINCT u_ud) AS n
      FROM pev WHERE """ + _nonblank("u_ud") + """ GROUP BY GROUPING SETS ((day, pl, hour), (day, hour)))
SELECT day, platform, """ + ", ".join(f"CAST(coalesce(max(n) FILTER (WHERE hour = {h}), 0) AS BIGINT) AS hour_{h:02d}" for h in range(24)) + """
FROM h GROUP BY day, platform"""

DATE_DIMENSION_SQL = EVENTS_CTE + """,
d AS (SELECT DISTINCT day FROM ev),
p AS (SELECT DISTINCT grain, calendar FROM (
  SELECT 'year' AS grain, date_trunc('year', day)::DATE AS calendar FROM d UNION ALL
  SELECT 'season', date_trunc('quarter', day)::DATE FROM d UNION ALL
  SELECT 'month', date_trunc('month', day)::DATE FROM d UNION ALL
  SELECT 'week', (day - CAST(dayofweek(day) AS INTEGER))::DATE FROM d UNION ALL
  SELECT 'day', day FROM d))
SELECT grain, calendar, CAST(year(calendar) AS INTEGER) AS year,
       CAST(CASE WHEN grain = 'year' THEN 0 ELSE quarter(calendar) END AS INTEGER) AS season,
       CAST(CASE WHEN grain IN ('year', 'season') THEN 0 ELSE month(calendar) END AS INTEGER) AS month,
       CAST(CASE WHEN grain = 'week' THEN least(53, (dayofyear(calendar) + dayofweek(date_trunc('year', calendar)) + 1 - 2) // 7 + 1)
                 ELSE 0 END AS INTEGER) AS week,
       CAST(CASE WHEN grain IN ('week', 'day') THEN day(calendar) ELSE 0 END AS INTEGER) AS day
FROM p"""


TOTAL_USERS_SQL = EVENTS_CTE + """,
daily AS (""" + NEW_USERS_SQL[len(EVENTS_CTE):] + """),
last_day AS (SELECT max(day) AS d FROM ev),
spans AS (SELECT platform, min(day) AS first FROM daily GROUP BY platform),
spine AS (SELECT platform, CAST(unnest(generate_series(first, (SELECT d FROM last_day), INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT s.day, s.platform, coalesce(d.new_users, 0) AS new_users,
       CAST(sum(coalesce(d.new_users, 0)) OVER (PARTITION BY s.platform ORDER BY s.day) AS BIGINT) AS total_users
FROM spine s LEFT JOIN daily d USING (day, platform)"""

NEW_MEMBERS_BODY = """
mem AS (SELECT * FROM pev WHERE regexp_full_match(u_mid, '[0-9a-zA-Z]{1,32}')),
firsts AS (SELECT u_mid, min(day) AS first_day FROM mem WHERE u_mid NOT IN (SELECT member_id FROM known_members) GROUP BY u_mid),
new_rows AS (SELECT m.* FROM mem m JOIN firsts f ON m.u_mid = f.u_mid AND m.day = f.first_day),
daily AS (SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, count(DISTINCT u_mid) AS new_members
          FROM new_rows GROUP BY GROUPING SETS ((day, pl), (day)))"""

NEW_MEMBERS_SQL = EVENTS_CTE + "," + NEW_MEMBERS_BODY + """
SELECT * FROM daily"""

TOTAL_MEMBERS_SQL = EVENTS_CTE + "," + NEW_MEMBERS_BODY + """,
last_day AS (SELECT max(day) AS d FROM ev),
spans AS (SELECT platform, min(day) AS first FROM daily GROUP BY platform),
spine AS (SELECT platform, CAST(unnest(generate_series(first, (SELECT d FROM last_day), INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT s.day, s.platform, coalesce(d.new_members, 0) AS new_members,
       CAST(sum(coalesce(d.new_members, 0)) OVER (PARTITION BY s.platform ORDER BY s.day) AS BIGINT) AS total_members
FROM spine s LEFT JOIN daily d USING (day, platform)"""

AGENTS_CTE = """,
agents AS (SELECT DISTINCT b_iev FROM parsed WHERE b_iev IS NOT NULL),
hits AS (SELECT a.b_iev, r.target, r.rule_id, r.name,
                coalesce(r.version, CASE r.version_group WHEN 1 THEN regexp_extract(a.b_iev, r.pattern, 1) WHEN 2 THEN regexp_extract(a.b_iev, r.pattern, 2) WHEN 3 THEN regexp_extract(a.b_iev, r.pattern, 3) WHEN 4 THEN regexp_extract(a.b_iev, r.pattern, 4) WHEN 5 THEN regexp_extract(a.b_iev, r.pattern, 5) WHEN 6 THEN regexp_extract(a.b_iev, r.pattern, 6) WHEN 7 THEN regexp_extract(a.b_iev, r.pattern, 7) WHEN 8 THEN regexp_extract(a.b_iev, r.pattern, 8) WHEN 9 THEN regexp_extract(a.b_iev, r.pattern, 9) END) AS version
         FROM agents a JOIN agent_rules r ON regexp_matches(a.b_iev, r.pattern)),
best AS (SELECT b_iev, target, arg_min(name, rule_id) AS name, arg_min(version, rule_id) AS version FROM hits GROUP BY ALL),
ua AS (SELECT a.b_iev, b.name AS browser, b.version AS browser_version, o.name AS os, o.version AS os_version
       FROM agents a LEFT JOIN best b ON a.b_iev = b.b_iev AND b.target = 'browser'
                     LEFT JOIN best o ON a.b_iev = o.b_iev AND o.target = 'os')"""

ENRICH_USER_AGENT_SQL = EVENTS_CTE + AGENTS_CTE + """
SELECT b_iev, browser, browser_version, os, os_version FROM ua"""

REFERRER_CTE = r""",
refs AS (SELECT DISTINCT p_ref FROM ev WHERE p_ref IS NOT NULL AND regexp_matches(p_ref, '\S')),
hosts AS (SELECT p_ref, lower(regexp_extract(CASE WHEN strpos(p_ref, '://') > 0 THEN p_ref ELSE 'http://' || p_ref END,
                                             '://([^/?#:]*)', 1)) AS host FROM refs),
matched AS (SELECT h.p_ref, min(r.id) AS id FROM hosts h JOIN referrer_rules r
              ON r.id >= 3 AND ('http://' || h.host = r.url OR starts_with('http://' || h.host, r.url)
                                OR regexp_full_match('http://' || h.host, r.url))
            GROUP BY h.p_ref),
src AS (SELECT h.p_ref, h.host,
               CAST(CASE WHEN h.host = '' OR NOT regexp_full_match(h.host, '[a-z0-9.\-]+') OR h.host = 'shop.lumenmart.example' THEN 0
                         ELSE coalesce(m.id, 2) END AS BIGINT) AS source_id
        FROM hosts h LEFT JOIN matched m USING (p_ref))"""

CLASSIFY_REFERRER_SQL = EVENTS_CTE + REFERRER_CTE + """
SELECT p_ref, host, source_id FROM src"""

INBOUND_STATS_SQL = EVENTS_CTE + REFERRER_CTE + r""",
rows_ AS (SELECT e.*, s.source_id FROM pev e JOIN src s USING (p_ref)
          WHERE e.en = 'e_pv' AND e.u_ud IS NOT NULL AND regexp_matches(e.u_ud, '\S')
            AND e.u_sd IS NOT NULL AND regexp_matches(e.u_sd, '\S') AND s.source_id <> 0)
SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform,
       CAST(CASE WHEN GROUPING(source_id) = 1 THEN 1 ELSE source_id END AS BIGINT) AS source_id,
       count(DISTINCT u_ud) AS active_users, count(DISTINCT u_sd) AS sessions
FROM rows_ GROUP BY GROUPING SETS ((day, pl, source_id), (day, pl), (day, source_id), (day))"""

PAGE_VIEWS_SQL = EVENTS_CTE + AGENTS_CTE + r""",
pvr AS (SELECT e.day, e.pl, coalesce(u.browser, 'unknown') AS browser,
               CASE WHEN u.browser IS NULL THEN 'unknown' ELSE coalesce(u.browser_version, 'unknown') END AS browser_version
        FROM pev e LEFT JOIN ua u ON e.b_iev = u.b_iev
        WHERE e.en = 'e_pv' AND e.p_url IS NOT NULL AND regexp_matches(e.p_url, '\S'))
SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, browser,
       CASE WHEN GROUPING(browser_version) = 1 THEN 'all' ELSE browser_version END AS browser_version, count(*) AS pv
FROM pvr GROUP BY GROUPING SETS ((day, pl, browser, browser_version), (day, pl, browser), (day, browser, browser_version), (day, browser))"""

SESSIONIZE_SQL = EVENTS_CTE + r""",
r AS (SELECT u_ud, s_time, lag(s_time) OVER (PARTITION BY u_ud ORDER BY s_time) AS prev
      FROM ev WHERE u_ud IS NOT NULL AND regexp_matches(u_ud, '\S')),
n AS (SELECT u_ud, s_time, sum(CASE WHEN prev IS NULL OR s_time - prev > 360000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY u_ud ORDER BY s_time ROWS UNBOUNDED PRECEDING) AS session_no FROM r)
SELECT u_ud, CAST(session_no AS INTEGER) AS session_no, min(s_time) AS start_ms, max(s_time) AS end_ms, count(*) AS events
FROM n GROUP BY u_ud, session_no"""

REGION_CTE = r"""
places AS (SELECT DISTINCT regexp_replace(place, '^\s+|\s+$', '', 'g') AS place FROM ip_ranges),
pr AS (SELECT place, strpos(place, '省') AS pi, substr(place, 1, 2) AS h2, substr(place, 4) AS r3, substr(place, 3) AS r2,
              substr(place, strpos(place, '省') + 1) AS ap FROM places),
region AS (
  SELECT place,
         CASE WHEN place = '局域网' OR pi > 1 OR h2 IN ('内蒙', '广西', '西藏', '宁夏', '新疆', '北京', '天津', '上海', '重庆', '香港', '澳门')
              THEN '中国' ELSE 'unknown' END AS country,
         CASE WHEN place = '局域网' THEN '上海市'
              WHEN pi > 1 THEN substr(place, 1, pi)
              WHEN h2 = '内蒙' THEN '内蒙古自治区'
              WHEN h2 IN ('广西', '西藏', '宁夏', '新疆') THEN h2
              WHEN h2 IN ('北京', '天津', '上海', '重庆') THEN h2 || '市'
              WHEN h2 IN ('香港', '澳门') THEN h2 || '特别行政区' ELSE 'unknown' END AS province,
         CASE WHEN place = '局域网' THEN 'unknown'
              WHEN pi > 1 THEN CASE WHEN strpos(ap, '市') > 0 THEN substr(ap, 1, strpos(ap, '市')) ELSE 'unknown' END
              WHEN h2 = '内蒙' THEN CASE WHEN strpos(r3, '市') > 1 THEN substr(r3, 1, strpos(r3, '市')) ELSE 'unknown' END
              WHEN h2 IN ('广西', '西藏', '宁夏', '新疆') THEN CASE WHEN strpos(r2, '市') > 1 THEN substr(r2, 1, strpos(r2, '市')) ELSE 'unknown' END
              WHEN h2 IN ('北京', '天津', '上海', '重庆') THEN
                   CASE WHEN strpos(r3, '区') > 1 THEN substr(r3, 1, strpos(r3, '区'))
                        WHEN strpos(r3, '县') > 1 THEN substr(r3, 1, strpos(r3, '县')) ELSE 'unknown' END
              ELSE 'unknown' END AS city
  FROM pr)
"""

NORMALIZE_REGION_SQL = "WITH " + REGION_CTE + """
SELECT place, country, province, city FROM region"""

IP_CTE = r""",
ips AS (SELECT DISTINCT ip FROM parsed WHERE ip IS NOT NULL),
num AS (SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                         AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: try_cast(x AS BIGINT) <= 255))
                        THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                           + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_number
        FROM ips),
located AS (SELECT n.ip, n.ip_number, r.place, r.isp FROM num n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.lo AND r.hi)"""

ENRICH_IP_LOCATION_SQL = EVENTS_CTE + IP_CTE + """
SELECT ip, ip_number, place, isp FROM located"""

LOCATION_STATS_SQL = EVENTS_CTE + IP_CTE + ", " + REGION_CTE + r""",
loc AS (SELECT l.ip, coalesce(g.country, 'unknown') AS c0, g.province AS p0, g.city AS t0
        FROM located l LEFT JOIN region g ON regexp_replace(l.place, '^\s+|\s+$', '', 'g') = g.place),
lv AS (SELECT ip, c0 AS country, CASE WHEN c0 = 'unknown' THEN 'unknown' ELSE coalesce(p0, 'unknown') END AS province,
              CASE WHEN c0 = 'unknown' OR coalesce(p0, 'unknown') = 'unknown' THEN 'unknown' ELSE coalesce(t0, 'unknown') END AS city
       FROM loc),
rows_ AS (SELECT e.day, e.pl, e.u_ud, e.u_sd, coalesce(lv.country, 'unknown') AS country,
                 coalesce(lv.province, 'unknown') AS province, coalesce(lv.city, 'unknown') AS city
          FROM (SELECT p.*, x.ip FROM pev p JOIN (SELECT s_time, u_ud, u_mid, en, arg_min(ip, (source_file, line_no)) AS ip
                                                    FROM parsed GROUP BY ALL) x
                  ON p.s_time = x.s_time AND p.u_ud IS NOT DISTINCT FROM x.u_ud AND p.u_mid IS NOT DISTINCT FROM x.u_mid
                     AND p.en = x.en) e
          LEFT JOIN lv ON e.ip = lv.ip
          WHERE e.en = 'e_pv' AND e.u_ud IS NOT NULL AND regexp_matches(e.u_ud, '\S')
            AND e.u_sd IS NOT NULL AND regexp_matches(e.u_sd, '\S')),
users AS (SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, country,
                 CASE WHEN GROUPING(province) = 1 THEN 'all' ELSE province END AS province,
                 CASE WHEN GROUPING(city) = 1 THEN 'all' ELSE city END AS city,
                 count(DISTINCT u_ud) AS active_users
          FROM rows_ GROUP BY GROUPING SETS ((day, pl, country), (day, pl, country, province), (day, pl, country, province, city),
                                             (day, country), (day, country, province), (day, country, province, city))),
sess AS (SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, country,
                CASE WHEN GROUPING(province) = 1 THEN 'all' ELSE province END AS province,
                CASE WHEN GROUPING(city) = 1 THEN 'all' ELSE city END AS city, u_sd, count(*) AS n
         FROM rows_ GROUP BY GROUPING SETS ((day, pl, country, u_sd), (day, pl, country, province, u_sd), (day, pl, country, province, city, u_sd),
                                            (day, country, u_sd), (day, country, province, u_sd), (day, country, province, city, u_sd))),
s2 AS (SELECT day, platform, country, province, city, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounce_sessions
       FROM sess GROUP BY ALL)
SELECT u.day, u.platform, u.country, u.province, u.city, u.active_users, s2.sessions, s2.bounce_sessions
FROM users u JOIN s2 USING (day, platform, country, province, city)"""

NAMED_QUERY_KEYS = ["en", "pl", "sdk", "ver", "u_ud", "u_sd", "u_mid", "c_time", "l", "b_iev", "b_rst", "p_url",
                    "p_ref", "tt", "oid", "on", "cua", "cut", "pt", "ca", "ac", "du"]


def _named(k: str) -> str:
    v = f"max(v) FILTER (WHERE k = '{k}')"
    if k in ("c_time", "du"):
        return f"CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN try_cast(trim({v}) AS BIGINT) END AS \"{k}\""
    if k == "cua":
        return f"try_cast({v} AS DECIMAL(18, 2)) AS cua"
    return f"{v} AS \"{k}\""


PARSE_ACCESS_LOG_SQL = EVENTS_CTE.replace("WITH ", "WITH dl AS (SELECT DISTINCT ON (source_file, line_no) * FROM access_log), ", 1).replace(
    "FROM access_log))", "FROM dl))") + """,
named AS (SELECT source_file, line_no, """ + ", ".join(_named(k) for k in NAMED_QUERY_KEYS) + """,
                 map_from_entries(list(struct_pack(k := k, v := v)) FILTER (WHERE k NOT IN (""" + ", ".join(
    f"'{k}'" for k in NAMED_QUERY_KEYS + ["ip", "s_time"]) + """))) AS extra
          FROM last GROUP BY source_file, line_no)
SELECT v.source_file, v.line_no, v.ip, v.s_time, """ + ", ".join(f'n."{k}"' for k in NAMED_QUERY_KEYS) + """,
       coalesce(n.extra, MAP {}) AS extra
FROM valid v LEFT JOIN named n USING (source_file, line_no)"""

HOURLY_SESSIONS_SQL = EVENTS_CTE + r""",
s AS (SELECT day, CASE WHEN GROUPING(pl) = 1 THEN 'all' ELSE pl END AS platform, hour,
             regexp_replace(u_sd, '^\s+|\s+$', '', 'g') AS sid, max(s_time) - min(s_time) AS len
      FROM pev WHERE u_sd IS NOT NULL AND regexp_matches(u_sd, '\S')
      GROUP BY GROUPING SETS ((day, pl, hour, regexp_replace(u_sd, '^\s+|\s+$', '', 'g')),
                              (day, hour, regexp_replace(u_sd, '^\s+|\s+$', '', 'g')))),
h AS (SELECT day, platform, hour, count(*) AS sessions, CAST(ceil(sum(len) / 1000) AS BIGINT) AS session_length
      FROM s GROUP BY ALL),
k AS (SELECT day, platform, hour, 'sessions' AS kpi, sessions AS v FROM h
      UNION ALL SELECT day, platform, hour, 'session_length', session_length FROM h)
SELECT day, platform, kpi, """ + ", ".join(f"CAST(coalesce(max(v) FILTER (WHERE hour = {h}), 0) AS BIGINT) AS hour_{h:02d}" for h in range(24)) + """
FROM k GROUP BY day, platform, kpi"""
