"""DuckDB SQL stating what the jobs return, over the raw tables registered as views.

Each constant is a complete query over the views ``obs_reports``,
``obs_updates``, ``station_list``, ``report_requests``, ``snapshot_requests``
and ``period_requests``. They restate the cleaning rules in plain SQL and
compute every answer by brute force (for example, every point against
every station), so the tests can compare the distributed jobs with them.
"""

from __future__ import annotations

NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
TIME = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"


def _num(c: str) -> str:
    return (f"(CASE WHEN {c} IS NOT NULL AND {c} <> 'null' AND regexp_matches({c}, '{NUMBER}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{NUMBER}', 1) AS DOUBLE) END)")


def _text(c: str) -> str:
    return f"(CASE WHEN {c} = 'null' THEN NULL ELSE {c} END)"


def _part(c: str, i: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{TIME}', {i}), '') AS INTEGER)"


def _time(c: str) -> str:
    y, m, d, h, mi = (_part(c, i) for i in range(1, 6))
    return (f"(CASE WHEN {h} < 24 AND {mi} < 60 AND "
            f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) IS NOT NULL "
            f"THEN make_timestamp({y}, {m}, {d}, {h}, {mi}, 0) END)")


def r2(x: str, digits: int = 2) -> str:
    """Half-to-even rounding as ``round_even(x * 10^d, 0) / 10^d``."""
    f = 10 ** digits
    return f"(round_even(({x}) * {f}, 0) / {f})"


def micro(x: str) -> str:
    return f"CAST(round_even(({x}) * 1000000, 0) AS BIGINT)"


def exact_mean(s: str, n: str, digits: int = 2) -> str:
    """Half-to-even rounding of the rational ``s / (n * 10^6)`` at ``digits`` decimals."""
    d = f"(CAST({n} AS HUGEINT) * {10 ** (6 - digits)})"
    r = f"((({s}) % {d} + {d}) % {d})"
    q = f"((({s}) - {r}) // {d})"
    up = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND (({q} % 2) + 2) % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CAST({q} + {up} AS DOUBLE) / {10 ** digits})"


OBS_COLS = ("station, time, date, year, month, day, hour, minute, lon, lat, tmp, dwp, relh, "
            "drct, sknt, alti, vsby, feel, skyc1, wxcodes, metar")


def _parsed(table: str) -> str:
    return f"""
SELECT seq, station AS station_text, {_text('station')} AS station, valid,
  coalesce(regexp_matches(valid, '{TIME}'), false) AS time_matched,
  {_time('valid')} AS time,
  {_num('lon')} AS lon, {_num('lat')} AS lat,
  {_num('tmpf')} AS tmp, {_num('dwpf')} AS dwp, {_num('relh')} AS relh, {_num('drct')} AS drct,
  {_num('sknt')} AS sknt, {_num('alti')} AS alti, {_num('vsby')} AS vsby, {_num('feel')} AS feel,
  {_text('skyc1')} AS skyc1, {_text('wxcodes')} AS wxcodes, {_text('metar')} AS metar
FROM {table}"""


def _checked(src: str) -> str:
    return f"""
SELECT *, CASE WHEN time IS NULL THEN 'time'
  WHEN station IS NULL OR lon IS NULL OR lat IS NULL THEN 'position'
  WHEN tmp IS NULL OR dwp IS NULL OR relh IS NULL OR drct IS NULL OR sknt IS NULL
    OR alti IS NULL OR vsby IS NULL OR feel IS NULL THEN 'measure' END AS reason
FROM {src}"""


def _valid(src: str) -> str:
    return f"""
SELECT seq, station, time, CAST(time AS DATE) AS date, CAST(year(time) AS INTEGER) AS year,
  CAST(month(time) AS INTEGER) AS month, CAST(day(time) AS INTEGER) AS day,
  CAST(hour(time) AS INTEGER) AS hour, CAST(minute(time) AS INTEGER) AS minute,
  lon, lat, tmp, dwp, relh, drct, sknt, alti, vsby, feel, skyc1, wxcodes, metar
FROM {src} WHERE reason IS NULL"""


def _latest(src: str, key: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) AS rn FROM {src}
) WHERE rn = 1"""


# Common table expressions: cleaned report lines, the two keyed tables and stations.
CLEAN_CTES = f"""
WITH parsed AS ({_parsed('obs_reports')}),
checked AS ({_checked('parsed')}),
valid_lines AS ({_valid('checked')}),
by_time AS ({_latest('valid_lines', 'time, station, lon, lat')}),
by_station AS ({_latest('valid_lines', 'lat, lon, time')}),
st_parsed AS (
  SELECT seq, station AS station_text, {_text('station')} AS station, lon AS lon_text,
    lat AS lat_text, {_num('lon')} AS lon_num, {_num('lat')} AS lat_num FROM station_list),
st_ok AS (
  SELECT seq, station, lon_num AS lon, lat_num AS lat FROM st_parsed
  WHERE station IS NOT NULL AND lon_num IS NOT NULL AND lat_num IS NOT NULL),
stations AS (
  SELECT station, lon, lat FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY seq) AS rn FROM st_ok) WHERE rn = 1),
positions AS (SELECT lat, lon, min(station) AS station, count(*) AS n_stations FROM stations GROUP BY lat, lon),
points AS (
  SELECT request_id, lat, lon FROM report_requests
  WHERE station IS NULL AND lat IS NOT NULL AND lon IS NOT NULL),
distances AS (
  SELECT p.request_id, s.lat, s.lon, s.station,
    {r2('(s.lat - p.lat) * (s.lat - p.lat) + (s.lon - p.lon) * (s.lon - p.lon)', 4)} AS dist2
  FROM points p CROSS JOIN positions s),
nearest AS (
  SELECT request_id, station, lat, lon, dist2 FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist2, lat, lon) AS rn FROM distances)
  WHERE rn = 1),
by_name AS (
  SELECT r.request_id, s.station, s.lat, s.lon FROM report_requests r JOIN stations s ON r.station = s.station),
resolved AS (
  SELECT x.request_id, x.station, x.lat, x.lon, r.year FROM (
    SELECT request_id, station, lat, lon FROM by_name
    UNION ALL SELECT request_id, station, lat, lon FROM nearest) x
  JOIN report_requests r USING (request_id)),
daily AS (
  SELECT lat, lon, year, printf('%04d/%02d/%02d', year, month, day) AS ymd,
    {r2('max(tmp)')} AS tmp_max, {r2('min(tmp)')} AS tmp_min
  FROM by_station GROUP BY lat, lon, year, month, day),
quarterly AS (
  SELECT lat, lon, year, CAST(ceil(month / 3) AS INTEGER) AS quarter,
    {exact_mean(f'sum({micro("tmp")})', 'count(*)')} AS tmp_mean
  FROM by_station GROUP BY lat, lon, year, quarter),
monthly AS (
  SELECT lat, lon, year, month, max(tmp) AS tmp_max, min(tmp) AS tmp_min
  FROM by_station GROUP BY lat, lon, year, month),
wind AS (
  SELECT lat, lon, CAST(ceil(month / 3) AS INTEGER) AS quarter,
    CAST(CASE WHEN drct = 0 THEN 8 ELSE ceil(drct / 45) END AS INTEGER) AS sector,
    count(*) AS n
  FROM by_station GROUP BY ALL)
"""

LOAD_STATIONS_SQL = CLEAN_CTES + "SELECT station, lon, lat FROM stations"

QUARANTINE_BAD_STATIONS_SQL = CLEAN_CTES + """
SELECT seq, station_text AS station, lon_text AS lon, lat_text AS lat,
  CASE WHEN station IS NULL THEN 'station' ELSE 'position' END AS reason
FROM st_parsed WHERE station IS NULL OR lon_num IS NULL OR lat_num IS NULL"""

STATION_AT_LOCATION_SQL = CLEAN_CTES + "SELECT lat, lon, station, n_stations FROM positions"

STATION_NAME_CONFLICTS_SQL = CLEAN_CTES + """
SELECT station, count(*) AS n_lines, count(DISTINCT (lon, lat)) AS n_positions,
  arg_min(lon, seq) AS kept_lon, arg_min(lat, seq) AS kept_lat
FROM st_ok GROUP BY station HAVING count(*) >= 2"""

LOAD_OBS_BY_TIME_SQL = CLEAN_CTES + f"SELECT {OBS_COLS} FROM by_time"

LOAD_OBS_BY_STATION_SQL = CLEAN_CTES + f"SELECT {OBS_COLS} FROM by_station"

QUARANTINE_BAD_REPORTS_SQL = CLEAN_CTES + """
SELECT seq, station_text AS station, valid, reason FROM checked WHERE reason IS NOT NULL"""

LOAD_STAGE_COUNTS_SQL = CLEAN_CTES + """
SELECT count(*) AS n_raw, count(*) FILTER (WHERE time_matched) AS n_time_matched,
  count(*) FILTER (WHERE time IS NOT NULL) AS n_time_valid,
  count(*) FILTER (WHERE reason IS NULL) AS n_complete,
  (SELECT count(*) FROM by_time) AS n_by_time, (SELECT count(*) FROM by_station) AS n_by_station
FROM checked"""

INGEST_SQL = CLEAN_CTES + """
SELECT 'stations' AS "table", count(*) AS n_rows FROM stations
UNION ALL SELECT 'obs_by_time', count(*) FROM by_time
UNION ALL SELECT 'obs_by_station', count(*) FROM by_station"""

DUPLICATE_KEY_AUDIT_SQL = CLEAN_CTES + """
SELECT time, station, lon, lat, count(*) AS n_lines, max(seq) AS winner_seq,
  (count(DISTINCT tmp) > 1 OR count(DISTINCT dwp) > 1 OR count(DISTINCT relh) > 1
   OR count(DISTINCT drct) > 1 OR count(DISTINCT sknt) > 1 OR count(DISTINCT alti) > 1
   OR count(DISTINCT vsby) > 1 OR count(DISTINCT feel) > 1
   OR count(DISTINCT coalesce('v' || skyc1, 'n')) > 1
   OR count(DISTINCT coalesce('v' || wxcodes, 'n')) > 1
   OR count(DISTINCT coalesce('v' || metar, 'n')) > 1) AS conflicting
FROM valid_lines GROUP BY time, station, lon, lat HAVING count(*) >= 2"""

SHARED_LOCATION_COLLISIONS_SQL = CLEAN_CTES + """
SELECT t.lat, t.lon, t.n_stations, t.n_by_time, s.n_by_station, t.n_by_time - s.n_by_station AS lost
FROM (SELECT lat, lon, count(DISTINCT station) AS n_stations, count(*) AS n_by_time
      FROM by_time GROUP BY lat, lon HAVING count(DISTINCT station) >= 2) t
JOIN (SELECT lat, lon, count(*) AS n_by_station FROM by_station GROUP BY lat, lon) s
  USING (lat, lon)"""

UNLISTED_REPORT_STATIONS_SQL = CLEAN_CTES + """
SELECT b.station, b.lat, b.lon,
  b.station IN (SELECT station FROM stations) AS listed, count(*) AS n_obs
FROM by_time b
WHERE NOT EXISTS (SELECT 1 FROM stations s
                  WHERE s.station = b.station AND s.lat = b.lat AND s.lon = b.lon)
GROUP BY b.station, b.lat, b.lon"""

STATION_YEAR_COVERAGE_SQL = CLEAN_CTES + """
SELECT station, year, count(*) AS n_obs, count(DISTINCT date) AS n_days,
  min(time) AS first_time, max(time) AS last_time
FROM by_time GROUP BY station, year"""

ENRICH_OBSERVATIONS_SQL = CLEAN_CTES + """
SELECT station, time, lon, lat, printf('%04d/%02d/%02d', year, month, day) AS ymd,
  CAST(ceil(month / 3) AS INTEGER) AS quarter,
  CAST(CASE WHEN drct = 0 THEN 8 ELSE ceil(drct / 45) END AS INTEGER) AS sector
FROM by_time"""

DAILY_EXTREMES_SQL = CLEAN_CTES + "SELECT lat, lon, ymd, tmp_max, tmp_min FROM daily"

DAILY_MAX_SERIES_SQL = CLEAN_CTES + """
SELECT lat, lon, CAST(strptime(ymd, '%Y/%m/%d') AS DATE) AS date, tmp_max FROM daily"""

QUARTERLY_MEANS_SQL = CLEAN_CTES + "SELECT lat, lon, year, quarter, tmp_mean FROM quarterly"

QUARTERLY_BY_YEAR_SQL = CLEAN_CTES + """
SELECT lat, lon, quarter,
  max(tmp_mean) FILTER (WHERE year = 2011) AS y2011, max(tmp_mean) FILTER (WHERE year = 2012) AS y2012,
  max(tmp_mean) FILTER (WHERE year = 2013) AS y2013, max(tmp_mean) FILTER (WHERE year = 2014) AS y2014
FROM quarterly WHERE year BETWEEN 2011 AND 2014 GROUP BY lat, lon, quarter"""

MONTHLY_EXTREMES_SQL = CLEAN_CTES + "SELECT lat, lon, year, month, tmp_max, tmp_min FROM monthly"

MONTHLY_BY_YEAR_SQL = CLEAN_CTES + "SELECT lat, lon, month, " + ", ".join(
    f"max(tmp_max) FILTER (WHERE year = {y}) AS y{y}_max, "
    f"min(tmp_min) FILTER (WHERE year = {y}) AS y{y}_min" for y in (2011, 2012, 2013, 2014)
) + " FROM monthly WHERE year BETWEEN 2011 AND 2014 GROUP BY lat, lon, month"

WIND_ROSE_SQL = CLEAN_CTES + "SELECT lat, lon, quarter, sector, n FROM wind"

WIND_TOTALS_SQL = CLEAN_CTES + """
SELECT lat, lon, sector, sum(n)::BIGINT AS n FROM wind GROUP BY lat, lon, sector"""

WIND_ROSE_GRID_SQL = CLEAN_CTES + """
SELECT p.lat, p.lon, q.quarter, s.sector, coalesce(w.n, 0) AS n, s.sector * pi() / 4 AS theta
FROM (SELECT DISTINCT lat, lon FROM wind) p
CROSS JOIN (SELECT CAST(range AS INTEGER) AS quarter FROM range(1, 5)) q
CROSS JOIN (SELECT CAST(range AS INTEGER) AS sector FROM range(1, 9)) s
LEFT JOIN wind w ON w.lat = p.lat AND w.lon = p.lon AND w.quarter = q.quarter AND w.sector = s.sector"""

MONTHLY_BOX_STATS_SQL = CLEAN_CTES + """
, ranked AS (
  SELECT lat, lon, month, tmp,
    row_number() OVER (PARTITION BY lat, lon, month ORDER BY tmp) - 1 AS pos,
    count(*) OVER (PARTITION BY lat, lon, month) AS n
  FROM by_station),
quart AS (
  SELECT lat, lon, month, any_value(n) AS n,
    min(tmp) FILTER (WHERE pos = floor(0.25 * (n - 1))) AS a1, min(tmp) FILTER (WHERE pos = ceil(0.25 * (n - 1))) AS b1,
    min(tmp) FILTER (WHERE pos = floor(0.5 * (n - 1))) AS a2, min(tmp) FILTER (WHERE pos = ceil(0.5 * (n - 1))) AS b2,
    min(tmp) FILTER (WHERE pos = floor(0.75 * (n - 1))) AS a3, min(tmp) FILTER (WHERE pos = ceil(0.75 * (n - 1))) AS b3
  FROM ranked GROUP BY lat, lon, month),
box AS (
  SELECT lat, lon, month, n,
    a1 + (0.25 * (n - 1) - floor(0.25 * (n - 1))) * (b1 - a1) AS q1,
    a2 + (0.5 * (n - 1) - floor(0.5 * (n - 1))) * (b2 - a2) AS median,
    a3 + (0.75 * (n - 1) - floor(0.75 * (n - 1))) * (b3 - a3) AS q3
  FROM quart)
SELECT b.lat, b.lon, b.month, b.n, b.q1, b.median, b.q3,
  min(o.tmp) FILTER (WHERE o.tmp BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)) AS whisker_lo,
  max(o.tmp) FILTER (WHERE o.tmp BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)) AS whisker_hi,
  count(*) FILTER (WHERE NOT (o.tmp BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1))) AS n_outliers
FROM box b JOIN by_station o ON o.lat = b.lat AND o.lon = b.lon AND o.month = b.month
GROUP BY b.lat, b.lon, b.month, b.n, b.q1, b.median, b.q3"""

RESOLVE_STATION_NAMES_SQL = CLEAN_CTES + "SELECT request_id, station, lat, lon FROM by_name"

NEAREST_STATION_SQL = CLEAN_CTES + "SELECT request_id, station, lat, lon, dist2 FROM nearest"

LOCATION_DISTANCES_SQL = CLEAN_CTES + "SELECT request_id, lat, lon, dist2 FROM distances"

NEAREST_QUARTERLY_MEAN_SQL = CLEAN_CTES + f"""
, chosen AS (
  SELECT station, lat, lon FROM positions
  ORDER BY {r2('(lat - 42.0) * (lat - 42.0) + (lon - 13.0) * (lon - 13.0)', 4)}, lat, lon LIMIT 1)
SELECT c.station, q.year, q.quarter, q.tmp_mean FROM quarterly q JOIN chosen c USING (lat, lon)
ORDER BY q.year, q.quarter"""

REQUEST_OBSERVATIONS_SQL = CLEAN_CTES + """
SELECT r.request_id, o.time, o.station, o.tmp, o.relh, o.drct, o.sknt
FROM resolved r JOIN by_station o ON o.lat = r.lat AND o.lon = r.lon"""

REQUEST_DAILY_EXTREMES_SQL = CLEAN_CTES + """
SELECT r.request_id, r.station, d.ymd, d.tmp_max, d.tmp_min
FROM resolved r JOIN daily d ON d.lat = r.lat AND d.lon = r.lon AND d.year = r.year
ORDER BY r.request_id, d.ymd"""

REQUEST_QUARTERLY_MEANS_SQL = CLEAN_CTES + """
SELECT r.request_id, r.station, q.year, q.quarter, q.tmp_mean
FROM resolved r JOIN quarterly q ON q.lat = r.lat AND q.lon = r.lon
ORDER BY r.request_id, q.year, q.quarter"""

REQUEST_MONTHLY_EXTREMES_SQL = CLEAN_CTES + """
SELECT r.request_id, r.station, m.year, m.month, m.tmp_max, m.tmp_min
FROM resolved r JOIN monthly m ON m.lat = r.lat AND m.lon = r.lon
ORDER BY r.request_id, m.year, m.month"""

REQUEST_WIND_ROSE_SQL = CLEAN_CTES + """
SELECT r.request_id, r.station, w.quarter, w.sector, w.n
FROM resolved r JOIN wind w ON w.lat = r.lat AND w.lon = r.lon
ORDER BY r.request_id, w.quarter, w.sector"""

CLIMATE_REPORT_SQL = CLEAN_CTES + """
SELECT r.request_id, r.station, 'daily' AS series, d.ymd, NULL::INTEGER AS year, NULL::INTEGER AS quarter,
  NULL::INTEGER AS month, NULL::INTEGER AS sector, d.tmp_max, d.tmp_min, NULL::DOUBLE AS tmp_mean, NULL::BIGINT AS n
FROM resolved r JOIN daily d ON d.lat = r.lat AND d.lon = r.lon AND d.year = r.year
UNION ALL
SELECT r.request_id, r.station, 'quarterly', NULL, q.year, q.quarter, NULL, NULL, NULL, NULL, q.tmp_mean, NULL
FROM resolved r JOIN quarterly q ON q.lat = r.lat AND q.lon = r.lon
UNION ALL
SELECT r.request_id, r.station, 'monthly', NULL, m.year, NULL, m.month, NULL, m.tmp_max, m.tmp_min, NULL, NULL
FROM resolved r JOIN monthly m ON m.lat = r.lat AND m.lon = r.lon
UNION ALL
SELECT r.request_id, r.station, 'wind', NULL, NULL, w.quarter, NULL, w.sector, NULL, NULL, NULL, w.n
FROM resolved r JOIN wind w ON w.lat = r.lat AND w.lon = r.lon"""

WEATHER_SNAPSHOT_SQL = CLEAN_CTES + f"""
SELECT q.request_id, o.time, o.station, o.lon, o.lat, o.tmp AS temperature,
  o.relh AS relative_humidity, o.drct AS wind_direction, o.sknt AS wind_speed, o.vsby AS visibility
FROM (SELECT request_id, {_time('instant')} AS t FROM snapshot_requests) q
JOIN by_time o ON o.time = q.t"""

SNAPSHOT_MARKERS_SQL = CLEAN_CTES + f"""
SELECT q.request_id, o.time, o.station, {r2('o.lon')} AS lon, {r2('o.lat')} AS lat,
  {r2('o.tmp')} AS temperature, {r2('o.relh')} AS relative_humidity, o.drct AS wind_direction,
  o.sknt AS wind_speed, {r2('o.vsby')} AS visibility
FROM (SELECT request_id, {_time('instant')} AS t FROM snapshot_requests) q
JOIN by_time o ON o.time = q.t"""

HEAT_POINTS_SQL = CLEAN_CTES + f"""
SELECT q.request_id, o.station, o.lat, o.lon, o.tmp AS weight
FROM (SELECT request_id, {_time('instant')} AS t FROM snapshot_requests) q
JOIN by_time o ON o.time = q.t"""

STATION_DATA_GAPS_SQL = CLEAN_CTES + """
, days AS (SELECT DISTINCT station, year, date FROM by_time),
edges AS (
  SELECT DISTINCT station, year, make_date(year, 1, 1) - INTERVAL 1 DAY AS d1,
    make_date(year, 12, 31) + INTERVAL 1 DAY AS d2 FROM days),
marks AS (
  SELECT station, year, date FROM days
  UNION ALL SELECT station, year, CAST(d1 AS DATE) FROM edges
  UNION ALL SELECT station, year, CAST(d2 AS DATE) FROM edges),
steps AS (
  SELECT station, year, date, lag(date) OVER (PARTITION BY station, year ORDER BY date) AS prev
  FROM marks),
gaps AS (
  SELECT station, year, date_diff('day', prev, date) - 1 AS gap,
    CAST(prev + INTERVAL 1 DAY AS DATE) AS start FROM steps
  WHERE prev IS NOT NULL AND date_diff('day', prev, date) > 1),
longest AS (
  SELECT station, year, max(gap) AS longest_gap, arg_min(start, (-gap, start)) AS longest_gap_start
  FROM gaps GROUP BY station, year),
counts AS (SELECT station, year, count(*) AS n_days FROM days GROUP BY station, year)
SELECT c.station, c.year, c.n_days,
  CAST(date_diff('day', make_date(c.year, 1, 1), make_date(c.year + 1, 1, 1)) - c.n_days AS BIGINT) AS missing_days,
  CAST(coalesce(l.longest_gap, 0) AS INTEGER) AS longest_gap, l.longest_gap_start
FROM counts c LEFT JOIN longest l USING (station, year)"""

_MERGED_CTES = f"""
WITH parsed AS ({_parsed('obs_reports')} UNION ALL {_parsed('obs_updates')}),
checked AS ({_checked('parsed')}),
valid_lines AS ({_valid('checked')}),
by_time AS ({_latest('valid_lines', 'time, station, lon, lat')}),
by_station AS ({_latest('valid_lines', 'lat, lon, time')})
"""

MERGE_UPDATES_BY_TIME_SQL = _MERGED_CTES + f"SELECT {OBS_COLS} FROM by_time"

MERGE_UPDATES_BY_STATION_SQL = _MERGED_CTES + f"SELECT {OBS_COLS} FROM by_station"

REFRESH_DAILY_EXTREMES_AFTER_UPDATES_SQL = _MERGED_CTES + f"""
SELECT lat, lon, printf('%04d/%02d/%02d', year, month, day) AS ymd,
  {r2('max(tmp)')} AS tmp_max, {r2('min(tmp)')} AS tmp_min
FROM by_station GROUP BY lat, lon, year, month, day"""


def _std(m: str) -> str:
    # Exact numerator n*Q - S^2 over micro-units, as in the jobs.
    s = f"sum({micro(m)})"
    q = f"sum(CAST({micro(m)} AS HUGEINT) * {micro(m)})"
    return f"sqrt(CAST(count(*) * {q} - {s} * {s} AS DOUBLE) / (CAST(count(*) AS DOUBLE) ^ 2) / 1e12)"


def _features(src: str, keys: str) -> str:
    cols = []
    for m in ("tmp", "relh"):
        cols += [f"{exact_mean(f'sum({micro(m)})', 'count(*)')} AS {m}_mean",
                 f"{r2(_std(m))} AS {m}_std", f"{r2(f'min({m})')} AS {m}_min",
                 f"round_even(max({m}), 0) AS {m}_max"]
    return (f"SELECT {keys}, station, {r2('lon')} AS lon2, {r2('lat')} AS lat2, "
            + ", ".join(cols) + f" FROM {src} GROUP BY {keys}, station, lon2, lat2")


_PERIOD_CTES = f"""
, periods AS (
  SELECT request_id, {_time('start')} AS start_t, {_time('"end"')} AS end_t,
    coalesce(k, 4) AS k FROM period_requests),
in_period AS (
  SELECT p.request_id, o.* FROM periods p JOIN by_time o
  ON o.time > p.start_t AND o.time < p.end_t),
features AS ({_features('in_period', 'request_id')})
"""

STATION_FEATURES_SQL = CLEAN_CTES + _PERIOD_CTES + """
SELECT request_id, station, lon2 AS lon, lat2 AS lat, tmp_mean, tmp_std, tmp_min, tmp_max,
  relh_mean, relh_std, relh_min, relh_max FROM features"""

_SEED_CTES = _PERIOD_CTES + """
, ranked AS (
  SELECT f.*, p.k, row_number() OVER (PARTITION BY f.request_id ORDER BY station, lon2, lat2) - 1 AS rnk,
    count(*) OVER (PARTITION BY f.request_id) AS n
  FROM features f JOIN periods p USING (request_id)),
seeds AS (
  SELECT r.request_id, CAST(i.range AS INTEGER) AS cluster,
    [r.tmp_mean, r.tmp_std, r.tmp_min, r.tmp_max, r.relh_mean, r.relh_std, r.relh_min, r.relh_max] AS center,
    r.station AS seed_station, r.lon2 AS seed_lon, r.lat2 AS seed_lat
  FROM ranked r JOIN range(1, 1000) i
    ON i.range <= r.k AND r.n >= r.k AND r.rnk = ((i.range - 1) * r.n) // r.k)
"""

SEED_CENTERS_SQL = CLEAN_CTES + _SEED_CTES + "SELECT * FROM seeds"

ASSIGN_TO_SEEDS_SQL = CLEAN_CTES + _SEED_CTES + """
, dists AS (
  SELECT f.request_id, f.station, f.lon2 AS lon, f.lat2 AS lat, s.cluster,
    list_sum(list_transform(list_zip(s.center,
      [f.tmp_mean, f.tmp_std, f.tmp_min, f.tmp_max, f.relh_mean, f.relh_std, f.relh_min, f.relh_max]),
      lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS distance
  FROM features f JOIN seeds s USING (request_id))
SELECT request_id, station, lon, lat, arg_min(cluster, (distance, cluster)) AS cluster,
  min(distance) AS distance
FROM dists GROUP BY request_id, station, lon, lat"""

# The streaming jobs end at the same tables as their batch counterparts.
STREAM_EQUIVALENTS = {
    "stream_obs_by_time": "load_obs_by_time",
    "stream_obs_by_station": "load_obs_by_station",
    "stream_merge_updates": "merge_updates_by_time",
    "stream_quarantine_reports": "quarantine_bad_reports",
    "stream_daily_extremes": "daily_extremes",
    "stream_wind_rose": "wind_rose",
    "stream_station_year_coverage": "station_year_coverage",
    "stream_weather_snapshot": "weather_snapshot",
}

HEAT_WAVES_SQL = f"""
WITH d AS (SELECT lat, lon, strptime(ymd, '%Y/%m/%d')::DATE AS day, tmp_max
           FROM ({DAILY_EXTREMES_SQL}) WHERE tmp_max >= 90),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY day) AS INTEGER) AS run FROM d)
SELECT lat, lon, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, max(tmp_max) AS tmp_peak
FROM r GROUP BY lat, lon, run HAVING count(*) >= 3
"""

_MONTHLY = f"""
m AS (SELECT lat, lon, year, month, {exact_mean(f"sum({micro('tmp')})", "count(*)")} AS tmp_mean
      FROM ({LOAD_OBS_BY_STATION_SQL}) GROUP BY lat, lon, year, month),
n AS (SELECT lat, lon, month, count(*) AS n_years,
             {exact_mean(f"sum({micro('tmp_mean')})", "count(*)")} AS tmp_normal
      FROM m WHERE year BETWEEN 2011 AND 2014 GROUP BY lat, lon, month)
"""

MONTHLY_CLIMATE_NORMALS_SQL = f"WITH {_MONTHLY} SELECT lat, lon, month, n_years, tmp_normal FROM n"

MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH {_MONTHLY} SELECT lat, lon, year, month, tmp_mean, tmp_normal,
       {r2('tmp_mean - tmp_normal')} AS anomaly
FROM m LEFT JOIN n USING (lat, lon, month)
"""

IMPLAUSIBLE_READINGS_SQL = f"""
WITH o AS ({LOAD_OBS_BY_TIME_SQL})
SELECT time, station, lon, lat, 'tmp' AS measure, tmp AS value FROM o WHERE tmp < -130 OR tmp > 135
UNION ALL SELECT time, station, lon, lat, 'dwp', dwp FROM o WHERE dwp > tmp
UNION ALL SELECT time, station, lon, lat, 'relh', relh FROM o WHERE relh < 0 OR relh > 100
UNION ALL SELECT time, station, lon, lat, 'drct', drct FROM o WHERE drct < 0 OR drct > 360
UNION ALL SELECT time, station, lon, lat, 'sknt', sknt FROM o WHERE sknt < 0 OR sknt > 220
UNION ALL SELECT time, station, lon, lat, 'alti', alti FROM o WHERE alti < 25 OR alti > 33
UNION ALL SELECT time, station, lon, lat, 'vsby', vsby FROM o WHERE vsby < 0
"""

STATION_POSITION_HISTORY_SQL = f"""
WITH o AS (SELECT station, lat, lon, time,
                  row_number() OVER (PARTITION BY station ORDER BY time, lat, lon)
                  - row_number() OVER (PARTITION BY station, lat, lon ORDER BY time) AS stay
           FROM ({LOAD_OBS_BY_TIME_SQL}))
SELECT station, lat, lon, min(time) AS first_time, max(time) AS last_time, count(*) AS n_obs
FROM o GROUP BY station, lat, lon, stay
"""

LATEST_REPORTS_AT_INSTANT_SQL = f"""
WITH q AS (SELECT row_number() OVER () AS line, request_id, {_time('instant')} AS instant FROM snapshot_requests)
SELECT request_id, station, time, date_diff('minute', time, instant) AS age_minutes, lon, lat,
       tmp AS temperature, relh AS relative_humidity, drct AS wind_direction, sknt AS wind_speed,
       vsby AS visibility
FROM q JOIN ({LOAD_OBS_BY_TIME_SQL}) o ON o.time <= q.instant
QUALIFY row_number() OVER (PARTITION BY line, station ORDER BY time DESC, lat, lon) = 1
"""

WEATHER_AT_PLACES_SQL = f"""
WITH latest AS ({LATEST_REPORTS_AT_INSTANT_SQL}),
pairs AS (
  SELECT p.request_id AS place_id, l.* RENAME (request_id AS instant_id),
         {r2('(l.lat - p.lat) * (l.lat - p.lat) + (l.lon - p.lon) * (l.lon - p.lon)', 4)} AS dist2
  FROM report_requests p, latest l
  WHERE p.station IS NULL AND isfinite(p.lat) AND isfinite(p.lon) AND l.age_minutes <= 60)
SELECT place_id, instant_id, station, time, age_minutes, lon, lat, dist2, temperature, relative_humidity,
       wind_direction, wind_speed, visibility
FROM pairs QUALIFY row_number() OVER (PARTITION BY place_id, instant_id ORDER BY dist2, lat, lon, station) = 1
"""

COMPLETE_DAILY_SERIES_SQL = f"""
WITH d AS (
  SELECT lat, lon, CAST(replace(ymd, '/', '-') AS DATE) AS date, tmp_max, tmp_min
  FROM ({DAILY_EXTREMES_SQL}) WHERE ymd BETWEEN '2011/01/01' AND '2014/12/31'),
n AS ({MONTHLY_CLIMATE_NORMALS_SQL}),
days AS (SELECT CAST(unnest(generate_series(DATE '2011-01-01', DATE '2014-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
places AS (SELECT DISTINCT lat, lon FROM d),
gaps AS (
  SELECT p.lat, p.lon, days.date, n.tmp_normal FROM places p CROSS JOIN days
  LEFT JOIN n ON n.lat = p.lat AND n.lon = p.lon AND n.month = month(days.date)
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.lat = p.lat AND d.lon = p.lon AND d.date = days.date)),
filled AS (
  SELECT g.lat, g.lon, g.date, {r2('d.tmp_max + g.tmp_normal - n.tmp_normal')} AS tmp_max,
         {r2('d.tmp_min + g.tmp_normal - n.tmp_normal')} AS tmp_min, d.lat AS donor_lat, d.lon AS donor_lon
  FROM gaps g JOIN d USING (date) JOIN n ON n.lat = d.lat AND n.lon = d.lon AND n.month = month(d.date)
  WHERE g.tmp_normal IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.lat, g.lon, g.date ORDER BY
    {r2('(g.lat - d.lat) * (g.lat - d.lat) + (g.lon - d.lon) * (g.lon - d.lon)', 4)}, d.lat, d.lon) = 1)
SELECT lat, lon, date, tmp_max, tmp_min, 'observed' AS source,
       CAST(NULL AS DOUBLE) AS donor_lat, CAST(NULL AS DOUBLE) AS donor_lon FROM d
UNION ALL SELECT g.lat, g.lon, g.date, f.tmp_max, f.tmp_min,
       CASE WHEN f.date IS NULL THEN 'missing' ELSE 'filled' END, f.donor_lat, f.donor_lon
FROM gaps g LEFT JOIN filled f ON f.lat = g.lat AND f.lon = g.lon AND f.date = g.date
"""


def _any_code(*codes: str) -> str:
    found = " OR ".join(f"contains(c, '{code}')" for code in codes)
    return (r"coalesce(bool_or(len(list_filter(string_split_regex(wxcodes, '\s+'), "
            f"lambda c: NOT starts_with(c, 'VC') AND ({found}))) > 0), false)")


DAILY_WEATHER_SUMMARY_SQL = f"""
WITH o AS ({LOAD_OBS_BY_STATION_SQL}),
s AS (
  SELECT lat, lon, date, CASE WHEN drct = 0 THEN 8 ELSE CAST(ceil(drct / 45) AS INTEGER) END AS sector, count(*) AS n
  FROM o WHERE drct BETWEEN 0 AND 360 GROUP BY lat, lon, date, sector),
top AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY lat, lon, date ORDER BY n DESC, sector) = 1),
a AS (
  SELECT lat, lon, date, count(*) AS n_obs, {exact_mean(f"sum({micro('tmp')})", 'count(*)')} AS tmp_mean,
    {r2('max(tmp)')} AS tmp_max, {r2('min(tmp)')} AS tmp_min,
    {exact_mean(f"sum({micro('dwp')})", 'count(*)')} AS dwp_mean,
    {exact_mean(f"sum({micro('relh')})", 'count(*)')} AS relh_mean,
    {exact_mean(f"sum({micro('alti')})", 'count(*)')} AS alti_mean, {r2('min(vsby)')} AS vsby_min,
    {exact_mean(f"sum({micro('sknt')})", 'count(*)')} AS sknt_mean, {r2('max(sknt)')} AS sknt_max,
    {_any_code('RA', 'DZ')} AS rain, {_any_code('SN')} AS snow, {_any_code('TS')} AS thunder, {_any_code('FG')} AS fog
  FROM o GROUP BY lat, lon, date)
SELECT lat, lon, date, n_obs, tmp_mean, tmp_max, tmp_min, dwp_mean, relh_mean, alti_mean, vsby_min, sknt_mean,
       sknt_max, sector, rain, snow, thunder, fog
FROM a LEFT JOIN top USING (lat, lon, date)
"""


def _changed(field: str, number: bool) -> str:
    sides, nothing = f"o.{field}, n.{field}", "NULL, NULL"
    return f"""
SELECT n.time, n.station, n.lon, n.lat, '{field}' AS field,
       CASE WHEN o.time IS NULL THEN 'added' ELSE 'corrected' END AS change, {sides if number else nothing},
       {nothing if number else sides}
FROM n LEFT JOIN o ON o.time = n.time AND o.station = n.station AND o.lon = n.lon AND o.lat = n.lat
WHERE o.{field} IS DISTINCT FROM n.{field}"""


DELIVERY_CHANGES_SQL = f"""
WITH o AS MATERIALIZED ({LOAD_OBS_BY_TIME_SQL}), n AS MATERIALIZED ({MERGE_UPDATES_BY_TIME_SQL}),
c(time, station, lon, lat, field, change, old_number, new_number, old_text, new_text) AS (
{" UNION ALL ".join(
    [_changed(c, True) for c in ("tmp", "dwp", "relh", "drct", "sknt", "alti", "vsby", "feel")]
    + [_changed(c, False) for c in ("skyc1", "wxcodes", "metar")])})
SELECT * FROM c
"""

# Query name -> SQL, for every job whose result the SQL above states.
QUERIES = {
    "load_stations": LOAD_STATIONS_SQL,
    "quarantine_bad_stations": QUARANTINE_BAD_STATIONS_SQL,
    "station_at_location": STATION_AT_LOCATION_SQL,
    "station_name_conflicts": STATION_NAME_CONFLICTS_SQL,
    "load_obs_by_time": LOAD_OBS_BY_TIME_SQL,
    "load_obs_by_station": LOAD_OBS_BY_STATION_SQL,
    "quarantine_bad_reports": QUARANTINE_BAD_REPORTS_SQL,
    "load_stage_counts": LOAD_STAGE_COUNTS_SQL,
    "ingest": INGEST_SQL,
    "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
    "shared_location_collisions": SHARED_LOCATION_COLLISIONS_SQL,
    "unlisted_report_stations": UNLISTED_REPORT_STATIONS_SQL,
    "station_year_coverage": STATION_YEAR_COVERAGE_SQL,
    "enrich_observations": ENRICH_OBSERVATIONS_SQL,
    "daily_extremes": DAILY_EXTREMES_SQL,
    "daily_max_series": DAILY_MAX_SERIES_SQL,
    "quarterly_means": QUARTERLY_MEANS_SQL,
    "quarterly_by_year": QUARTERLY_BY_YEAR_SQL,
    "monthly_extremes": MONTHLY_EXTREMES_SQL,
    "monthly_by_year": MONTHLY_BY_YEAR_SQL,
    "wind_rose": WIND_ROSE_SQL,
    "wind_totals": WIND_TOTALS_SQL,
    "wind_rose_grid": WIND_ROSE_GRID_SQL,
    "monthly_box_stats": MONTHLY_BOX_STATS_SQL,
    "resolve_station_names": RESOLVE_STATION_NAMES_SQL,
    "nearest_station": NEAREST_STATION_SQL,
    "location_distances": LOCATION_DISTANCES_SQL,
    "nearest_quarterly_mean": NEAREST_QUARTERLY_MEAN_SQL,
    "request_observations": REQUEST_OBSERVATIONS_SQL,
    "request_daily_extremes": REQUEST_DAILY_EXTREMES_SQL,
    "request_quarterly_means": REQUEST_QUARTERLY_MEANS_SQL,
    "request_monthly_extremes": REQUEST_MONTHLY_EXTREMES_SQL,
    "request_wind_rose": REQUEST_WIND_ROSE_SQL,
    "climate_report": CLIMATE_REPORT_SQL,
    "weather_snapshot": WEATHER_SNAPSHOT_SQL,
    "snapshot_markers": SNAPSHOT_MARKERS_SQL,
    "heat_points": HEAT_POINTS_SQL,
    "merge_updates_by_time": MERGE_UPDATES_BY_TIME_SQL,
    "merge_updates_by_station": MERGE_UPDATES_BY_STATION_SQL,
    "refresh_daily_extremes_after_updates": REFRESH_DAILY_EXTREMES_AFTER_UPDATES_SQL,
    "station_data_gaps": STATION_DATA_GAPS_SQL,
    "heat_waves": HEAT_WAVES_SQL,
    "monthly_climate_normals": MONTHLY_CLIMATE_NORMALS_SQL,
    "monthly_temperature_anomalies": MONTHLY_TEMPERATURE_ANOMALIES_SQL,
    "implausible_readings": IMPLAUSIBLE_READINGS_SQL,
    "station_position_history": STATION_POSITION_HISTORY_SQL,
    "latest_reports_at_instant": LATEST_REPORTS_AT_INSTANT_SQL,
    "weather_at_places": WEATHER_AT_PLACES_SQL,
    "complete_daily_series": COMPLETE_DAILY_SERIES_SQL,
    "daily_weather_summary": DAILY_WEATHER_SUMMARY_SQL,
    "delivery_changes": DELIVERY_CHANGES_SQL,
}


def all_queries() -> dict[str, str]:
    out = dict(QUERIES)
    out.update({s: QUERIES[b] for s, b in STREAM_EQUIVALENTS.items()})
    return out
