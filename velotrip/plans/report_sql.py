"""Reference SQL for the reports, in DuckDB's dialect, over views named after the tables.

Each ``<NAME>_SQL`` constant states what the report ``<name>`` in
``velotrip.plans.reports`` (or ``velotrip.plans.jobs``) returns, written
plainly and independently of the Spark plan, so that tests can compare the
two on the same tables.
"""

# ISO date or date-time: yyyy-MM-dd, then optionally space or T and
# HH:mm:ss with a fraction, then an optional offset that is ignored.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?$"

# Text treated as "not available".
_NA = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_TS = (
    f"CASE WHEN regexp_full_match(departure, '{_ISO}') THEN try_cast("
    f"regexp_extract(departure, '{_ISO}', 1) || ' ' || coalesce(nullif(regexp_extract(departure, '{_ISO}', 2), ''), '00:00:00')"
    f" AS TIMESTAMP) END"
)

_STATUS = f"CASE WHEN departure IS NULL OR departure IN ({_NA}) THEN 'missing' WHEN ({_TS}) IS NULL THEN 'invalid' ELSE 'ok' END"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _exact_avg(c: str) -> str:
    """Mean from an exact decimal sum, turned into a double through its text."""
    d = f"TRY_CAST({_clean(c)} AS DECIMAL(38,6))"
    return f"(CAST(CAST(sum({d}) AS VARCHAR) AS DOUBLE) / count({d}))"


_SPEED = (
    "CASE WHEN distance_m IS NULL OR isnan(distance_m) OR duration_s IS NULL OR isnan(duration_s) "
    "OR duration_s = 0 THEN NULL ELSE distance_m / duration_s * 3.6 END"
)

# Trips with their wall-clock departure time ts, day and month_key.
_T = f"""t AS (
  SELECT *, ts::DATE AS day, strftime(ts, '%Y-%m') AS month_key
  FROM (SELECT *, {_TS} AS ts FROM trips)
)"""
_TT = f"{_T}, tt AS (SELECT * FROM t WHERE ts IS NOT NULL)"

DEPARTURE_COUNTS_SQL = "SELECT departure_name, count(*) AS trips_started FROM trips GROUP BY 1"

RETURN_COUNTS_SQL = "SELECT return_name, count(*) AS trips_ended FROM trips GROUP BY 1"

TRIP_COUNT_SQL = f"WITH {_T} SELECT month_key, count(*) AS trips FROM t GROUP BY 1"

TRIP_SPEED_SQL = f"SELECT file_id, line_no, {_SPEED} AS speed_kmh FROM trips"

DAILY_STATS_SQL = f"""WITH {_TT}
SELECT day AS date, {_exact_avg('distance_m')} AS avg_distance, {_exact_avg('duration_s')} AS avg_duration,
       avg({_SPEED}) AS avg_speed, {_exact_avg('air_temp_c')} AS avg_temp
FROM tt GROUP BY 1"""

MONTHLY_STATS_SQL = f"""WITH {_TT}
SELECT month_key, count(*) AS trips, {_exact_avg('distance_m')} AS avg_distance,
       {_exact_avg('duration_s')} AS avg_duration, avg({_SPEED}) AS avg_speed,
       {_exact_avg('air_temp_c')} AS avg_temp
FROM tt GROUP BY 1"""

STATS_ROLLUP_SQL = f"""WITH {_TT}
SELECT 'day' AS level, strftime(day, '%Y-%m-%d') AS period, count(*) AS trips,
       avg({_clean('distance_m')}) AS avg_distance, avg({_clean('duration_s')}) AS avg_duration FROM tt GROUP BY 2
UNION ALL
SELECT 'month', month_key, count(*), avg({_clean('distance_m')}), avg({_clean('duration_s')}) FROM tt GROUP BY 2
UNION ALL
SELECT 'year', strftime(day, '%Y'), count(*), avg({_clean('distance_m')}), avg({_clean('duration_s')}) FROM tt GROUP BY 2
UNION ALL
SELECT 'total', NULL, count(*), avg({_clean('distance_m')}), avg({_clean('duration_s')}) FROM tt"""

TEMPERATURE_BINS_SQL = f"""SELECT floor({_clean('air_temp_c')} / 2) * 2 AS bin_low, count(*) AS trips,
       avg({_clean('duration_s')}) AS avg_duration, avg({_SPEED}) AS avg_speed
FROM trips GROUP BY 1"""

DURATION_HISTOGRAM_SQL = f"""WITH {_TT}
SELECT month_key, CAST(floor({_clean('duration_s')} / 300) * 300 AS BIGINT) AS bucket_start_s, count(*) AS trips
FROM tt GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = f"""WITH {_TT}
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS trips
FROM tt GROUP BY 1, 2"""

TRIP_PERCENTILES_EXACT_SQL = f"""WITH {_TT},
d AS (SELECT month_key, {_clean('distance_m')} AS v FROM tt WHERE {_clean('distance_m')} IS NOT NULL),
u AS (SELECT month_key, {_clean('duration_s')} AS v FROM tt WHERE {_clean('duration_s')} IS NOT NULL),
dr AS (SELECT month_key, v, row_number() OVER (PARTITION BY month_key ORDER BY v) AS pos,
              count(*) OVER (PARTITION BY month_key) AS n FROM d),
ur AS (SELECT month_key, v, row_number() OVER (PARTITION BY month_key ORDER BY v) AS pos,
              count(*) OVER (PARTITION BY month_key) AS n FROM u),
dp AS (SELECT month_key, max(CASE WHEN pos = ceil(0.5 * n) THEN v END) AS distance_p50,
              max(CASE WHEN pos = ceil(0.9 * n) THEN v END) AS distance_p90 FROM dr GROUP BY 1),
up AS (SELECT month_key, max(CASE WHEN pos = ceil(0.5 * n) THEN v END) AS duration_p50,
              max(CASE WHEN pos = ceil(0.9 * n) THEN v END) AS duration_p90 FROM ur GROUP BY 1)
SELECT m.month_key, distance_p50, distance_p90, duration_p50, duration_p90
FROM (SELECT DISTINCT month_key FROM tt) m LEFT JOIN dp USING (month_key) LEFT JOIN up USING (month_key)"""

TEMPERATURE_DEMAND_CORRELATION_SQL = f"""WITH {_TT},
d AS (SELECT month_key, day, count(*)::DOUBLE AS trips, avg({_clean('air_temp_c')}) AS temp FROM tt GROUP BY 1, 2)
SELECT month_key, count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_pop(trips) > 0 AND var_pop(temp) > 0 THEN corr(trips, temp) END AS correlation
FROM d WHERE temp IS NOT NULL GROUP BY 1"""

_DAILY = f"{_TT}, dc AS (SELECT day, count(*) AS trips FROM tt GROUP BY 1)"
_FILLED = (
    f"{_DAILY}, cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dc), "
    "f AS (SELECT cal.day, coalesce(dc.trips, 0) AS trips FROM cal LEFT JOIN dc USING (day))"
)

DAILY_TRIPS_FILLED_SQL = f"WITH {_FILLED} SELECT day, trips FROM f"

DAILY_TRIPS_MOVING_AVG_SQL = f"""WITH {_FILLED}
SELECT day, trips, avg(trips) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d FROM f"""

SEASON_RUNNING_TOTALS_SQL = f"""WITH {_DAILY}
SELECT day, trips, sum(trips) OVER (PARTITION BY year(day) ORDER BY day) AS year_to_date FROM dc"""

MONTHLY_YOY_SQL = f"""WITH {_TT}, m AS (SELECT month_key, count(*) AS trips FROM tt GROUP BY 1)
SELECT a.month_key, a.trips, b.trips AS prev_year_trips, a.trips / b.trips - 1 AS change
FROM m a LEFT JOIN m b
  ON b.month_key = strftime(CAST(a.month_key || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')"""

DAILY_PEAK_HOUR_SQL = f"""WITH {_TT}, h AS (SELECT day, hour(ts) AS hour, count(*) AS n FROM tt GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, hour) AS rk,
             sum(n) OVER (PARTITION BY day) AS total FROM h)
SELECT day, CAST(hour AS INTEGER) AS peak_hour, n AS peak_trips, n / total AS share FROM r WHERE rk = 1"""

HOURLY_PROFILE_SQL = f"""WITH {_TT}
SELECT departure_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS departures
FROM tt WHERE departure_id IS NOT NULL GROUP BY 1, 2"""

ROUND_TRIP_SHARE_SQL = """SELECT departure_id, count(*) AS trips,
       count(*) FILTER (WHERE return_id = departure_id) AS round_trips,
       count(*) FILTER (WHERE return_id = departure_id) / count(*) AS share
FROM trips WHERE departure_id IS NOT NULL GROUP BY 1"""

BUSIEST_DAY_PER_STATION_SQL = f"""WITH {_TT},
s AS (SELECT departure_id, day, count(*) AS departures FROM tt WHERE departure_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY departure_id ORDER BY departures DESC, day) AS rk FROM s)
SELECT departure_id, day, departures FROM r WHERE rk = 1"""

STATION_ACTIVITY_SPAN_SQL = f"""WITH {_TT}
SELECT departure_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(*) AS departures
FROM tt WHERE departure_id IS NOT NULL GROUP BY 1"""

HEAVY_STATIONS_SQL = """WITH c AS (SELECT departure_id, count(*) AS departures FROM trips
                   WHERE departure_id IS NOT NULL GROUP BY 1),
s AS (SELECT *, departures / sum(departures) OVER () AS share FROM c)
SELECT departure_id, departures, share FROM s WHERE share >= 0.01"""

STATION_RANK_BY_MONTH_SQL = f"""WITH {_TT},
c AS (SELECT month_key, departure_id, count(*) AS departures FROM tt WHERE departure_id IS NOT NULL GROUP BY 1, 2)
SELECT month_key, departure_id, departures,
       CAST(dense_rank() OVER (PARTITION BY month_key ORDER BY departures DESC) AS INTEGER) AS dense_rank,
       departures / sum(departures) OVER (PARTITION BY month_key) AS share
FROM c"""

DISTRICT_DEMAND_SQL = f"""WITH {_TT}
SELECT month_key, s.district, count(*) AS departures
FROM tt LEFT JOIN stations s ON s.station_id = tt.departure_id GROUP BY 1, 2"""

STATION_UTILIZATION_SQL = f"""WITH {_TT},
c AS (SELECT month_key, departure_id, count(*) AS departures FROM tt WHERE departure_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT DISTINCT month_key FROM c)
SELECT m.month_key, s.station_id, coalesce(c.departures, 0) AS departures,
       coalesce(c.departures, 0) / (s.capacity * day(last_day(CAST(m.month_key || '-01' AS DATE)))) AS per_dock_day
FROM m, stations s LEFT JOIN c ON c.month_key = m.month_key AND c.departure_id = s.station_id
WHERE s.capacity > 0"""

IDLE_STATIONS_SQL = f"""WITH {_TT}, m AS (SELECT DISTINCT month_key FROM tt)
SELECT m.month_key, s.station_id, s.name
FROM m, stations s
WHERE NOT EXISTS (SELECT 1 FROM tt WHERE tt.month_key = m.month_key AND tt.departure_id = s.station_id)"""

UNKNOWN_STATIONS_SQL = """WITH ids AS (
  SELECT departure_id AS station_id, 1 AS d, 0 AS r FROM trips WHERE departure_id IS NOT NULL
  UNION ALL SELECT return_id, 0, 1 FROM trips WHERE return_id IS NOT NULL)
SELECT station_id, sum(d)::BIGINT AS departures, sum(r)::BIGINT AS returns FROM ids
WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1"""

STATION_NAME_MISMATCH_SQL = """WITH p AS (
  SELECT departure_id AS station_id, departure_name AS written_name FROM trips
  WHERE departure_id IS NOT NULL AND departure_name IS NOT NULL
  UNION ALL SELECT return_id, return_name FROM trips WHERE return_id IS NOT NULL AND return_name IS NOT NULL)
SELECT p.station_id, p.written_name, s.name AS directory_name,
       CASE WHEN lower(trim(p.written_name)) = lower(trim(s.name)) THEN 'spacing_or_case'
            WHEN p.written_name = s.name_sv THEN 'swedish' ELSE 'other' END AS kind,
       count(*) AS uses
FROM p JOIN stations s USING (station_id) WHERE p.written_name <> s.name GROUP BY 1, 2, 3, 4"""

_RET_TS = _TS.replace("departure", "return_time")

STATION_DAILY_COUNTS_SQL = f"""WITH x AS (
  SELECT ({_TS})::DATE AS day, departure_id AS station_id, 1 AS d, 0 AS r FROM trips
  UNION ALL SELECT ({_RET_TS})::DATE, return_id, 0, 1 FROM trips)
SELECT day, station_id, sum(d)::BIGINT AS departures, sum(r)::BIGINT AS returns
FROM x WHERE day IS NOT NULL GROUP BY 1, 2"""

STATION_FLOW_BALANCE_SQL = f"""WITH c AS ({STATION_DAILY_COUNTS_SQL})
SELECT day, station_id, returns - departures AS net_flow,
       sum(returns - departures) OVER (PARTITION BY station_id, year(day) ORDER BY day) AS season_net
FROM c WHERE station_id IS NOT NULL"""

STATION_SLIDING_WINDOW_COUNTS_SQL = f"""WITH {_TT},
q AS (SELECT departure_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot FROM tt WHERE departure_id IS NOT NULL),
w AS (SELECT departure_id, slot - k * INTERVAL 15 MINUTE AS window_start FROM q, range(4) r(k))
SELECT departure_id, window_start, count(*) AS departures FROM w GROUP BY 1, 2"""

ROUTE_COUNTS_SQL = f"WITH {_TT} SELECT month_key, departure_id, return_id, count(*) AS trips FROM tt GROUP BY 1, 2, 3"

TOP_ROUTES_PER_MONTH_SQL = f"""WITH {_TT},
c AS (SELECT month_key, departure_id, return_id, count(*) AS trips FROM tt
      WHERE departure_id IS NOT NULL AND return_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_key ORDER BY trips DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

PARSE_TIME_LENIENT_SQL = f"SELECT file_id, line_no, {_TS} AS departure_ts FROM trips"

PARSE_TIME_STRICT_SQL = f"""WITH s AS (SELECT file_id, {_STATUS} AS status FROM trips)
SELECT s.file_id, f.object_key, count(*) AS rows, count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'invalid') AS invalid, count(*) FILTER (WHERE status = 'invalid') = 0 AS passed
FROM s JOIN landed_files f USING (file_id) GROUP BY 1, 2"""

QUARANTINE_BAD_TRIPS_SQL = f"""SELECT file_id, line_no, departure,
       CASE WHEN status = 'missing' THEN 'missing_departure' ELSE 'invalid_departure' END AS reason
FROM (SELECT *, {_STATUS} AS status FROM trips) WHERE status <> 'ok'"""

LATE_ROWS_SQL = f"""WITH {_TT},
f AS (SELECT file_id, object_key, nullif(regexp_extract(object_key, 'bikes_(\\d{{4}}-\\d{{2}})', 1), '') AS file_month
      FROM landed_files)
SELECT f.file_id, f.object_key, f.file_month, count(*) AS late_rows, min(tt.ts) AS earliest_departure
FROM tt JOIN f USING (file_id) WHERE f.file_month IS NOT NULL AND tt.month_key <> f.file_month GROUP BY 1, 2, 3"""

REDELIVERED_KEYS_SQL = """SELECT bucket, object_key, count(*) AS versions, min(modified_at) AS first_modified_at,
       max(modified_at) AS last_modified_at, arg_max(file_id, (modified_at, file_id)) AS current_file_id
FROM landed_files GROUP BY 1, 2 HAVING count(*) > 1"""

EVENT_REDELIVERIES_SQL = """SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at FROM arrival_events GROUP BY 1 HAVING count(*) > 1"""

TRIP_DEDUP_SQL = """SELECT file_id, min(line_no) AS line_no, count(*) AS copies FROM trips
GROUP BY file_id, departure, return_time, departure_id, departure_name, return_id, return_name,
         distance_m, duration_s, air_temp_c"""

_VALUES = ("departure, return_time, departure_id, departure_name, return_id, return_name, "
           "distance_m, duration_s, air_temp_c")

TRIP_QUALITY_REPORT_SQL = f"""WITH b AS (
  SELECT file_id, count(*) AS rows,
    count(*) FILTER (WHERE s = 'missing') AS missing_departure,
    count(*) FILTER (WHERE s = 'invalid') AS invalid_departure,
    count(*) FILTER (WHERE duration_s = 0) AS zero_duration,
    count(*) FILTER (WHERE distance_m < 0 OR duration_s < 0) AS negative_values,
    count(*) FILTER (WHERE distance_m IS NULL OR isnan(distance_m)) AS missing_distance,
    count(*) FILTER (WHERE air_temp_c IS NULL OR isnan(air_temp_c)) AS missing_temperature
  FROM (SELECT *, {_STATUS} AS s FROM trips) GROUP BY 1),
r AS (SELECT file_id, count(*) AS dr FROM (SELECT DISTINCT file_id, line_no, {_VALUES} FROM trips) GROUP BY 1),
v AS (SELECT file_id, count(*) AS dv FROM (SELECT DISTINCT file_id, {_VALUES} FROM trips) GROUP BY 1)
SELECT b.*, rows - dr AS exact_repeats, dr - dv AS trip_copies FROM b JOIN r USING (file_id) JOIN v USING (file_id)"""

RAW_ZONE_INGEST_SQL = r"""WITH q AS (
  SELECT * FROM landed_files WHERE regexp_full_match(object_key, '^raw/[^/]+/[^/]+\.csv$')),
cur AS (SELECT object_key, arg_max(file_id, (modified_at, file_id)) AS file_id FROM q GROUP BY 1)
SELECT object_key, file_id, regexp_extract(object_key, 'bikes_(\d{4}-\d{2})', 1) AS month_key,
       (SELECT count(*) FROM trips t WHERE t.file_id = cur.file_id) AS rows
FROM cur"""

_ZONE = r"""q AS (SELECT * FROM landed_files WHERE regexp_full_match(object_key, '^raw/[^/]+/[^/]+\.csv$')),
cur AS (SELECT object_key, arg_max(file_id, (modified_at, file_id)) AS file_id FROM q GROUP BY 1),
zone AS (SELECT t.*, regexp_extract(cur.object_key, 'bikes_(\d{4}-\d{2})', 1) AS month_key
         FROM trips t JOIN cur USING (file_id))"""

MONTH_SCAN_SQL = f"""WITH {_ZONE}
SELECT file_id, line_no, departure, return_time, departure_id, departure_name, return_id, return_name,
       distance_m, duration_s, air_temp_c
FROM zone WHERE month_key = '2020-05'"""

STATION_POPULARITY_SQL = f"""WITH {_ZONE},
m AS (SELECT * FROM zone WHERE month_key = '2020-05')
SELECT 'departure' AS side, departure_name AS station_name, count(*) AS trips FROM m GROUP BY 2
UNION ALL SELECT 'return', return_name, count(*) FROM m GROUP BY 2"""

STATION_POPULARITY_ALL_MONTHS_SQL = f"""WITH {_ZONE}
SELECT month_key, 'departure' AS side, departure_name AS station_name, count(*) AS trips FROM zone GROUP BY 1, 3
UNION ALL SELECT month_key, 'return', return_name, count(*) FROM zone GROUP BY 1, 3"""

# Processing time written by the reference SQL of clock-dependent jobs; tests
# run those jobs with this clock.
PROCESSED_AT = "2021-06-01T00:00:00"


DELIVERY_BATCHES_SQL = """WITH held AS (SELECT file_id, count(*) AS trips FROM trips GROUP BY 1),
f AS (SELECT bucket, modified_at, coalesce(trips, 0) AS trips,
             coalesce((modified_at - lag(modified_at) OVER w >= INTERVAL 30 MINUTE)::INT, 0) AS opens
      FROM landed_files LEFT JOIN held USING (file_id) WINDOW w AS (PARTITION BY bucket ORDER BY modified_at)),
b AS (SELECT *, sum(opens) OVER (PARTITION BY bucket ORDER BY modified_at) AS batch FROM f)
SELECT bucket, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS files, sum(trips) AS trips
FROM b GROUP BY bucket, batch"""

DEMAND_CHANGES_SQL = f"""WITH {_TT},
d AS (SELECT year(day) AS year, day, count(*) AS total FROM tt WHERE departure_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT departure_id AS station_id, day, count(*) AS n FROM tt WHERE departure_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT station_id, year, d.day, coalesce(n, 0) / total AS share
      FROM (SELECT DISTINCT station_id, year(day) AS year FROM c) JOIN d USING (year) LEFT JOIN c USING (station_id, day)),
p AS (SELECT a.station_id, a.year, a.day AS change_day,
             avg(b.share) FILTER (b.day < a.day) AS share_before, avg(b.share) FILTER (b.day >= a.day) AS share_after,
             1 - (var_pop(b.share) FILTER (b.day < a.day) * count(*) FILTER (b.day < a.day)
                  + var_pop(b.share) FILTER (b.day >= a.day) * count(*) FILTER (b.day >= a.day))
                 / (var_pop(b.share) * count(*)) AS strength
      FROM s a JOIN s b USING (station_id, year) GROUP BY 1, 2, 3
      HAVING count(*) FILTER (b.day < a.day) >= 14 AND count(*) FILTER (b.day >= a.day) >= 14
         AND min(b.share) < max(b.share)),
m AS (SELECT *, max(strength) OVER (PARTITION BY station_id, year) AS best FROM p)
SELECT station_id, year, change_day, strength, share_before, share_after FROM m WHERE strength >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY change_day) = 1"""

TEMPERATURE_FILL_SQL = f"""WITH {_TT},
r AS (SELECT day, ts, avg(air_temp_c) AS value FROM tt WHERE air_temp_c IS NOT NULL AND NOT isnan(air_temp_c) GROUP BY 1, 2)
SELECT file_id, line_no, r.value AS filled_temp_c, r.ts AS reading_at
FROM (SELECT * FROM tt WHERE air_temp_c IS NULL OR isnan(air_temp_c)) m
ASOF LEFT JOIN r ON m.day = r.day AND m.ts >= r.ts"""


def _round2(c: str) -> str:
    return f"CAST(printf('%.2f', {c}) AS DECIMAL(18,2))"


def _items(day_means: str) -> str:
    return (
        f"SELECT strftime(date, '%Y-%m-%d') AS item_date, 'DailyAgg' AS item_type, "
        f"{_round2('avg_distance')} AS avg_distance, {_round2('avg_duration')} AS avg_duration, "
        f"{_round2('avg_speed')} AS avg_speed, {_round2('avg_temp')} AS avg_temp, "
        f"'{PROCESSED_AT}' AS processed_at FROM ({day_means})"
    )


_DAILY_MEANS = f"""WITH {_TT}
SELECT day AS date, {_exact_avg('distance_m')} AS avg_distance, {_exact_avg('duration_s')} AS avg_duration,
       avg({_SPEED}) AS avg_speed, {_exact_avg('air_temp_c')} AS avg_temp
FROM tt GROUP BY 1"""

METRIC_ITEMS_SQL = _items(_DAILY_MEANS)

METRICS_UPSERT_SQL = f"""WITH items AS ({METRIC_ITEMS_SQL})
SELECT d.* FROM daily_metrics d ANTI JOIN items i USING (item_date, item_type)
UNION ALL SELECT * FROM items"""

# Daily means of each current raw CSV file alone, the newest accepted file winning each day.
_FILE_DAY_MEANS = f"""WITH cur AS (
  SELECT arg_max(file_id, (modified_at, file_id)) AS file_id FROM landed_files
  WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv') GROUP BY object_key),
files AS (SELECT l.* FROM landed_files l JOIN cur USING (file_id)),
t AS (SELECT x.*, x.ts::DATE AS day FROM (SELECT *, {_TS} AS ts, {_STATUS} AS status FROM trips) x
      JOIN files USING (file_id)),
ok AS (SELECT file_id, modified_at FROM files
       WHERE file_id NOT IN (SELECT file_id FROM t WHERE status = 'invalid')
         AND coalesce(list_contains(list_transform(string_split(header, ','), lambda h: lower(trim(h))),
                                    'air temperature (degc)'), false)),
dm AS (SELECT t.file_id, ok.modified_at, t.day,
              {_exact_avg('distance_m')} AS avg_distance, {_exact_avg('duration_s')} AS avg_duration,
              avg({_SPEED}) AS avg_speed, {_exact_avg('air_temp_c')} AS avg_temp
       FROM t JOIN ok USING (file_id) WHERE t.day IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY modified_at DESC, file_id DESC) AS rk FROM dm)
SELECT day AS date, avg_distance, avg_duration, avg_speed, avg_temp FROM w WHERE rk = 1"""

DAILY_METRICS_LOAD_SQL = f"""WITH items AS ({_items(_FILE_DAY_MEANS)})
SELECT d.* FROM daily_metrics d ANTI JOIN items i USING (item_date, item_type)
UNION ALL SELECT * FROM items"""

METRICS_BACKFILL_SQL = f"""SELECT * FROM daily_metrics WHERE item_type <> 'DailyAgg'
UNION ALL {_items(_FILE_DAY_MEANS)}"""
