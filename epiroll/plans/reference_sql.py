"""Reference SQL of the jobs, for DuckDB over the landed tables.

Each constant states, in plain SQL over views named like the input tables
(``weather_rows``, ``places``, ``case_docs``, ``ili_envelopes``,
``region_codes``), what the job of the same name returns.  The tests run both
and compare.  The SQL uses other means than the Spark code where it can:
``strftime('%W' / '%U')`` for week ids, ``row_number`` for first-write-wins,
range joins for seasons.
"""

from __future__ import annotations

_START = "DATE '2020-03-01'"
_END = "DATE '2023-03-01'"

# Report seasons as a table: first day, last day, label (ends inclusive).
_SEASONS = """seasons(season_start, season_end, season) AS (VALUES
    (DATE '2020-06-01', DATE '2020-08-31', 'Summer Months'),
    (DATE '2021-06-01', DATE '2021-08-31', 'Summer Months'),
    (DATE '2022-06-01', DATE '2022-08-31', 'Summer Months'),
    (DATE '2020-12-01', DATE '2021-02-28', 'Winter Months'),
    (DATE '2021-12-01', DATE '2022-02-28', 'Winter Months'),
    (DATE '2022-12-01', DATE '2023-02-28', 'Winter Months'))"""


def _monday_id(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%W') AS INTEGER)"


def _sunday_id(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%U') AS INTEGER)"


def _epiweek(d: str) -> str:
    wed = f"({d} + CAST(3 - dayofweek({d}) AS INTEGER))"
    return f"(year({wed}) * 100 + (dayofyear({wed}) - 1) // 7 + 1)"


def _epiweek_start(code: str) -> str:
    y = f"TRY_CAST(substr(CAST({code} AS VARCHAR), 1, 4) AS INTEGER)"
    w = f"TRY_CAST(substr(CAST({code} AS VARCHAR), 5) AS INTEGER)"
    jan4 = f"make_date({y}, 1, 4)"
    start = f"({jan4} + CAST(7 * ({w} - 1) - dayofweek({jan4}) AS INTEGER))"
    return f"(CASE WHEN {w} >= 1 AND year({start} + 3) = {y} THEN {start} END)"


def _week_monday(code: str) -> str:
    y = f"TRY_CAST(substr(CAST({code} AS VARCHAR), 1, 4) AS INTEGER)"
    w = f"TRY_CAST(substr(CAST({code} AS VARCHAR), 5) AS INTEGER)"
    jan1 = f"make_date({y}, 1, 1)"
    wd = f"(isodow({jan1}) - 1)"
    return (
        f"(CASE WHEN {w} = 0 THEN {jan1} - CAST({wd} AS INTEGER) "
        f"WHEN {w} BETWEEN 1 AND 53 THEN {jan1} + CAST((7 - {wd}) % 7 + 7 * ({w} - 1) AS INTEGER) END)"
    )


def _f(c: str) -> str:
    return f"({c} * 9.0 / 5.0 + 32.0)"


_WEATHER = """weather AS (
    SELECT feed_file, pos, location, time AS date,
           CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS tavg,
           CASE WHEN isnan(tmin) THEN NULL ELSE tmin END AS tmin,
           CASE WHEN isnan(tmax) THEN NULL ELSE tmax END AS tmax,
           landed_at
    FROM weather_rows)"""

_WEATHER_DAILY = _WEATHER + """,
weather_daily AS (
    SELECT location, date, tavg, tmin, tmax FROM (
        SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY landed_at, feed_file, pos) AS rn
        FROM weather) WHERE rn = 1)"""

_CASE_FEED = """docs_ok AS (
    SELECT doc_id, series, fetched_at, body FROM case_docs
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
elems AS (
    SELECT doc_id, series, fetched_at,
           from_json(json_extract(body, '$.actualsTimeseries'), '[{"date":"VARCHAR","cases":"BIGINT"}]') AS arr
    FROM docs_ok),
case_feed AS (
    SELECT doc_id, series, fetched_at, CAST(i - 1 AS INTEGER) AS pos,
           CAST(arr[i].date AS DATE) AS date, arr[i].cases AS cases
    FROM (SELECT *, generate_subscripts(arr, 1) AS i FROM elems))"""

_CASES_DAILY = _CASE_FEED + """,
cases_daily AS (
    SELECT series, date, cases FROM (
        SELECT *, row_number() OVER (PARTITION BY series, date ORDER BY fetched_at, doc_id, pos) AS rn
        FROM case_feed) WHERE rn = 1)"""


def _daily_from(daily_table: str, name: str = "daily_cases") -> str:
    return f"""{name} AS (
    SELECT series, date, daily_cases FROM (
        SELECT series, date, cases - lag(cases) OVER (PARTITION BY series ORDER BY date) AS daily_cases
        FROM {daily_table} WHERE date BETWEEN {_START} AND {_END} AND cases IS NOT NULL)
    WHERE daily_cases IS NOT NULL)"""


def _weekly_from(daily_name: str, name: str = "cases_weekly") -> str:
    return f"""{name} AS (
    SELECT series, {_monday_id('date')} AS week_id, CAST(sum(daily_cases) AS BIGINT) AS weekly_cases
    FROM {daily_name} GROUP BY ALL)"""


_CASES = _CASES_DAILY + ",\n" + _daily_from("cases_daily") + ",\n" + _weekly_from("daily_cases")

_ILI_FEED = """ili_feed AS (
    SELECT envelope_id, requested_at, CAST(i - 1 AS INTEGER) AS pos, epidata[i].region AS region,
           epidata[i].epiweek AS epiweek, epidata[i].num_ili AS num_ili
    FROM (SELECT *, generate_subscripts(epidata, 1) AS i FROM ili_envelopes WHERE result = 1))"""

_ILI_WEEKLY = _ILI_FEED + f""",
ili_kept AS (
    SELECT f.*, r.region_key, {_epiweek_start('f.epiweek')} AS date
    FROM ili_feed f JOIN region_codes r ON f.region = r.region
    WHERE f.epiweek BETWEEN 202010 AND 202310),
ili_weekly AS (
    SELECT region_key, date, {_sunday_id('date')} AS week_id, num_ili FROM (
        SELECT *, row_number() OVER (PARTITION BY region_key, date ORDER BY requested_at, envelope_id, pos) AS rn
        FROM ili_kept WHERE date IS NOT NULL) WHERE rn = 1)"""

_CASE_SERIES = f"""case_series AS (
    SELECT series, week_id, {_week_monday('week_id')} AS week_start, weekly_cases FROM cases_weekly
    WHERE weekly_cases > 0 AND {_week_monday('week_id')} IS NOT NULL)"""

_ILI_SERIES = f"""ili_series AS (
    SELECT region_key, week_id, {_week_monday('week_id')} AS week_start, total_ili FROM (
        SELECT region_key, week_id, CAST(sum(num_ili) AS BIGINT) AS total_ili FROM ili_weekly GROUP BY ALL)
    WHERE total_ili > 0 AND {_week_monday('week_id')} IS NOT NULL)"""

_REPORT = f"""{_CASES},
{_ILI_WEEKLY},
{_CASE_SERIES},
{_ILI_SERIES},
{_SEASONS},
both_series AS (
    SELECT 'cases' AS measure, c.series, c.week_id, c.week_start, c.weekly_cases AS value
    FROM case_series c WHERE c.series IN (SELECT case_series FROM region_codes WHERE case_series IS NOT NULL)
    UNION ALL
    SELECT 'ili', r.case_series, i.week_id, i.week_start, i.total_ili
    FROM ili_series i JOIN region_codes r ON i.region_key = r.region_key WHERE r.case_series IS NOT NULL),
report AS (
    SELECT b.measure, b.series, b.week_id, b.week_start, b.value,
           format('{{:,}}', b.value) AS value_label, s.season, s.season_start,
           CASE WHEN date_trunc('month', b.week_start) BETWEEN {_START} AND {_END} THEN
               CASE WHEN month(b.week_start) IN (3, 6, 9, 12) THEN strftime(b.week_start, '%b %Y') ELSE '' END
           END AS month_label
    FROM both_series b LEFT JOIN seasons s ON b.week_start BETWEEN s.season_start AND s.season_end)"""

_WEATHER_WEEKLY = f"""weather_weekly AS (
    SELECT location, {_monday_id('date')} AS week_id, avg({_f('tavg')}) AS tavg_f, avg({_f('tmin')}) AS tmin_f,
           avg({_f('tmax')}) AS tmax_f
    FROM weather_daily WHERE date BETWEEN {_START} AND {_END} GROUP BY ALL)"""

_ILI_TEMPS = f"""{_WEATHER_DAILY},
{_ILI_WEEKLY},
ili_temps AS (
    SELECT r.region, i.date, i.num_ili, avg({_f('w.tavg')}) AS tavg_f, count(w.tavg) AS station_days
    FROM ili_weekly i JOIN region_codes r ON i.region_key = r.region_key
    LEFT JOIN (SELECT d.date, d.tavg, p.region FROM weather_daily d JOIN places p ON d.location = p.location
               WHERE p.region IS NOT NULL) w
      ON w.region = r.region AND w.date BETWEEN i.date AND i.date + 6
    GROUP BY ALL),
paired AS (SELECT region, CAST(num_ili AS DOUBLE) AS y, tavg_f AS x FROM ili_temps
           WHERE num_ili IS NOT NULL AND tavg_f IS NOT NULL)"""

WEEK_IDS = f"""
SELECT DISTINCT time AS date, {_monday_id('time')} AS monday_week_id, {_sunday_id('time')} AS sunday_week_id,
       {_epiweek('time')} AS epiweek
FROM weather_rows"""

EPIWEEK_START = f"""
SELECT epiweek, {_epiweek_start('epiweek')} AS week_start FROM (
    SELECT DISTINCT u.e.epiweek AS epiweek FROM (SELECT unnest(epidata) AS e FROM ili_envelopes) u
    WHERE u.e.epiweek IS NOT NULL)"""

WEEK_ID_TO_MONDAY = f"""
WITH ids AS (
    SELECT {_monday_id('time')} AS week_id FROM weather_rows
    UNION SELECT {_sunday_id('time')} FROM weather_rows)
SELECT week_id, {_week_monday('week_id')} AS week_start FROM ids"""

TAG_SEASONS = f"""
WITH {_SEASONS}, days AS (SELECT DISTINCT time AS date FROM weather_rows)
SELECT d.date, s.season FROM days d LEFT JOIN seasons s ON d.date BETWEEN s.season_start AND s.season_end"""

READ_WEATHER = f"""
WITH {_WEATHER} SELECT feed_file, pos, location, date, tavg, tmin, tmax, landed_at FROM weather"""

READ_CASE_FEED = f"""
WITH {_CASE_FEED} SELECT doc_id, series, pos, date, cases FROM case_feed"""

CASE_FEED_REJECTS = """
SELECT doc_id, series, http_status,
       CASE WHEN http_status <> 200 THEN 'status' ELSE 'malformed' END AS reason
FROM case_docs
WHERE NOT (http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')
   OR http_status IS NULL OR (http_status = 200 AND body IS NULL)"""

READ_ILI_FEED = f"""
WITH {_ILI_FEED} SELECT envelope_id, pos, region, epiweek, num_ili FROM ili_feed"""

ILI_FEED_REJECTS = """
SELECT envelope_id, result, message FROM ili_envelopes WHERE result IS DISTINCT FROM 1"""

ILI_SCOPE = f"""
WITH {_ILI_FEED} SELECT envelope_id, pos, region, epiweek, num_ili FROM ili_feed
WHERE region IN ('mi', 'nat') AND epiweek BETWEEN 202010 AND 202310"""

ENCODE_REGION = f"""
WITH {_ILI_FEED}
SELECT f.envelope_id, f.pos, f.region, r.region_key FROM ili_feed f LEFT JOIN region_codes r ON f.region = r.region"""

INSERT_IF_ABSENT_WEATHER = f"""
WITH {_WEATHER_DAILY} SELECT * FROM weather_daily"""

INSERT_IF_ABSENT_CASES = f"""
WITH {_CASES_DAILY} SELECT * FROM cases_daily"""

LATEST_DAILY_CASES = f"""
WITH {_CASE_FEED}
SELECT series, date, cases, doc_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series, date ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
    FROM case_feed) WHERE rn = 1"""

DAILY_FAHRENHEIT = f"""
WITH {_WEATHER_DAILY}
SELECT location, date, {_f('tavg')} AS tavg_f, {_f('tmin')} AS tmin_f, {_f('tmax')} AS tmax_f FROM weather_daily"""

CUMULATIVE_TO_DAILY = f"""
WITH {_CASES_DAILY}, {_daily_from('cases_daily')} SELECT * FROM daily_cases"""

WEEKLY_ILI_TOTAL = f"""
WITH {_ILI_WEEKLY}
SELECT region_key, week_id, CAST(sum(num_ili) AS BIGINT) AS total_ili, count(*) AS rows FROM ili_weekly GROUP BY ALL"""

LOAD_WEATHER = f"""
WITH {_WEATHER_DAILY}, {_WEATHER_WEEKLY} SELECT * FROM weather_weekly"""

LOAD_CASES = f"""
WITH {_CASES} SELECT * FROM cases_weekly"""

LOAD_ILI = f"""
WITH {_ILI_WEEKLY} SELECT * FROM ili_weekly"""

LOAD_ALL = f"""
WITH {_WEATHER_DAILY}, {_WEATHER_WEEKLY}, {_CASES}, {_ILI_WEEKLY}
SELECT 'weather' AS dataset, 1 AS run_no, CAST(0 AS BIGINT) AS rows_before,
       (SELECT count(*) FROM weather_daily) AS rows_after, (SELECT count(*) FROM weather_daily) AS rows_added,
       (SELECT count(*) FROM weather_weekly) AS weekly_rows
UNION ALL
SELECT 'cases', 1, 0, (SELECT count(*) FROM cases_daily), (SELECT count(*) FROM cases_daily),
       (SELECT count(*) FROM cases_weekly)
UNION ALL
SELECT 'ili', 1, 0, (SELECT count(*) FROM ili_weekly), (SELECT count(*) FROM ili_weekly), NULL"""

AUDIT_TABLES = f"""
WITH {_CASES}, {_ILI_WEEKLY}
SELECT 'cases_weekly' AS table_name, true AS present, (SELECT count(*) FROM cases_weekly) AS row_count
UNION ALL SELECT 'ili_weekly', true, (SELECT count(*) FROM ili_weekly)"""

ROW_COUNTS = f"""
WITH {_WEATHER_DAILY}, {_WEATHER_WEEKLY}, {_CASES}, {_ILI_WEEKLY}
SELECT 'weather_daily' AS table_name, location AS key_value, count(*) AS rows FROM weather_daily GROUP BY ALL
UNION ALL SELECT 'weather_weekly', location, count(*) FROM weather_weekly GROUP BY ALL
UNION ALL SELECT 'cases_daily', series, count(*) FROM cases_daily GROUP BY ALL
UNION ALL SELECT 'cases_weekly', series, count(*) FROM cases_weekly GROUP BY ALL
UNION ALL SELECT 'ili_weekly', CAST(region_key AS VARCHAR), count(*) FROM ili_weekly GROUP BY ALL"""

CASE_SERIES = f"""
WITH {_CASES}, {_CASE_SERIES} SELECT * FROM case_series"""

ILI_SERIES = f"""
WITH {_ILI_WEEKLY}, {_ILI_SERIES} SELECT * FROM ili_series"""

SEASONAL_REPORT = f"""
WITH {_REPORT}
SELECT measure, series, week_id, week_start, value, value_label, season, month_label FROM report"""

SEASON_SUMMARY = f"""
WITH {_REPORT}
SELECT measure, series, season, count(*) AS weeks, CAST(sum(value) AS BIGINT) AS total,
       sum(value) / count(*) AS mean_value
FROM report WHERE season IS NOT NULL GROUP BY ALL"""

PEAK_WEEKS = f"""
WITH {_REPORT}
SELECT measure, series, season_start, season, week_id, week_start, value FROM (
    SELECT *, row_number() OVER (PARTITION BY measure, series, season_start ORDER BY value DESC, week_id) AS rn
    FROM report WHERE season IS NOT NULL) WHERE rn = 1"""

TOP_CASE_WEEKS = f"""
WITH {_CASES}
SELECT series, rank, week_id, weekly_cases FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY series ORDER BY weekly_cases DESC, week_id) AS INTEGER) AS rank
    FROM cases_weekly) WHERE rank <= 10"""

ROLLING_FOUR_WEEK_CASES = f"""
WITH {_CASES},
dated AS (SELECT series, week_id, {_week_monday('week_id')} AS week_start, weekly_cases FROM cases_weekly)
SELECT a.series, a.week_id, a.week_start, a.weekly_cases, CAST(sum(b.weekly_cases) AS BIGINT) AS cases_4w
FROM dated a JOIN dated b ON a.series = b.series AND b.week_start BETWEEN a.week_start - 21 AND a.week_start
WHERE a.week_start IS NOT NULL
GROUP BY a.series, a.week_id, a.week_start, a.weekly_cases"""

SHARE_OF_NATIONAL = f"""
WITH {_CASES}
SELECT c.series, c.week_id, c.weekly_cases, u.weekly_cases AS us_cases,
       CASE WHEN u.weekly_cases <> 0 THEN c.weekly_cases / u.weekly_cases END AS share
FROM cases_weekly c LEFT JOIN (SELECT * FROM cases_weekly WHERE series = 'US') u ON c.week_id = u.week_id
WHERE c.series <> 'US'"""

ILI_SHARE_OF_NATIONAL = f"""
WITH {_ILI_WEEKLY}
SELECT i.region_key, i.date, i.num_ili, n.num_ili AS nat_ili,
       CASE WHEN n.num_ili <> 0 THEN i.num_ili / n.num_ili END AS share
FROM ili_weekly i LEFT JOIN (SELECT * FROM ili_weekly WHERE region_key = 2) n ON i.date = n.date
WHERE i.region_key <> 2"""

WEATHER_CONFLICTS = f"""
WITH {_WEATHER}
SELECT location, date, rows, versions, kept_file, kept_pos FROM (
    SELECT location, date, count(*) AS rows,
           count(DISTINCT coalesce(CAST(tavg AS VARCHAR), '~') || '|' || coalesce(CAST(tmin AS VARCHAR), '~')
                 || '|' || coalesce(CAST(tmax AS VARCHAR), '~')) AS versions,
           arg_min(feed_file, (landed_at, feed_file, pos)) AS kept_file,
           arg_min(pos, (landed_at, feed_file, pos)) AS kept_pos
    FROM weather GROUP BY location, date) WHERE versions > 1"""

WEATHER_REPEATED_ROWS = """
SELECT feed_file, pos, copies FROM (
    SELECT feed_file, pos, location, time, tavg, tmin, tmax, prcp, snow, wspd, pres, landed_at, count(*) AS copies
    FROM weather_rows GROUP BY ALL) WHERE copies > 1"""

WEATHER_ORPHANS = """
SELECT feed_file, pos, min(location) AS location, count(*) AS copies
FROM weather_rows w WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.location = w.location)
GROUP BY feed_file, pos"""

WEATHER_GAPS = f"""
WITH {_WEATHER_DAILY}
SELECT location, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS BIGINT) AS expected, count(*) AS stored,
       CAST(max(date) - min(date) + 1 AS BIGINT) - count(*) AS missing
FROM weather_daily WHERE date BETWEEN {_START} AND {_END} GROUP BY location"""

CASE_CORRECTIONS = f"""
WITH {_CASES_DAILY}, {_daily_from('cases_daily')}
SELECT series, date, daily_cases, {_monday_id('date')} AS week_id FROM daily_cases WHERE daily_cases < 0"""

CASE_DOC_REVISIONS = f"""
WITH {_CASE_FEED}
SELECT series, date, count(DISTINCT doc_id) AS docs, count(DISTINCT cases) AS values, min(cases) AS min_cases,
       max(cases) AS max_cases, arg_min(cases, (fetched_at, doc_id, pos)) AS first_cases,
       arg_max(cases, (fetched_at, doc_id, pos)) AS last_cases
FROM case_feed WHERE cases IS NOT NULL GROUP BY series, date HAVING count(DISTINCT cases) > 1"""

LATEST_ILI = f"""
WITH {_ILI_FEED}
SELECT region, epiweek, num_ili, envelope_id, reports FROM (
    SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY region, epiweek) AS reports
    FROM ili_feed WINDOW w AS (PARTITION BY region, epiweek ORDER BY requested_at DESC, envelope_id DESC, pos DESC))
WHERE rn = 1"""

ILI_REVISIONS = f"""
WITH {_ILI_FEED}
SELECT region, epiweek, count(DISTINCT num_ili) AS values,
       arg_min(num_ili, (requested_at, envelope_id, pos)) AS first_ili,
       arg_max(num_ili, (requested_at, envelope_id, pos)) AS last_ili,
       arg_max(num_ili, (requested_at, envelope_id, pos)) - arg_min(num_ili, (requested_at, envelope_id, pos)) AS change
FROM ili_feed WHERE num_ili IS NOT NULL GROUP BY region, epiweek HAVING count(DISTINCT num_ili) > 1"""

SERIES_COVERAGE = f"""
WITH {_CASES_DAILY}
SELECT series, min(date) AS first_date, max(date) AS last_date, count(*) AS stored,
       count(*) FILTER (WHERE cases IS NULL) AS null_cases,
       CAST(max(date) - min(date) + 1 AS BIGINT) - count(*) AS missing
FROM cases_daily GROUP BY series"""

MISSING_READINGS = f"""
WITH {_WEATHER_DAILY}
SELECT location, count(*) AS days, count(*) FILTER (WHERE tavg IS NULL) AS tavg_missing,
       count(*) FILTER (WHERE tmin IS NULL) AS tmin_missing, count(*) FILTER (WHERE tmax IS NULL) AS tmax_missing,
       count(*) FILTER (WHERE tavg IS NULL AND tmin IS NULL AND tmax IS NULL) AS all_missing
FROM weather_daily GROUP BY location"""

LATE_WEATHER_ROWS = """
SELECT location, count(*) AS rows, count(*) FILTER (WHERE CAST(landed_at AS DATE) - time > 30) AS late_rows,
       CAST(max(CAST(landed_at AS DATE) - time) AS INTEGER) AS max_delay_days
FROM weather_rows GROUP BY location"""

WEEKLY_PANEL = f"""
WITH {_CASES},
{_ILI_WEEKLY},
{_WEATHER_DAILY},
{_SEASONS},
weeks AS (
    SELECT {_epiweek_start('epiweek')} AS date, epiweek
    FROM (SELECT CAST(100 * y + w AS INTEGER) AS epiweek FROM range(2020, 2024) a(y), range(1, 54) b(w))
    WHERE epiweek BETWEEN 202010 AND 202310 AND {_epiweek_start('epiweek')} IS NOT NULL),
spine AS (SELECT * FROM region_codes, weeks),
week_cases AS (
    SELECT s.region, s.date, CAST(sum(c.daily_cases) AS BIGINT) AS new_cases, count(*) AS case_days
    FROM spine s JOIN daily_cases c ON c.series = s.case_series AND c.date BETWEEN s.date AND s.date + 6 GROUP BY ALL),
week_temps AS (
    SELECT s.region, s.date, avg({_f('w.tavg')}) AS tavg_f
    FROM weeks k JOIN weather_daily w ON w.date BETWEEN k.date AND k.date + 6
    JOIN places p ON p.location = w.location JOIN spine s ON s.region = p.region AND s.date = k.date GROUP BY ALL),
people AS (SELECT series, year, arg_max(population, (released, estimate_id)) AS population
           FROM population_estimates WHERE population > 0 GROUP BY ALL)
SELECT s.region, s.epiweek, s.date, c.new_cases, coalesce(c.case_days, 0) AS case_days, i.num_ili, t.tavg_f, p.population,
       c.new_cases * 100000.0 / p.population AS cases_per_100k, i.num_ili * 100000.0 / p.population AS ili_per_100k, n.season
FROM spine s
LEFT JOIN week_cases c ON c.region = s.region AND c.date = s.date
LEFT JOIN ili_weekly i ON i.region_key = s.region_key AND i.date = s.date
LEFT JOIN week_temps t ON t.region = s.region AND t.date = s.date
LEFT JOIN people p ON p.series = s.case_series AND p.year = year(s.date)
LEFT JOIN seasons n ON s.date BETWEEN n.season_start AND n.season_end"""

FEED_FRESHNESS = f"""
WITH {_CASE_FEED}
SELECT 'weather' AS feed, location AS name, max(time) AS last_date, max(landed_at) AS last_arrival
FROM weather_rows GROUP BY location
UNION ALL
SELECT 'cases', f.series, f.last_date, d.last_arrival
FROM (SELECT series, max(date) AS last_date FROM case_feed GROUP BY series) f
JOIN (SELECT series, max(fetched_at) AS last_arrival FROM docs_ok GROUP BY series) d ON f.series = d.series"""

_AS_OF_CASES = (
    _CASE_FEED
    + """,
cases_daily_before AS (
    SELECT series, date, cases FROM (
        SELECT *, row_number() OVER (PARTITION BY series, date ORDER BY fetched_at, doc_id, pos) AS rn
        FROM case_feed WHERE fetched_at < TIMESTAMP '2021-06-01 00:00:00') WHERE rn = 1),
"""
    + _daily_from("cases_daily_before", "daily_before")
    + ",\n"
    + _weekly_from("daily_before", "weekly_before")
)

CASES_WEEKLY_AS_OF = f"""
WITH {_AS_OF_CASES} SELECT * FROM weekly_before"""

LATE_CASE_REVISIONS = f"""
WITH {_AS_OF_CASES},
cases_daily AS (
    SELECT series, date, cases FROM (
        SELECT *, row_number() OVER (PARTITION BY series, date ORDER BY fetched_at, doc_id, pos) AS rn
        FROM case_feed) WHERE rn = 1),
{_daily_from('cases_daily')}, {_weekly_from('daily_cases')}
SELECT coalesce(b.series, a.series) AS series, coalesce(b.week_id, a.week_id) AS week_id,
       b.weekly_cases AS before_cases, a.weekly_cases AS after_cases
FROM weekly_before b FULL OUTER JOIN cases_weekly a ON a.series = b.series AND a.week_id = b.week_id
WHERE b.weekly_cases IS DISTINCT FROM a.weekly_cases"""

EPIWEEK_TEMPERATURE = f"""
WITH {_WEATHER_DAILY}
SELECT location, {_epiweek('date')} AS epiweek, avg({_f('tavg')}) AS tavg_f, avg({_f('tmin')}) AS tmin_f,
       avg({_f('tmax')}) AS tmax_f, count(*) AS days
FROM weather_daily WHERE date BETWEEN {_START} AND {_END} GROUP BY ALL"""

EPIWEEK_NEW_CASES = f"""
WITH {_CASES_DAILY}, {_daily_from('cases_daily')}
SELECT series, {_epiweek('date')} AS epiweek, CAST(sum(daily_cases) AS BIGINT) AS weekly_cases, count(*) AS days
FROM daily_cases GROUP BY ALL"""

WEEKLY_TEMPERATURE_BY_REGION = f"""
WITH {_WEATHER_DAILY}
SELECT p.region, {_monday_id('d.date')} AS week_id, avg({_f('d.tavg')}) AS tavg_f, avg({_f('d.tmin')}) AS tmin_f,
       avg({_f('d.tmax')}) AS tmax_f, count(DISTINCT d.location) AS stations
FROM weather_daily d JOIN places p ON d.location = p.location
WHERE p.region IS NOT NULL AND d.date BETWEEN {_START} AND {_END} GROUP BY ALL"""

ILI_TEMPERATURE_WEEKLY = f"""
WITH {_ILI_TEMPS} SELECT * FROM ili_temps"""

ILI_TEMPERATURE_CORRELATION = f"""
WITH {_ILI_TEMPS}
SELECT region, count(*) AS weeks,
       CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(y, x) END AS r
FROM paired GROUP BY region"""

ILI_TEMPERATURE_REGRESSION = f"""
WITH {_ILI_TEMPS}
SELECT region, count(*) AS weeks,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM paired GROUP BY region"""

_CASES_ILI = f"""{_CASES_DAILY}, {_daily_from('cases_daily')}, {_ILI_WEEKLY},
cases_ili AS (
    SELECT r.region, i.date, i.num_ili, CAST(sum(c.daily_cases) AS BIGINT) AS new_cases
    FROM ili_weekly i JOIN region_codes r ON i.region_key = r.region_key
    LEFT JOIN daily_cases c ON c.series = r.case_series AND c.date BETWEEN i.date AND i.date + 6
    WHERE r.case_series IS NOT NULL GROUP BY r.region, i.date, i.num_ili)"""

CASES_ILI_WEEKLY = f"""
WITH {_CASES_ILI} SELECT * FROM cases_ili"""

CASE_ILI_LAG_CORRELATION = f"""
WITH {_CASES_ILI},
pairs AS (
    SELECT c.region, l.lag_weeks, CAST(c.new_cases AS DOUBLE) AS x, CAST(i.num_ili AS DOUBLE) AS y
    FROM cases_ili c, unnest(range(0, 5)) AS l(lag_weeks)
    JOIN cases_ili i ON i.region = c.region AND i.date = c.date + CAST(7 * l.lag_weeks AS INTEGER)
    WHERE c.new_cases IS NOT NULL AND i.num_ili IS NOT NULL)
SELECT region, CAST(lag_weeks AS INTEGER) AS lag_weeks, count(*) AS weeks,
       CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(y, x) END AS r
FROM pairs GROUP BY region, lag_weeks"""

SEASON_TEMPERATURE = f"""
WITH {_WEATHER_DAILY}, {_SEASONS}
SELECT d.location, s.season_start, s.season, count(*) AS days, avg({_f('d.tavg')}) AS tavg_f
FROM weather_daily d JOIN seasons s ON d.date BETWEEN s.season_start AND s.season_end GROUP BY ALL"""

UPSERT_LATEST_WEEKS = f"""
WITH {_CASE_FEED},
per_doc AS (
    SELECT doc_id, series, fetched_at, date, cases FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, date ORDER BY pos) AS rn FROM case_feed) WHERE rn = 1),
doc_daily AS (
    SELECT * FROM (
        SELECT doc_id, series, fetched_at, date,
               cases - lag(cases) OVER (PARTITION BY doc_id ORDER BY date) AS daily_cases
        FROM per_doc WHERE cases IS NOT NULL AND date BETWEEN {_START} AND {_END})
    WHERE daily_cases IS NOT NULL),
doc_weekly AS (
    SELECT doc_id, series, fetched_at, {_monday_id('date')} AS week_id, CAST(sum(daily_cases) AS BIGINT) AS weekly_cases
    FROM doc_daily GROUP BY ALL)
SELECT series, week_id, weekly_cases, doc_id FROM (
    SELECT *, row_number() OVER (PARTITION BY series, week_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM doc_weekly) WHERE rn = 1"""

CITY_WEATHER = f"""
WITH {_WEATHER_DAILY},
cities(city, clat, clon) AS (VALUES
    ('Detroit', 42.3314, -83.0458), ('New York', 40.7128, -74.0060), ('Los Angeles', 34.0522, -118.2437),
    ('Chicago', 41.8781, -87.6298), ('Houston', 29.7604, -95.3698), ('Miami', 25.7617, -80.1918)),
near AS (
    SELECT city, location, acos(least(1, sin(radians(lat)) * sin(radians(clat))
               + cos(radians(lat)) * cos(radians(clat)) * cos(radians(lon - clon)))) AS distance
    FROM places, cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
taken AS (
    SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY distance, location) AS rn
    FROM weather_daily JOIN near USING (location) WHERE tavg IS NOT NULL AND date BETWEEN {_START} AND {_END})
SELECT city, {_monday_id('date')} AS week_id, avg({_f('tavg')}) AS tavg_f, avg({_f('tmin')}) AS tmin_f, avg({_f('tmax')}) AS tmax_f,
       count(*) AS days, count(DISTINCT location) AS stations
FROM taken WHERE rn = 1 GROUP BY ALL"""

ILI_NOWCAST = f"""
WITH {_ILI_FEED},
reports AS (
    SELECT region_key, {_epiweek_start('epiweek')} AS date, num_ili, requested_at, envelope_id, pos
    FROM ili_feed JOIN region_codes USING (region)
    WHERE epiweek BETWEEN 202010 AND 202310 AND num_ili IS NOT NULL AND requested_at < TIMESTAMP '2023-03-01'),
aged AS (
    SELECT *, CAST(floor(date_diff('day', date, CAST(requested_at AS DATE)) / 7.0) AS INTEGER) AS delay_weeks
    FROM reports WHERE date IS NOT NULL),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY region_key, date ORDER BY requested_at DESC, envelope_id DESC, pos DESC) AS rn FROM aged) WHERE rn = 1),
shares AS (
    SELECT a.delay_weeks, sum(a.num_ili) / nullif(CAST(sum(l.num_ili) AS DOUBLE), 0) AS share
    FROM aged a JOIN latest l USING (region_key, date) WHERE l.delay_weeks >= 8 GROUP BY ALL),
result AS (
    SELECT region_key, date, num_ili, delay_weeks, CASE WHEN delay_weeks >= 8 THEN 1.0::DOUBLE ELSE share END AS completeness
    FROM latest LEFT JOIN shares USING (delay_weeks))
SELECT *, num_ili / nullif(completeness, 0) AS nowcast FROM result"""

# Jobs whose result equals another's by definition: the streamed loads end in
# the batch loads' tables, and a restarted full load in the full load's report.
WEATHER_STREAM_REFRESH = LOAD_WEATHER
CASES_STREAM_REFRESH = LOAD_CASES
ILI_STREAM_LOAD = LOAD_ILI
LOAD_RESTART = LOAD_ALL

REFERENCE_SQL: dict[str, str] = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str)
}
