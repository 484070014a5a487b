"""DuckDB SQL stating what the jobs return, over the raw tables registered as
views under their names (raw_circuits ... raw_qualifying).  Tests compare
each job with its statement; jobs whose rows carry a load time have none.

Shared pieces are common table expressions; each statement is a top-level
constant named for what it computes.
"""

_PROCESSED = r"""
res_batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, raceId, driverId
            ORDER BY resultId, points, constructorId, number, grid, position, positionText, positionOrder, laps) AS rn
        FROM raw_results)
    WHERE rn = 1
),
res AS (
    SELECT * EXCLUDE (mx) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY resultId, raceId) AS mx FROM res_batch)
    WHERE resultId IS NULL OR raceId IS NULL OR file_date = mx
),
races_now AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
circuits_now AS (SELECT * FROM raw_circuits WHERE file_date = (SELECT max(file_date) FROM raw_circuits)),
drivers_now AS (SELECT * FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers)),
constructors_now AS (
    SELECT * FROM raw_constructors WHERE file_date = (SELECT max(file_date) FROM raw_constructors)),
vmap AS (
    SELECT d.file_date,
        (SELECT max(x.file_date) FROM raw_races x WHERE x.file_date <= d.file_date) AS v_races,
        (SELECT max(x.file_date) FROM raw_circuits x WHERE x.file_date <= d.file_date) AS v_circuits,
        (SELECT max(x.file_date) FROM raw_drivers x WHERE x.file_date <= d.file_date) AS v_drivers,
        (SELECT max(x.file_date) FROM raw_constructors x WHERE x.file_date <= d.file_date) AS v_constructors
    FROM (SELECT DISTINCT file_date FROM raw_results) d
),
rr_batch AS (
    SELECT b.raceId AS race_id, ra.year AS race_year, nullif(ra.name, '\N') AS race_name,
        ci.location AS circuit_location, b.driverId AS driver_id,
        nullif(dr.name.forename, '\N') || ' ' || nullif(dr.name.surname, '\N') AS driver_name,
        dr.number AS driver_number, nullif(dr.nationality, '\N') AS driver_nationality,
        nullif(co.name, '\N') AS team, b.grid, b.fastestLap AS fastest_lap,
        nullif(b.time, '\N') AS race_time, b.points, b.position, b.file_date
    FROM res_batch b
    JOIN vmap v USING (file_date)
    JOIN raw_races ra ON ra.raceId = b.raceId AND ra.file_date = v.v_races
    JOIN raw_circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = v.v_circuits
    JOIN raw_drivers dr ON dr.driverId = b.driverId AND dr.file_date = v.v_drivers
    JOIN raw_constructors co ON co.constructorId = b.constructorId AND co.file_date = v.v_constructors
),
rr AS (
    SELECT * EXCLUDE (mx) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY driver_id, race_id) AS mx FROM rr_batch)
    WHERE file_date = mx
),
ev AS (
    SELECT ra.year AS race_year, nullif(co.name, '\N') AS team_name, b.driverId AS driver_id,
        nullif(dr.name.forename, '\N') || ' ' || nullif(dr.name.surname, '\N') AS driver_name,
        b.raceId AS race_id, b.position, b.points, b.file_date AS b, (b.position <= 10) AS top
    FROM res_batch b
    JOIN vmap v USING (file_date)
    JOIN raw_races ra ON ra.raceId = b.raceId AND ra.file_date = v.v_races
    JOIN raw_drivers dr ON dr.driverId = b.driverId AND dr.file_date = v.v_drivers
    JOIN raw_constructors co ON co.constructorId = b.constructorId AND co.file_date = v.v_constructors
),
last_out AS (
    SELECT driver_id, race_id, max(CASE WHEN NOT coalesce(top, false) THEN b END) AS lo
    FROM ev GROUP BY driver_id, race_id
),
run AS (
    SELECT ev.* FROM ev JOIN last_out USING (driver_id, race_id)
    WHERE top AND (lo IS NULL OR b > lo)
),
calc AS (
    SELECT arg_min({'y': race_year, 't': team_name, 'n': driver_name}, b).y AS race_year,
        arg_min({'y': race_year, 't': team_name, 'n': driver_name}, b).t AS team_name,
        driver_id,
        arg_min({'y': race_year, 't': team_name, 'n': driver_name}, b).n AS driver_name,
        race_id,
        arg_max({'p': position, 'q': points}, b).p AS position,
        arg_max({'p': position, 'q': points}, b).q AS points,
        CAST(11 - arg_max({'p': position, 'q': points}, b).p AS INTEGER) AS calculated_points
    FROM run GROUP BY driver_id, race_id
)
"""


def _with(body: str) -> str:
    return "WITH " + _PROCESSED.strip() + "\n" + body


def _dominance(by: str, min_races: int, years: tuple[int, int] | None) -> str:
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else ""
    return _with(f"""
SELECT {by}, count(*)::BIGINT AS total_races, sum(calculated_points)::BIGINT AS total_points,
    avg(calculated_points)::DOUBLE AS avg_points
FROM calc {where}
GROUP BY {by} HAVING count(*) >= {min_races}
ORDER BY avg_points DESC
""")


DOMINANT_DRIVERS_ALL_TIME = _dominance("driver_name", 50, None)
DOMINANT_DRIVERS_2011_2020 = _dominance("driver_name", 50, (2011, 2020))
DOMINANT_DRIVERS_2001_2010 = _dominance("driver_name", 50, (2001, 2010))
DOMINANT_TEAMS_ALL_TIME = _dominance("team_name", 100, None)
DOMINANT_TEAMS_2011_2020 = _dominance("team_name", 100, (2011, 2020))
DOMINANT_TEAMS_2001_2010 = _dominance("team_name", 100, (2001, 2010))


def _dominance_rank(by: str, rank_name: str) -> str:
    return _with(f"""
, d AS (
    SELECT {by}, count(*)::BIGINT AS total_races, sum(calculated_points)::BIGINT AS total_points,
        avg(calculated_points)::DOUBLE AS avg_points
    FROM calc GROUP BY {by} HAVING count(*) >= 50)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name} FROM d
""".replace("\n, d AS", ", d AS", 1))


DRIVER_DOMINANCE_RANK = _dominance_rank("driver_name", "driver_rank")
TEAM_DOMINANCE_RANK = _dominance_rank("team_name", "team_rank")


def _trend(by: str, k: int, order: str) -> str:
    return _with(f"""
, d AS (
    SELECT {by}, avg(calculated_points) AS avg_points FROM calc GROUP BY {by} HAVING count(*) >= 50),
top AS (SELECT {by} FROM (SELECT *, rank() OVER (ORDER BY avg_points DESC) AS r FROM d) WHERE r <= {k})
SELECT race_year, {by}, count(*)::BIGINT AS total_races, sum(calculated_points)::BIGINT AS total_points,
    avg(calculated_points)::DOUBLE AS avg_points
FROM calc WHERE {by} IN (SELECT {by} FROM top) OR ({by} IS NULL AND EXISTS (SELECT 1 FROM top WHERE {by} IS NULL))
GROUP BY race_year, {by}
ORDER BY {order}
""")


TOP_DRIVER_TREND = _trend("driver_name", 10, "race_year DESC")
TOP_TEAM_TREND = _trend("team_name", 5, "avg_points DESC")


def _standings_full(key: str) -> str:
    return _with(f"""
, s AS (
    SELECT race_year, {key}, sum(points)::DOUBLE AS total_points,
        count(*) FILTER (WHERE position = 1)::BIGINT AS wins
    FROM rr GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC)
    AS INTEGER) AS rank FROM s
""")


DRIVER_STANDINGS_FULL = _standings_full("driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS_FULL = _standings_full("team")
DRIVER_TEAM_STANDINGS = _standings_full("driver_name, driver_nationality, team")


def _standings_batched(key: str) -> str:
    return _with(f"""
, rrv AS (
    SELECT *, min(file_date) OVER (PARTITION BY driver_id, race_id
        ORDER BY CAST(file_date AS DATE) - DATE '1970-01-01'
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS until
    FROM rr_batch),
touch AS (SELECT DISTINCT race_year AS t_year, file_date AS t_at FROM rr_batch),
valid_at AS (
    SELECT touch.t_at, rrv.* FROM rrv JOIN touch
    ON coalesce(rrv.race_year, -2147483648) = coalesce(touch.t_year, -2147483648) AND rrv.file_date <= touch.t_at
        AND (rrv.until IS NULL OR rrv.until > touch.t_at)),
agg AS (
    SELECT t_at, race_year, {key}, sum(points)::DOUBLE AS total_points,
        count(*) FILTER (WHERE position = 1)::BIGINT AS wins
    FROM valid_at GROUP BY ALL),
rk AS (
    SELECT *, CAST(rank() OVER (PARTITION BY t_at, race_year
        ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank FROM agg),
latest AS (
    SELECT *, max(t_at) OVER (PARTITION BY race_year, {key}) AS mx FROM rk)
SELECT race_year, {key}, total_points, wins, rank FROM latest WHERE t_at = mx
""")


DRIVER_STANDINGS = _standings_batched("driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS = _standings_batched("team")

CALCULATED_RACE_RESULTS_FULL = _with(r"""
SELECT ra.year AS race_year, nullif(co.name, '\N') AS team_name,
    nullif(dr.name.forename, '\N') || ' ' || nullif(dr.name.surname, '\N') AS driver_name,
    r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM res r
JOIN drivers_now dr ON r.driverId = dr.driverId
JOIN constructors_now co ON r.constructorId = co.constructorId
JOIN races_now ra ON r.raceId = ra.raceId
WHERE r.position <= 10
""")

SEASON_RESULT_SUMMARY = _with("""
SELECT count(*)::BIGINT AS row_count, count(race_name)::BIGINT AS named_rows,
    count(DISTINCT race_name)::BIGINT AS distinct_races, sum(points)::DOUBLE AS total_points
FROM rr WHERE race_year = 2020
""")

DRIVER_POINTS_BY_SEASON = _with("""
SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points,
    count(DISTINCT race_name)::BIGINT AS number_of_races
FROM rr WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
""")

DRIVER_SEASON_RANK = _with("""
, p AS (
    SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points,
        count(DISTINCT race_name)::BIGINT AS number_of_races
    FROM rr WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER)
    AS rank FROM p
""")

TOUCHED_SEASONS = _with("""
SELECT DISTINCT race_year FROM rr WHERE file_date = (SELECT max(file_date) FROM raw_results)
""")

ORPHAN_RESULTS = _with(r"""
, f AS (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
        constructorId AS constructor_id,
        raceId NOT IN (SELECT raceId FROM races_now WHERE raceId IS NOT NULL) OR raceId IS NULL AS m_race,
        driverId NOT IN (SELECT driverId FROM drivers_now WHERE driverId IS NOT NULL) OR driverId IS NULL
            AS m_driver,
        constructorId NOT IN (SELECT constructorId FROM constructors_now WHERE constructorId IS NOT NULL)
            OR constructorId IS NULL AS m_constructor
    FROM res)
SELECT result_id, race_id, driver_id, constructor_id,
    concat_ws(',', CASE WHEN m_race THEN 'race' END, CASE WHEN m_driver THEN 'driver' END,
        CASE WHEN m_constructor THEN 'constructor' END) AS missing
FROM f WHERE m_race OR m_driver OR m_constructor
""")

_SIDES = r"""
WITH c AS (
    SELECT circuitId AS circuit_id, nullif(name, '\N') AS circuit_name, nullif(location, '\N') AS location,
        nullif(country, '\N') AS country
    FROM raw_circuits WHERE file_date = (SELECT max(file_date) FROM raw_circuits) AND circuitId < 70),
r AS (
    SELECT raceId AS race_id, circuitId AS circuit_id, nullif(name, '\N') AS race_name, round
    FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races) AND year = 2019)
"""

CIRCUIT_RACES_INNER = _SIDES + """
SELECT c.circuit_name, c.location, c.country, r.race_name, r.round FROM c JOIN r ON c.circuit_id = r.circuit_id
"""
CIRCUIT_RACES_LEFT = _SIDES + """
SELECT c.circuit_name, c.location, c.country, r.race_name, r.round
FROM c LEFT JOIN r ON c.circuit_id = r.circuit_id
"""
CIRCUIT_RACES_RIGHT = _SIDES + """
SELECT c.circuit_name, c.location, c.country, r.race_name, r.round
FROM c RIGHT JOIN r ON c.circuit_id = r.circuit_id
"""
CIRCUIT_RACES_FULL = _SIDES + """
SELECT c.circuit_name, c.location, c.country, r.race_name, r.round
FROM c FULL JOIN r ON c.circuit_id = r.circuit_id
"""
CIRCUITS_WITH_RACES = _SIDES + """
SELECT circuit_name, location, country FROM c WHERE EXISTS (SELECT 1 FROM r WHERE r.circuit_id = c.circuit_id)
"""
CIRCUIT_RACE_CROSS = _SIDES + """
SELECT c.circuit_id, r.race_id, r.circuit_id AS race_circuit_id FROM c CROSS JOIN r
"""

DRIVER_AGE_RANK_BY_NATIONALITY = r"""
WITH d AS (
    SELECT nullif(nationality, '\N') AS nationality,
        nullif(name.forename, '\N') || ' ' || nullif(name.surname, '\N') AS name, dob
    FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers))
SELECT nationality, name, dob,
    CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM d ORDER BY nationality NULLS FIRST, age_rank
"""

PARTITION_COUNTS = _with("""
SELECT CAST(raceId AS VARCHAR) AS partition_value, count(*)::BIGINT AS row_count
FROM res GROUP BY raceId ORDER BY raceId DESC NULLS LAST
""")

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY file_date, raceId, driverId)::BIGINT AS key_count FROM raw_results)
WHERE key_count > 1
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS value_count, avg({c})::DOUBLE AS mean,
    stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value
FROM raw_results"""
    for c in ("grid", "position", "points", "laps", "milliseconds")
)

BATCH_COUNTS = _with("""
, pit AS (SELECT DISTINCT ON (file_date, raceId, driverId, stop) * FROM raw_pit_stops),
laps AS (SELECT DISTINCT ON (file_date, raceId, driverId, lap) * FROM raw_lap_times),
qual AS (SELECT DISTINCT ON (file_date, qualifyId, raceId) * FROM raw_qualifying),
pit_now AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS mx FROM pit)
    WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL OR file_date = mx),
laps_now AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS mx FROM laps)
    WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL OR file_date = mx),
qual_now AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY qualifyId, raceId) AS mx FROM qual)
    WHERE qualifyId IS NULL OR raceId IS NULL OR file_date = mx)
SELECT 'circuits' AS table_name, file_date, count(*)::BIGINT AS row_count FROM circuits_now GROUP BY file_date
UNION ALL SELECT 'races', file_date, count(*) FROM races_now GROUP BY file_date
UNION ALL SELECT 'constructors', file_date, count(*) FROM constructors_now GROUP BY file_date
UNION ALL SELECT 'drivers', file_date, count(*) FROM drivers_now GROUP BY file_date
UNION ALL SELECT 'results', file_date, count(*) FROM res GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_now GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*) FROM laps_now GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*) FROM qual_now GROUP BY file_date
UNION ALL SELECT 'race_results', file_date, count(*) FROM rr GROUP BY file_date
""")

DRIVER_WINS = r"""
WITH d AS (
    SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name
    FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers))
SELECT d.name, count(*)::BIGINT AS number_of_wins
FROM raw_results r JOIN d ON r.driverId = d.driver_id
WHERE r.position = 1 GROUP BY d.name
"""

BY_JOB = {
    "dominant_drivers_all_time": DOMINANT_DRIVERS_ALL_TIME,
    "dominant_drivers_2011_2020": DOMINANT_DRIVERS_2011_2020,
    "dominant_drivers_2001_2010": DOMINANT_DRIVERS_2001_2010,
    "dominant_teams_all_time": DOMINANT_TEAMS_ALL_TIME,
    "dominant_teams_2011_2020": DOMINANT_TEAMS_2011_2020,
    "dominant_teams_2001_2010": DOMINANT_TEAMS_2001_2010,
    "driver_dominance_rank": DRIVER_DOMINANCE_RANK,
    "team_dominance_rank": TEAM_DOMINANCE_RANK,
    "top_driver_trend": TOP_DRIVER_TREND,
    "top_team_trend": TOP_TEAM_TREND,
    "driver_standings_full": DRIVER_STANDINGS_FULL,
    "constructor_standings_full": CONSTRUCTOR_STANDINGS_FULL,
    "driver_team_standings": DRIVER_TEAM_STANDINGS,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
    "calculated_race_results_full": CALCULATED_RACE_RESULTS_FULL,
    "season_result_summary": SEASON_RESULT_SUMMARY,
    "driver_points_by_season": DRIVER_POINTS_BY_SEASON,
    "driver_season_rank": DRIVER_SEASON_RANK,
    "touched_seasons": TOUCHED_SEASONS,
    "orphan_results": ORPHAN_RESULTS,
    "circuit_races_inner": CIRCUIT_RACES_INNER,
    "circuit_races_left": CIRCUIT_RACES_LEFT,
    "circuit_races_right": CIRCUIT_RACES_RIGHT,
    "circuit_races_full": CIRCUIT_RACES_FULL,
    "circuits_with_races": CIRCUITS_WITH_RACES,
    "circuit_race_cross": CIRCUIT_RACE_CROSS,
    "driver_age_rank_by_nationality": DRIVER_AGE_RANK_BY_NATIONALITY,
    "partition_counts": PARTITION_COUNTS,
    "duplicate_keys": DUPLICATE_KEYS,
    "column_profile": COLUMN_PROFILE,
    "batch_counts": BATCH_COUNTS,
    "driver_wins": DRIVER_WINS,
}


# ---- history of the processed results table ---------------------------------------

_RESULT_COLUMNS = r"""resultId AS result_id, raceId AS race_id, driverId AS driver_id,
    constructorId AS constructor_id, number, grid, position, nullif(positionText, '\N') AS position_text,
    positionOrder AS position_order, points, laps, nullif(time, '\N') AS time, milliseconds,
    fastestLap AS fastest_lap, rank, nullif(fastestLapTime, '\N') AS fastest_lap_time,
    fastestLapSpeed AS fastest_lap_speed, 'racing_feed' AS data_source, file_date"""

_RESULT_NAMES = ("result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, "
                 "position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, "
                 "fastest_lap_speed, data_source, file_date")

_HISTORY = _with(f"""
, numbered AS (
    SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) AS INTEGER) AS version
    FROM (SELECT DISTINCT file_date FROM raw_results)),
versions AS (
    SELECT 0 AS version, CAST(min(file_date) AS TIMESTAMP) AS committed_at, 'CREATE' AS operation FROM numbered
    UNION ALL SELECT version, CAST(file_date AS TIMESTAMP), 'MERGE' FROM numbered),
written AS (
    SELECT {_RESULT_COLUMNS}, n.version FROM res_batch JOIN numbered n USING (file_date)),
hist AS (
    SELECT {_RESULT_NAMES}, version AS valid_from,
        CAST(CASE WHEN result_id IS NULL OR race_id IS NULL THEN NULL ELSE
            min(version) OVER (PARTITION BY result_id, race_id ORDER BY version
                RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END AS INTEGER) AS valid_to
    FROM written)
""")

RESULTS_HISTORY = _HISTORY + "SELECT * FROM hist"

RESULTS_CHANGE_HISTORY = _HISTORY + """
SELECT v.version, v.committed_at, v.operation,
    (SELECT count(*) FROM hist h WHERE h.valid_from = v.version)::BIGINT AS rows_added,
    (SELECT count(*) FROM hist h WHERE h.valid_to = v.version)::BIGINT AS rows_removed
FROM versions v ORDER BY v.version
"""


def _as_of(version_sql: str) -> str:
    return _HISTORY + f"""
SELECT {_RESULT_NAMES} FROM hist
WHERE valid_from <= ({version_sql}) AND (valid_to IS NULL OR valid_to > ({version_sql}))
"""


RESULTS_AS_OF_VERSION = _as_of("1")
RESULTS_AS_OF_TIMESTAMP = _as_of(
    "SELECT max(version) FROM versions WHERE committed_at <= TIMESTAMP '2021-04-20 00:00:00'")
RESTORE_DELETED_RESULTS = _as_of("SELECT max(version) FROM versions")

EXPIRE_RESULTS_HISTORY = _HISTORY + """
SELECT * FROM hist WHERE valid_to IS NULL OR valid_to NOT IN (
    SELECT version FROM versions
    WHERE committed_at < (SELECT max(committed_at) FROM versions) - INTERVAL 168 HOUR)
"""

ADOPT_RESULTS_HISTORY = _with(f"""
, written AS (SELECT {_RESULT_COLUMNS} FROM res_batch),
kept AS (SELECT * EXCLUDE (mx) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY race_id) AS mx FROM written) WHERE file_date = mx)
SELECT {_RESULT_NAMES}, 0 AS valid_from, CAST(NULL AS INTEGER) AS valid_to FROM kept
""")


# ---- load reports -------------------------------------------------------------------

def _standings_ctes(prefix: str, key: str) -> str:
    return f"""
, {prefix}_rrv AS (
    SELECT *, min(file_date) OVER (PARTITION BY driver_id, race_id
        ORDER BY CAST(file_date AS DATE) - DATE '1970-01-01'
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS until
    FROM rr_batch),
{prefix}_touch AS (SELECT DISTINCT race_year AS t_year, file_date AS t_at FROM rr_batch),
{prefix}_valid AS (
    SELECT t.t_at, v.* FROM {prefix}_rrv v JOIN {prefix}_touch t
    ON coalesce(v.race_year, -2147483648) = coalesce(t.t_year, -2147483648) AND v.file_date <= t.t_at
        AND (v.until IS NULL OR v.until > t.t_at)),
{prefix}_agg AS (
    SELECT t_at, race_year, {key}, sum(points)::DOUBLE AS total_points,
        count(*) FILTER (WHERE position = 1)::BIGINT AS wins
    FROM {prefix}_valid GROUP BY ALL),
{prefix}_latest AS (
    SELECT *, max(t_at) OVER (PARTITION BY race_year, {key}) AS mx FROM {prefix}_agg),
{prefix} AS (SELECT * FROM {prefix}_latest WHERE t_at = mx)
"""


_FACTS_NOW = """
, pit AS (SELECT DISTINCT ON (file_date, raceId, driverId, stop) * FROM raw_pit_stops),
laps AS (SELECT DISTINCT ON (file_date, raceId, driverId, lap) * FROM raw_lap_times),
qual AS (SELECT DISTINCT ON (file_date, qualifyId, raceId) * FROM raw_qualifying),
pit_now AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS mx FROM pit)
    WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL OR file_date = mx),
laps_now AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS mx FROM laps)
    WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL OR file_date = mx),
qual_now AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY qualifyId, raceId) AS mx FROM qual)
    WHERE qualifyId IS NULL OR raceId IS NULL OR file_date = mx)
"""

SEASON_COUNTS = _with(
    _standings_ctes("ds", "driver_name, driver_nationality")
    + _standings_ctes("cs", "team")
    + """
SELECT 'driver_standings' AS table_name, race_year, count(*)::BIGINT AS row_count FROM ds GROUP BY race_year
UNION ALL SELECT 'constructor_standings', race_year, count(*) FROM cs GROUP BY race_year
UNION ALL SELECT 'calculated_race_results', race_year, count(*) FROM calc GROUP BY race_year
""")

_LAST_DATE = """(SELECT max(d) FROM (
    SELECT max(file_date) AS d FROM raw_circuits UNION ALL SELECT max(file_date) FROM raw_races
    UNION ALL SELECT max(file_date) FROM raw_constructors UNION ALL SELECT max(file_date) FROM raw_drivers
    UNION ALL SELECT max(file_date) FROM raw_results UNION ALL SELECT max(file_date) FROM raw_pit_stops
    UNION ALL SELECT max(file_date) FROM raw_lap_times UNION ALL SELECT max(file_date) FROM raw_qualifying))"""

TABLE_COUNTS_AFTER_ALL_BATCHES = _with(
    _FACTS_NOW
    + _standings_ctes("ds", "driver_name, driver_nationality")
    + _standings_ctes("cs", "team")
    + f"""
SELECT 'circuits' AS table_name, count(*)::BIGINT AS total_rows,
    count(*) FILTER (WHERE file_date = {_LAST_DATE})::BIGINT AS batch_rows FROM circuits_now
UNION ALL SELECT 'races', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM races_now
UNION ALL SELECT 'constructors', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM constructors_now
UNION ALL SELECT 'drivers', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM drivers_now
UNION ALL SELECT 'results', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM res
UNION ALL SELECT 'pit_stops', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM pit_now
UNION ALL SELECT 'lap_times', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM laps_now
UNION ALL SELECT 'qualifying', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM qual_now
UNION ALL SELECT 'race_results', count(*), count(*) FILTER (WHERE file_date = {_LAST_DATE}) FROM rr
UNION ALL SELECT 'calculated_race_results', count(*), NULL FROM calc
UNION ALL SELECT 'driver_standings', count(*), NULL FROM ds
UNION ALL SELECT 'constructor_standings', count(*), NULL FROM cs
""")

PROCESSED_TABLE_COUNTS = _with(_FACTS_NOW + """
SELECT 'circuits' AS table_name, count(*)::BIGINT AS row_count FROM circuits_now
UNION ALL SELECT 'races', count(*) FROM races_now
UNION ALL SELECT 'constructors', count(*) FROM constructors_now
UNION ALL SELECT 'drivers', count(*) FROM drivers_now
UNION ALL SELECT 'results', count(*) FROM res
UNION ALL SELECT 'pit_stops', count(*) FROM pit_now
UNION ALL SELECT 'lap_times', count(*) FROM laps_now
UNION ALL SELECT 'qualifying', count(*) FROM qual_now
""")

RAW_TABLE_COUNTS = """
SELECT 'circuits' AS table_name, count(*)::BIGINT AS row_count FROM raw_circuits
UNION ALL SELECT 'races', count(*) FROM raw_races
UNION ALL SELECT 'constructors', count(*) FROM raw_constructors
UNION ALL SELECT 'drivers', count(*) FROM raw_drivers
UNION ALL SELECT 'results', count(*) FROM raw_results
UNION ALL SELECT 'pit_stops', count(*) FROM raw_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM raw_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM raw_qualifying
"""

RAW_ROWS_PER_BATCH = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_date, count(*)::BIGINT AS row_count FROM {t} GROUP BY file_date"
    for t in ("raw_circuits", "raw_races", "raw_constructors", "raw_drivers", "raw_results",
              "raw_pit_stops", "raw_lap_times", "raw_qualifying")
)

_PRESENT = """
WITH weekly AS (
    SELECT strftime(d, '%Y-%m-%d') AS file_date
    FROM generate_series(DATE '2021-03-21', DATE '2021-06-27', INTERVAL 7 DAY) AS t(d)),
present AS (
    SELECT file_date FROM raw_circuits UNION SELECT file_date FROM raw_races
    UNION SELECT file_date FROM raw_constructors UNION SELECT file_date FROM raw_drivers
    UNION SELECT file_date FROM raw_results UNION SELECT file_date FROM raw_pit_stops
    UNION SELECT file_date FROM raw_lap_times UNION SELECT file_date FROM raw_qualifying),
flags AS (SELECT file_date, file_date IN (SELECT file_date FROM present) AS loaded FROM weekly)
"""

LOAD_IF_PRESENT = _PRESENT + "SELECT file_date, loaded FROM flags"

BACKFILL = _PRESENT + """
SELECT file_date, CASE WHEN loaded THEN 'loaded' ELSE 'missing' END AS status,
    CASE WHEN loaded THEN CAST(row_number() OVER (PARTITION BY loaded ORDER BY file_date) AS INTEGER) END
        AS applied_order
FROM flags
"""

BY_JOB.update({
    "results_history": RESULTS_HISTORY,
    "results_change_history": RESULTS_CHANGE_HISTORY,
    "results_as_of_version": RESULTS_AS_OF_VERSION,
    "results_as_of_timestamp": RESULTS_AS_OF_TIMESTAMP,
    "restore_deleted_results": RESTORE_DELETED_RESULTS,
    "expire_results_history": EXPIRE_RESULTS_HISTORY,
    "adopt_results_history": ADOPT_RESULTS_HISTORY,
    "season_counts": SEASON_COUNTS,
    "full_load": TABLE_COUNTS_AFTER_ALL_BATCHES,
    "load_batch": TABLE_COUNTS_AFTER_ALL_BATCHES,
    "register_processed_tables": PROCESSED_TABLE_COUNTS,
    "raw_external_tables": RAW_TABLE_COUNTS,
    "stream_batch_counts": RAW_ROWS_PER_BATCH,
    "load_if_present": LOAD_IF_PRESENT,
    "backfill": BACKFILL,
})

LATE_BATCH_MERGE = _with("""
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points FROM calc
""")

POINTS_ROLLUP = _with("""
SELECT CASE grouping(race_year, team, driver_id) WHEN 0 THEN 'driver' WHEN 1 THEN 'team' WHEN 3 THEN 'season' ELSE 'all' END AS level,
    race_year, team, driver_id, sum(points::DOUBLE) AS total_points,
    count(*) FILTER (WHERE position = 1)::BIGINT AS wins, count(DISTINCT race_id)::BIGINT AS races
FROM rr GROUP BY ROLLUP (race_year, team, driver_id)
""")

CHAMPIONS_BY_SCORING = _with("""
, seasons AS (SELECT raceId AS race_id, min(year) AS race_year FROM races_now GROUP BY raceId),
best AS (SELECT raceId AS race_id, driverId AS driver_id, min(position) AS position
    FROM res WHERE driverId IS NOT NULL GROUP BY ALL),
scorings(scoring, worth) AS (VALUES
    ('1950', [8, 6, 4, 3, 2]), ('1961', [9, 6, 4, 3, 2, 1]), ('1991', [10, 6, 4, 3, 2, 1]),
    ('2003', [10, 8, 6, 5, 4, 3, 2, 1]), ('2010', [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]),
    ('calculated', [10, 9, 8, 7, 6, 5, 4, 3, 2, 1])),
totals AS (
    SELECT race_year, scoring, driver_id, sum(coalesce(worth[position], 0))::BIGINT AS total_points,
        count(*) FILTER (WHERE position = 1)::BIGINT AS wins
    FROM best JOIN seasons USING (race_id), scorings WHERE race_year IS NOT NULL GROUP BY ALL),
champions AS (
    SELECT * FROM totals
    QUALIFY rank() OVER (PARTITION BY race_year, scoring ORDER BY total_points DESC, wins DESC) = 1)
SELECT *, count(*) OVER (PARTITION BY race_year, driver_id) = 6 AS always_champion FROM champions
""")

POSITIONS_LOST_IN_PITS = """
WITH laps AS (
    SELECT * FROM raw_lap_times WHERE driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC, milliseconds) = 1),
crossings AS (
    SELECT a.raceId, a.driverId, a.lap, sum(b.milliseconds)::BIGINT AS crossed
    FROM laps a JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap BETWEEN 1 AND a.lap
    GROUP BY ALL HAVING count(*) = a.lap),
single_stops AS (
    SELECT * FROM raw_pit_stops
    WHERE driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL AND stop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC, milliseconds, lap) = 1),
stops AS (SELECT raceId, driverId, lap, sum(milliseconds)::BIGINT AS stop_ms FROM single_stops GROUP BY ALL),
field AS (SELECT *, crossed + coalesce(stop_ms, 0) AS gone FROM crossings LEFT JOIN stops USING (raceId, driverId, lap)),
placed AS (
    SELECT f.*,
        (SELECT 1 + count(*) FROM field o WHERE o.raceId = f.raceId AND o.lap = f.lap AND o.crossed < f.crossed) AS before,
        (SELECT 1 + count(*) FROM field o WHERE o.raceId = f.raceId AND o.lap = f.lap AND o.gone < f.gone) AS after,
        (SELECT max(o.crossed) FROM crossings o
            WHERE o.raceId = f.raceId AND o.driverId <> f.driverId AND o.crossed <= f.gone) AS ahead
    FROM field f WHERE stop_ms IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, lap, stop_ms, before AS position_before, after AS position_after,
    after - before AS positions_lost, gone - ahead AS gap_ahead_ms
FROM placed
"""

MALFORMED_ROWS = r"""
WITH parts AS (
    SELECT *, regexp_full_match(text, '([^,"]*|"[^"]*")(,([^,"]*|"[^"]*"))*', 's') AS sound,
        list_transform(regexp_extract_all(',' || text, ',("[^"]*"|[^,"]*)', 1), lambda x: trim(x, '"')) AS f
    FROM raw_lap_lines),
checked AS (
    SELECT *, len(list_filter([f[1], f[2]], lambda x: x NOT IN ('', '\N') AND
            (NOT regexp_full_match(x, '[+-]?[0-9]+') OR try_cast(x AS BIGINT) IS NULL)))
        + len(list_filter([f[3], f[4], f[6]], lambda x: x NOT IN ('', '\N') AND
            (NOT regexp_full_match(x, '[+-]?[0-9]+') OR try_cast(x AS INTEGER) IS NULL))) AS bad
    FROM parts),
reasons AS (
    SELECT *, CASE WHEN NOT sound THEN 'quotes' WHEN len(f) <> 6 THEN 'fields' WHEN bad > 0 THEN 'number' END AS reason FROM checked)
SELECT lineId AS line_id, file, line, text, file_date, reason FROM reasons WHERE reason IS NOT NULL
"""

DRIVERS_BY_SPAN = """
WITH seasons AS (SELECT raceId, min(year) AS race_year FROM raw_races GROUP BY raceId HAVING min(year) IS NOT NULL),
starts AS (SELECT DISTINCT race_year, driverId FROM raw_results JOIN seasons USING (raceId) WHERE driverId IS NOT NULL),
years AS (SELECT DISTINCT race_year FROM starts)
SELECT a.race_year AS first_year, b.race_year AS last_year, count(DISTINCT driverId)::DOUBLE AS estimated_drivers
FROM years a JOIN years b ON a.race_year <= b.race_year JOIN starts s ON s.race_year BETWEEN a.race_year AND b.race_year
GROUP BY ALL
"""

MISSING_LAPS = """
WITH covered AS (SELECT raceId FROM raw_races GROUP BY raceId HAVING min(year) >= 1996),
due AS (SELECT raceId, min(file_date) AS due_date FROM raw_results JOIN covered USING (raceId) GROUP BY raceId),
expected AS (
    SELECT r.raceId, r.driverId, due_date, max(laps) AS expected_laps
    FROM raw_results r JOIN due d ON r.raceId = d.raceId AND r.file_date = d.due_date
    WHERE driverId IS NOT NULL GROUP BY ALL HAVING max(laps) > 0),
came AS (SELECT raceId, driverId, lap, min(file_date) AS came FROM raw_lap_times GROUP BY ALL),
counted AS (
    SELECT e.raceId, e.driverId, due_date, expected_laps,
        count(*) FILTER (WHERE came <= due_date)::INTEGER AS on_time,
        count(*) FILTER (WHERE came > due_date AND came::DATE <= due_date::DATE + 7)::INTEGER AS late
    FROM expected e LEFT JOIN came c ON c.raceId = e.raceId AND c.driverId = e.driverId AND c.lap BETWEEN 1 AND expected_laps
    GROUP BY ALL)
SELECT raceId AS race_id, driverId AS driver_id, due_date, expected_laps, on_time AS on_time_laps, late AS late_laps,
    expected_laps - on_time - late AS missing_laps
FROM counted
"""

BY_JOB.update({
    "stream_missing_laps": MISSING_LAPS,
    "late_batch_merge": LATE_BATCH_MERGE,
    "points_rollup": POINTS_ROLLUP,
    "champions_by_scoring": CHAMPIONS_BY_SCORING,
    "positions_lost_in_pits": POSITIONS_LOST_IN_PITS,
    "malformed_rows": MALFORMED_ROWS,
})
