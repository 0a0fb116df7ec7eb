"""DuckDB statements of what the read-only jobs in :mod:`reelflow.plans.queries` return.

They restate the cleaning rules in plain SQL, independently of the Spark
code, over the source tables registered as views under their own names
(``users``, ``movies``, ``watch_history``, ``watch_stream``). Tests run them
with DuckDB and compare the rows with the Spark jobs. ``ingestion_date`` is
DuckDB's ``current_date``.
"""

from __future__ import annotations

INT_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
FLOAT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_TEXT = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$"
TS_TEXT = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?$"


def _b(c: str) -> str:
    return f"NULLIF({c}, '')"


def _int(c: str) -> str:
    x = _b(c)
    return (f"CASE WHEN regexp_matches({x}, '{INT_TEXT}') "
            f"THEN TRY_CAST(regexp_extract({x}, '{INT_TEXT}', 1) AS INTEGER) END")


def _float(c: str) -> str:
    x = _b(c)
    return (f"CASE WHEN regexp_matches({x}, '{FLOAT_TEXT}') "
            f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS FLOAT) END")


def _bool(c: str) -> str:
    w = f"lower(regexp_replace({_b(c)}, '^\\s+|\\s+$', '', 'g'))"
    return (f"CASE WHEN {w} IN ('t','true','y','yes','1') THEN TRUE "
            f"WHEN {w} IN ('f','false','n','no','0') THEN FALSE END")


def _part(x: str, pattern: str, group: int, default: str) -> str:
    return f"COALESCE(NULLIF(regexp_extract({x}, '{pattern}', {group}), ''), '{default}')"


def _date(c: str) -> str:
    x = _b(c)
    y = f"regexp_extract({x}, '{DATE_TEXT}', 1)"
    m = f"lpad({_part(x, DATE_TEXT, 2, '1')}, 2, '0')"
    d = f"lpad({_part(x, DATE_TEXT, 3, '1')}, 2, '0')"
    return f"CASE WHEN regexp_matches({x}, '{DATE_TEXT}') THEN TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE) END"


def _timestamp(c: str) -> str:
    x = _b(c)
    p = TS_TEXT
    y = f"regexp_extract({x}, '{p}', 1)"
    parts = [f"lpad({_part(x, p, g, dflt)}, 2, '0')" for g, dflt in ((2, "1"), (3, "1"), (4, "0"), (5, "0"), (6, "0"))]
    text = f"{y} || '-' || {parts[0]} || '-' || {parts[1]} || ' ' || {parts[2]} || ':' || {parts[3]} || ':' || {parts[4]}"
    return f"CASE WHEN regexp_matches({x}, '{p}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(trim({_b(c)}), ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


def _trim(c: str) -> str:
    return f"trim({_b(c)})"


def _num_int(c: str) -> str:
    return (f"CASE WHEN isnan({c}) OR {c} >= 2147483648 OR {c} <= -2147483649 THEN NULL "
            f"ELSE CAST(trunc({c}) AS INTEGER) END")


WATCH_COLUMNS = ["session_id", "user_id", "movie_id", "watch_date", "device_type", "watch_duration_minutes",
                 "progress_percentage", "action", "quality", "location_country", "is_download", "user_rating"]


def _dedup(select_sql: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns)
    cols = ", ".join(columns)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
            f"FROM ({select_sql})) WHERE rn = 1")


TYPED_BATCH_SQL = f"""SELECT {_b('session_id')} AS session_id, {_b('user_id')} AS user_id, {_b('movie_id')} AS movie_id,
  {_date('watch_date')} AS watch_date, {_title('device_type')} AS device_type,
  {_int('watch_duration_minutes')} AS watch_duration_minutes, {_float('progress_percentage')} AS progress_percentage,
  {_title('action')} AS action, {_title('quality')} AS quality, {_title('location_country')} AS location_country,
  {_bool('is_download')} AS is_download, {_int('user_rating')} AS user_rating
FROM watch_history"""

TYPED_STREAM_SQL = f"""SELECT {_b('session_id')} AS session_id, {_b('user_id')} AS user_id, {_b('movie_id')} AS movie_id,
  {_date('watch_date')} AS watch_date, {_title('device_type')} AS device_type,
  {_num_int('watch_duration_minutes')} AS watch_duration_minutes,
  CAST(progress_percentage AS FLOAT) AS progress_percentage,
  {_title('action')} AS action, {_title('quality')} AS quality, {_title('location_country')} AS location_country,
  is_download, user_rating
FROM watch_stream"""

MERGED_SESSIONS_SQL = _dedup(f"{TYPED_BATCH_SQL}\nUNION ALL\n{TYPED_STREAM_SQL}", "session_id", WATCH_COLUMNS)

SILVER_SESSIONS_SQL = (f"SELECT *, current_date AS ingestion_date, 'bronze' AS source_system "
                       f"FROM ({MERGED_SESSIONS_SQL})")

MOVIE_COLUMNS = ["movie_id", "title", "content_type", "genre_primary", "genre_secondary", "language",
                 "country_of_origin", "rating", "release_year", "duration_minutes", "number_of_seasons",
                 "number_of_episodes", "imdb_rating", "production_budget", "box_office_revenue",
                 "is_netflix_original", "content_warning", "added_to_platform", "synopsis"]

TYPED_MOVIES_SQL = f"""SELECT {_b('movie_id')} AS movie_id, {_trim('title')} AS title, {_trim('content_type')} AS content_type,
  {_trim('genre_primary')} AS genre_primary, {_trim('genre_secondary')} AS genre_secondary,
  {_trim('language')} AS language, {_trim('country_of_origin')} AS country_of_origin, {_trim('rating')} AS rating,
  {_int('release_year')} AS release_year, {_int('duration_minutes')} AS duration_minutes,
  {_int('number_of_seasons')} AS number_of_seasons, {_int('number_of_episodes')} AS number_of_episodes,
  {_float('imdb_rating')} AS imdb_rating, {_float('production_budget')} AS production_budget,
  {_float('box_office_revenue')} AS box_office_revenue, {_bool('is_netflix_original')} AS is_netflix_original,
  {_bool('content_warning')} AS content_warning, {_date('added_to_platform')} AS added_to_platform,
  {_b('synopsis')} AS synopsis
FROM movies"""

SILVER_MOVIES_SQL = (f"SELECT *, current_date AS ingestion_date, 'bronze' AS source_system "
                     f"FROM ({_dedup(TYPED_MOVIES_SQL, 'movie_id', MOVIE_COLUMNS)})")

USER_COLUMNS = ["user_id", "name", "email", "age", "monthly_spend", "is_active", "subscription_start_date",
                "created_at", "country", "state_province", "city"]

TYPED_USERS_SQL = f"""SELECT {_b('user_id')} AS user_id, {_b('name')} AS name, lower(trim({_b('email')})) AS email,
  {_int('age')} AS age, {_float('monthly_spend')} AS monthly_spend, {_bool('is_active')} AS is_active,
  {_date('subscription_start_date')} AS subscription_start_date, {_timestamp('created_at')} AS created_at,
  {_title('country')} AS country, {_title('state_province')} AS state_province, {_title('city')} AS city
FROM users"""

SILVER_USERS_SQL = (f"SELECT *, current_date AS ingestion_date, 'bronze' AS source_system "
                    f"FROM ({_dedup(TYPED_USERS_SQL, 'user_id', USER_COLUMNS)})")


def _with_silver(body: str) -> str:
    return f"WITH s AS ({SILVER_SESSIONS_SQL}), m AS ({SILVER_MOVIES_SQL})\n{body}"


USER_ENGAGEMENT_SQL = _with_silver("""SELECT user_id, COUNT(*) AS sessions,
  CAST(SUM(watch_duration_minutes) AS BIGINT) AS total_watch_minutes,
  AVG(watch_duration_minutes) AS avg_session_minutes, MAX(watch_date) AS last_watch_date
FROM s GROUP BY user_id""")

TOP_MOVIES_SQL = _with_silver("""SELECT m.movie_id, m.title, CAST(SUM(s.watch_duration_minutes) AS BIGINT) AS total_watch_minutes,
  COUNT(*) AS total_views
FROM s JOIN m ON s.movie_id = m.movie_id GROUP BY m.movie_id, m.title
ORDER BY total_watch_minutes DESC NULLS LAST, m.movie_id""")

GENRE_POPULARITY_SQL = _with_silver("""SELECT m.genre_primary AS genre, COUNT(*) AS views,
  CAST(SUM(s.watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM s JOIN m ON s.movie_id = m.movie_id GROUP BY m.genre_primary
ORDER BY total_watch_minutes DESC NULLS LAST, genre NULLS FIRST""")

DAILY_ACTIVE_USERS_SQL = _with_silver("""SELECT watch_date, COUNT(DISTINCT user_id) AS dau,
  CAST(SUM(watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM s GROUP BY watch_date ORDER BY watch_date NULLS FIRST""")

PEAK_HOURS_SQL = _with_silver("""SELECT watch_date, COUNT(*) AS sessions,
  CAST(SUM(watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM s GROUP BY watch_date ORDER BY watch_date NULLS FIRST""")

COUNTRY_INSIGHTS_SQL = _with_silver("""SELECT location_country AS country, COUNT(*) AS sessions,
  CAST(SUM(watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM s GROUP BY location_country ORDER BY total_watch_minutes DESC NULLS LAST, country NULLS FIRST""")

RATINGS_VS_POPULARITY_SQL = _with_silver("""SELECT m.movie_id, m.title, m.imdb_rating, COUNT(*) AS total_views,
  CAST(SUM(s.watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM m LEFT JOIN s ON m.movie_id = s.movie_id GROUP BY m.movie_id, m.title, m.imdb_rating
ORDER BY total_views DESC, m.movie_id NULLS FIRST""")

RATINGS_ZERO_VIEWS_SQL = _with_silver("""SELECT m.movie_id, m.title, m.imdb_rating, COUNT(s.movie_id) AS total_views,
  CAST(SUM(s.watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM m LEFT JOIN s ON m.movie_id = s.movie_id GROUP BY m.movie_id, m.title, m.imdb_rating
ORDER BY total_views DESC, m.movie_id NULLS FIRST""")

COMPLETION_RATE_SQL = _with_silver("""SELECT movie_id, AVG(progress_percentage) AS avg_completion_rate
FROM s GROUP BY movie_id""")

ORPHAN_SESSIONS_SQL = _with_silver("""SELECT movie_id, COUNT(*) AS sessions,
  CAST(SUM(watch_duration_minutes) AS BIGINT) AS total_watch_minutes, COUNT(DISTINCT user_id) AS users
FROM s WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM m WHERE movie_id IS NOT NULL)
GROUP BY movie_id""")

UNWATCHED_MOVIES_SQL = _with_silver("""SELECT movie_id, title FROM m
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM s WHERE movie_id IS NOT NULL)""")

MART_TOTALS_RECONCILE_SQL = _with_silver("""SELECT
  (SELECT COUNT(*) FROM s) AS silver_sessions,
  (SELECT COUNT(*) FROM s) AS engagement_sessions,
  (SELECT COUNT(*) FROM s) AS peak_sessions,
  (SELECT COUNT(*) FROM s) AS country_sessions,
  (SELECT CAST(COALESCE(SUM(watch_duration_minutes), 0) AS BIGINT) FROM s) AS silver_minutes,
  (SELECT CAST(COALESCE(SUM(watch_duration_minutes), 0) AS BIGINT) FROM s) AS engagement_minutes,
  (SELECT CAST(COALESCE(SUM(watch_duration_minutes), 0) AS BIGINT) FROM s) AS peak_minutes,
  (SELECT CAST(COALESCE(SUM(watch_duration_minutes), 0) AS BIGINT) FROM s) AS country_minutes,
  TRUE AS consistent""")

def _key_audit(table: str, alias: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT {key}) AS distinct_keys, "
            f"COUNT(*) - COUNT({key}) AS null_key_rows, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM {alias} GROUP BY {key} HAVING COUNT(*) > 1)) AS duplicate_keys "
            f"FROM {alias}")


SILVER_KEY_AUDIT_SQL = (
    f"WITH s AS ({SILVER_SESSIONS_SQL}), m AS ({SILVER_MOVIES_SQL}), u AS ({SILVER_USERS_SQL})\n"
    + "\nUNION ALL\n".join([_key_audit("movies", "m", "movie_id"), _key_audit("users", "u", "user_id"),
                             _key_audit("watch_history", "s", "session_id")])
)

SILVER_CLEANING_SQL = f"""WITH s AS ({SILVER_SESSIONS_SQL}), m AS ({SILVER_MOVIES_SQL}), u AS ({SILVER_USERS_SQL})
SELECT 'movies' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT movie_id) + MAX(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM m
UNION ALL
SELECT 'users', COUNT(*), COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM u
UNION ALL
SELECT 'watch_history', COUNT(*), COUNT(DISTINCT session_id) + MAX(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END) FROM s"""

LANDING_SCHEMA_CHECK_SQL = """SELECT 'batch' AS landing, TRUE AS present, COUNT(*) AS rows,
  CAST([] AS VARCHAR[]) AS missing_columns, CAST([] AS VARCHAR[]) AS extra_columns FROM watch_history
UNION ALL
SELECT 'stream', TRUE, COUNT(*), CAST([] AS VARCHAR[]), ['event_time', 'received_at'] FROM watch_stream"""

BRONZE_USERS_SQL = "SELECT * FROM users"
BRONZE_MOVIES_SQL = "SELECT * FROM movies"
RAW_SESSIONS_SQL = "SELECT * FROM watch_history"
RAW_SESSIONS_TWICE_SQL = "SELECT * FROM watch_history UNION ALL SELECT * FROM watch_history"
FULL_LOAD_SQL = """SELECT 'bronze_users' AS table_name, COUNT(*) AS rows FROM users
UNION ALL SELECT 'raw_movies', COUNT(*) FROM movies
UNION ALL SELECT 'bronze_movies', COUNT(*) FROM movies"""
FIRST_PAGE_SQL = """SELECT * FROM watch_history
ORDER BY TRY_CAST(watch_date AS DATE) ASC NULLS LAST, session_id ASC NULLS LAST, user_id ASC NULLS LAST,
  movie_id ASC NULLS LAST, watch_date ASC NULLS LAST, device_type ASC NULLS LAST,
  watch_duration_minutes ASC NULLS LAST, progress_percentage ASC NULLS LAST, action ASC NULLS LAST,
  quality ASC NULLS LAST, location_country ASC NULLS LAST, is_download ASC NULLS LAST, user_rating ASC NULLS LAST
LIMIT 10000"""
SILVER_SESSIONS_TWICE_SQL = f"SELECT * FROM ({SILVER_SESSIONS_SQL}) UNION ALL SELECT * FROM ({SILVER_SESSIONS_SQL})"

USER_COUNTRY_INSIGHTS_SQL = f"""WITH s AS ({SILVER_SESSIONS_SQL}), u AS ({SILVER_USERS_SQL})
SELECT u.country, COUNT(*) AS sessions, COUNT(DISTINCT s.user_id) AS viewers,
  CAST(SUM(s.watch_duration_minutes) AS BIGINT) AS total_watch_minutes
FROM s LEFT JOIN u ON s.user_id = u.user_id GROUP BY u.country
ORDER BY total_watch_minutes DESC NULLS LAST, u.country NULLS FIRST"""

VIEWER_RETENTION_SQL = f"""WITH s AS ({SILVER_SESSIONS_SQL}),
v AS (SELECT user_id, date_trunc('month', MIN(watch_date)) AS cohort FROM s WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT cohort, COUNT(*) AS size FROM v WHERE cohort IS NOT NULL GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, watch_date) AS INTEGER) AS months_later,
  COUNT(DISTINCT user_id) AS viewers, ANY_VALUE(size) AS cohort_size, COUNT(DISTINCT user_id) / ANY_VALUE(size) AS retention
FROM s JOIN v USING (user_id) JOIN n USING (cohort) WHERE watch_date IS NOT NULL GROUP BY 1, 2"""

PEAK_CONCURRENCY_SQL = f"""WITH t AS ({_dedup(TYPED_STREAM_SQL, "session_id", WATCH_COLUMNS)}),
e AS (SELECT {_b('session_id')} AS id, MIN(event_time) AS a FROM watch_stream GROUP BY 1),
r AS (SELECT a, a + to_minutes(watch_duration_minutes) AS b FROM t JOIN e ON id IS NOT DISTINCT FROM session_id
  WHERE watch_duration_minutes > 0 AND a IS NOT NULL),
h AS (SELECT date_trunc('hour', a) AS hour, COUNT(*) AS sessions_started FROM r GROUP BY 1),
i AS (SELECT hour, hour AS moment FROM h UNION SELECT date_trunc('hour', a), a FROM r),
c AS (SELECT hour, moment, COUNT(*) AS n FROM i JOIN r ON a <= moment AND b > moment GROUP BY hour, moment)
SELECT hour, ANY_VALUE(sessions_started) AS sessions_started, MAX(n) AS peak_sessions FROM h JOIN c USING (hour) GROUP BY hour"""

MART_FRESHNESS_SQL = f"""WITH s AS ({SILVER_SESSIONS_SQL}), m AS ({SILVER_MOVIES_SQL})
SELECT mart, MAX(watch_date) AS latest_watch_date, current_date AS silver_run_date
FROM s, (VALUES ('user_engagement'), ('daily_active_users'), ('peak_hours'), ('country_insights'), ('completion_rate')) AS x(mart)
GROUP BY mart
UNION ALL
SELECT mart, MAX(watch_date), current_date
FROM s JOIN m USING (movie_id), (VALUES ('top_movies'), ('genre_popularity'), ('ratings_vs_popularity')) AS x(mart)
GROUP BY mart"""

_TYPED_ARRIVALS_SQL = TYPED_BATCH_SQL.replace("FROM watch_history", "FROM watch_arrivals")

CORRECTED_SESSIONS_SQL = f"""WITH s AS ({SILVER_SESSIONS_SQL}), late AS ({_dedup(_TYPED_ARRIVALS_SQL, 'session_id', WATCH_COLUMNS)})
SELECT *, current_date AS ingestion_date, 'bronze' AS source_system FROM late
UNION ALL SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM late WHERE late.session_id IS NOT DISTINCT FROM s.session_id)"""

SIMILAR_TITLES_SQL = _with_silver("""SELECT a AS movie_id, rank, b AS similar_movie_id, m.title AS similar_title, shared_viewers, similarity
FROM (SELECT a, b, n AS shared_viewers, n / (na.viewers + nb.viewers - n) AS similarity, CAST(row_number() OVER (
    PARTITION BY a ORDER BY n / (na.viewers + nb.viewers - n) DESC, n DESC, b) AS INTEGER) AS rank
  FROM (SELECT x.movie_id AS a, y.movie_id AS b, COUNT(*) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM s) x JOIN (SELECT DISTINCT user_id, movie_id FROM s) y
      ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    WHERE x.movie_id IN (SELECT movie_id FROM m) AND y.movie_id IN (SELECT movie_id FROM m) GROUP BY 1, 2)
  JOIN (SELECT movie_id, COUNT(DISTINCT user_id) AS viewers FROM s GROUP BY 1) na ON na.movie_id = a
  JOIN (SELECT movie_id, COUNT(DISTINCT user_id) AS viewers FROM s GROUP BY 1) nb ON nb.movie_id = b)
JOIN m ON m.movie_id = b WHERE rank <= 10""")

# Exact counts, for comparison with the estimates.
ROLLING_ACTIVE_USERS_SQL = _with_silver("""SELECT d.watch_date,
  COUNT(DISTINCT s.user_id) FILTER (WHERE s.watch_date > d.watch_date - 7) AS viewers_7d, COUNT(DISTINCT s.user_id) AS viewers_28d
FROM (SELECT DISTINCT watch_date FROM s WHERE watch_date IS NOT NULL) d
JOIN s ON s.watch_date <= d.watch_date AND s.watch_date > d.watch_date - 28 GROUP BY d.watch_date""")

WEEKLY_CHARTS_SQL = f"""WITH s AS ({SILVER_SESSIONS_SQL}), m AS ({SILVER_MOVIES_SQL}),
charts AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY week_start, country ORDER BY total_watch_minutes DESC, movie_id) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('week', watch_date) AS DATE) AS week_start, location_country AS country, movie_id,
      CAST(SUM(watch_duration_minutes) AS BIGINT) AS total_watch_minutes
    FROM s WHERE watch_date IS NOT NULL AND location_country <> '' AND movie_id IN (SELECT movie_id FROM m) GROUP BY ALL)
  WHERE total_watch_minutes IS NOT NULL) WHERE rank <= 10)
SELECT c.week_start, c.country, c.rank, c.movie_id, m.title, c.total_watch_minutes, p.rank AS previous_rank,
  (SELECT CAST(COUNT(*) AS INTEGER) FROM charts x WHERE x.country = c.country AND x.movie_id = c.movie_id AND x.week_start <= c.week_start) AS weeks_in_chart
FROM charts c JOIN m ON m.movie_id = c.movie_id
LEFT JOIN charts p ON p.country = c.country AND p.movie_id = c.movie_id AND p.week_start = c.week_start - 7"""

TITLE_REVENUE_SQL = _with_silver(f"""SELECT month, movie_id, title, COUNT(*) AS paying_viewers, CAST(SUM(minutes) AS BIGINT) AS total_watch_minutes,
  SUM(spend * minutes / all_minutes) AS revenue
FROM (SELECT *, SUM(minutes) OVER (PARTITION BY month, user_id) AS all_minutes
  FROM (SELECT CAST(date_trunc('month', watch_date) AS DATE) AS month, s.user_id, m.movie_id, m.title, CAST(u.monthly_spend AS DOUBLE) AS spend,
      SUM(watch_duration_minutes) AS minutes
    FROM s JOIN m ON m.movie_id = s.movie_id JOIN ({SILVER_USERS_SQL}) u ON u.user_id = s.user_id
    WHERE watch_date IS NOT NULL AND watch_duration_minutes > 0 AND u.monthly_spend > 0 GROUP BY ALL))
GROUP BY month, movie_id, title""")
