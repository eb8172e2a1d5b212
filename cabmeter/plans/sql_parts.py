"""SQL fragments shared by the check queries (DuckDB dialect).

They restate the library's rules: the fare text trimmed and read as a
number, measures summed as whole cents, means rounded half away from zero
with integer arithmetic, and label lists sorted by code point.
"""

TRIMMED_FARE = r"regexp_replace(fare_amount, '^\s+|\s+$', '', 'g')"
NUMBER_RE = r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
FARE_TEXT = f"CASE WHEN regexp_full_match({TRIMMED_FARE}, {NUMBER_RE}) THEN {TRIMMED_FARE} END"
FARE_DOUBLE = f"CAST({FARE_TEXT} AS DOUBLE)"

# Completed trips with their measures in whole cents.
DONE_TRIPS = f"""
SELECT *,
       CAST(sign(trip_distance) * floor(abs(trip_distance) * 100 + 0.5) AS BIGINT) AS dist_c,
       CAST(trip_duration_minutes AS BIGINT) * 100 AS dur_c,
       CAST(CAST({FARE_TEXT} AS DECIMAL(18,2)) * 100 AS BIGINT) AS fare_c
FROM {{source}}
WHERE trip_status = 'completed'
"""


def mean_of_cents(column: str) -> str:
    """Exact mean of a cents column, rounded half away from zero."""
    s = f"sum({column})"
    n = f"count({column})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE)"
        f" / CAST(100 AS DOUBLE) END"
    )


def label_list(column: str) -> str:
    return f"COALESCE(string_agg(DISTINCT {column}, ', ' ORDER BY {column}), '')"


def round_half_away(expr: str, digits: int = 2) -> str:
    scale = 10**digits
    return (
        f"(sign({expr}) * floor(abs({expr}) * {scale}.0 + 0.5) / {scale}.0)"
    )


RUN_AT = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

SAME_ROUTE = (
    "{a}.pickup_borough IS NOT DISTINCT FROM {b}.pickup_borough "
    "AND {a}.dropoff_borough IS NOT DISTINCT FROM {b}.dropoff_borough"
)


def summary_select(source: str) -> str:
    """The full route summary of completed trips of ``source`` as SQL."""
    done = DONE_TRIPS.format(source=source)
    return f"""
WITH done AS ({done}),
agg AS (
  SELECT pickup_borough, dropoff_borough, count(*) AS total_trips,
         {mean_of_cents('dist_c')} AS avg_trip_distance,
         {mean_of_cents('dur_c')} AS avg_trip_duration_minutes,
         {mean_of_cents('fare_c')} AS avg_fare_amount,
         {label_list('payment_method')} AS payment_methods,
         {label_list('trip_status')} AS trip_status_summary,
         {label_list('rate_type')} AS rate_type_summary
  FROM done GROUP BY pickup_borough, dropoff_borough
),
company AS (
  SELECT pickup_borough, dropoff_borough, taxi_company,
         row_number() OVER (PARTITION BY pickup_borough, dropoff_borough
                            ORDER BY count(*) DESC, taxi_company) AS rk
  FROM done WHERE taxi_company IS NOT NULL
  GROUP BY pickup_borough, dropoff_borough, taxi_company
)
SELECT a.pickup_borough, a.dropoff_borough, a.total_trips,
       a.avg_trip_distance, a.avg_trip_duration_minutes, a.avg_fare_amount,
       a.payment_methods, c.taxi_company AS most_used_taxi_company,
       a.trip_status_summary, a.rate_type_summary, {RUN_AT} AS created_at
FROM agg a LEFT JOIN company c
  ON {SAME_ROUTE.format(a='a', b='c')} AND c.rk = 1
"""
