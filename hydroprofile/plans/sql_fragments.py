"""Shared DuckDB SQL fragments for the reference queries that define each job's expected output."""

from hydroprofile.schema import MEASURES

_NUMBER = (
    r"(?i)\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)\s*"
)

FLAGS_PASS = "coalesce(pres_adjusted_qc = '1' AND temp_adjusted_qc = '1', false)"

DEPTH_RANGE = """CASE WHEN pres_adjusted < 100 THEN 'Surface (<100)'
    WHEN pres_adjusted < 500 THEN 'Mid (100-500)'
    WHEN pres_adjusted < 1000 THEN 'Deep (500-1000)' ELSE 'Very Deep (>1000)' END"""


def number(column: str) -> str:
    """Return SQL that parses decimal, scientific, NaN or infinity strings as DOUBLE, else NULL."""
    cast_expr = f"TRY_CAST(regexp_extract({column}, '{_NUMBER}', 1) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER}') THEN {cast_expr} END"


def map_cell(degrees: int) -> str:
    """Return SQL for the grid cell columns ``lat_bin`` and ``lon_bin``."""
    return (
        f"floor(latitude / {degrees})::BIGINT AS lat_bin,"
        f" floor(longitude / {degrees})::BIGINT AS lon_bin"
    )


def is_complete(finite: bool = False) -> str:
    """Return a predicate checking that a raw row has a non-null time and four valid measures."""
    predicate = "isfinite" if finite else "NOT isnan"
    measure_checks = " AND ".join(f"{predicate}({number(name)})" for name in MEASURES)
    return f"coalesce(time IS NOT NULL AND {measure_checks}, false)"


def cleaned(table: str, finite: bool = False, flags: str = FLAGS_PASS) -> str:
    """Return a query for a raw table's clean rows, with all columns and measures cast to DOUBLE."""
    cast_exprs = ", ".join(f"{number(name)} AS {name}" for name in MEASURES)
    valid_rows_sql = f"SELECT * FROM {table} WHERE {flags} AND {is_complete(finite)}"
    return f"SELECT * REPLACE ({cast_exprs}) FROM ({valid_rows_sql})"


def least_squares(table: str, by: str = "0") -> str:
    """Return a query that fits an OLS temperature model per ``by`` group using Cramer's rule."""
    return f"""
    SELECT fold, n_train, x0, y0, p0, t0,
        (xt * (yy * pp - yp * yp) - xy * (yt * pp - yp * pt) + xp * (yt * yp - yy * pt)) / det AS a,
        (xx * (yt * pp - yp * pt) - xt * (xy * pp - yp * xp) + xp * (xy * pt - yt * xp)) / det AS b,
        (xx * (yy * pt - yt * yp) - xy * (xy * pt - yt * xp) + xt * (xy * yp - yy * xp)) / det AS c
    FROM (
        SELECT fold, count(*) AS n_train, avg(x) AS x0, avg(y) AS y0, avg(p) AS p0, avg(t) AS t0,
            var_pop(x) AS xx, var_pop(y) AS yy, var_pop(p) AS pp,
            covar_pop(x, y) AS xy, covar_pop(x, p) AS xp, covar_pop(y, p) AS yp,
            covar_pop(x, t) AS xt, covar_pop(y, t) AS yt, covar_pop(p, t) AS pt,
            xx * (yy * pp - yp * yp) - xy * (xy * pp - yp * xp) + xp * (xy * yp - yy * xp) AS det
        FROM (
            SELECT {by} AS fold, latitude AS x, longitude AS y, pres_adjusted AS p,
                temp_adjusted AS t
            FROM {table}
        )
        GROUP BY fold
    )"""


def nearest_type(table: str, key: str) -> str:
    """Return a query for each row's nearest water type, scaling by the stddevs of ``clean``."""
    stddev_exprs = ", ".join(
        f"CASE WHEN min({name}) < max({name}) THEN stddev_samp({name}) END AS {name}"
        for name in MEASURES
    )
    squared_dist = " + ".join(
        f"coalesce(((r.{m} - t.{m}) / s.{m}) ^ 2, 0)" for m in MEASURES
    )
    finite_checks = " AND ".join(f"isfinite(t.{name})" for name in MEASURES)
    return f"""
    SELECT r.*, type_id, type_name, sqrt({squared_dist}) AS distance
    FROM {table} r, water_types t, (SELECT {stddev_exprs} FROM clean) s
    WHERE {finite_checks}
    QUALIFY row_number() OVER (PARTITION BY r.{key} ORDER BY distance, type_id) = 1"""


FITTED = "(t0 + a * (latitude - x0) + b * (longitude - y0) + c * (pres_adjusted - p0))"

MEAN_TEMPERATURE = """(
    SELECT CASE WHEN min(temp_adjusted) = max(temp_adjusted) THEN min(temp_adjusted)
        ELSE avg(temp_adjusted) END
    FROM clean)"""

CLEAN = f"clean AS ({cleaned('float_readings')})"
FINITE = f"clean AS ({cleaned('float_readings', finite=True)})"

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM reading_feed)"
CURRENT_MESSAGES = """(
    SELECT * FROM reading_feed
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY sent_at DESC, message_id DESC) = 1)"""
