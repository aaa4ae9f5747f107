"""DuckDB SQL fragments shared by the `*_sql` modules."""

_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)

IS_LATE = "received_at > date_trunc('month', export_month) + INTERVAL '14 days 9 hours'"


def with_ctes(select: str, **ctes: str) -> str:
    """Prefix `select` with a WITH clause that defines the named `ctes`."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\n{select}"


def union_queries(*queries: str) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def trimmed(cell: str) -> str:
    """Trim leading and trailing spaces."""
    return rf"regexp_replace({cell}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def stripped(cell: str) -> str:
    """Strip all leading and trailing whitespace, including tabs and newlines."""
    return f"regexp_replace({cell}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def _cast_if_matches(cell: str, pattern: str, sql_type: str) -> str:
    text = stripped(cell)
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def number(cell: str) -> str:
    """Cast to DOUBLE, yielding null for invalid or non-finite values."""
    return f"nullif(nullif({_cast_if_matches(cell, _NUMBER, 'DOUBLE')}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def integer(cell: str) -> str:
    """Cast to BIGINT with rounding, yielding null for invalid or out-of-range values."""
    return _cast_if_matches(cell, _NUMBER, "BIGINT")


def timestamp(cell: str) -> str:
    """Parse a date with an optional time, yielding null for invalid values."""
    parsed = _cast_if_matches(cell, _TIMESTAMP, "TIMESTAMP")
    return f"CASE WHEN year({parsed}) > 0 THEN {parsed} END"


def names_where(**conditions: str) -> str:
    """Build a sorted SQL list of the names whose conditions are true."""
    names = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_sort(list_distinct([{names}]))"


def exceeds(value: str, threshold: str) -> str:
    """Check whether `value` exceeds `threshold` by at least the floating-point tolerance."""
    return f"coalesce(({value}) - ({threshold}) >= 1e-9, false)"


def segment(is_premium: str) -> str:
    """Map the `is_premium` condition to a segment label."""
    return f"CASE WHEN {is_premium} THEN 'PREMIUM' ELSE 'ORDINAIRE' END"


def fenced_scores(
    query: str, price: str, population_filter: str = "true", by: str = ""
) -> str:
    """Add per-group population statistics, z-score and IQR outlier flags, and the segment."""
    population_price = f"CASE WHEN {population_filter} THEN {price} END"
    return with_ctes(
        f"""
        SELECT *, q3 - q1 AS iqr, ({price} - mean_price) / nullif(stddev_price, 0) AS z_score,
               q3 + 1.5 * iqr AS upper_fence, {exceeds("z_score", "2")} AS above_z,
               {exceeds(price, "upper_fence")} AS above_fence,
               {segment("above_z AND above_fence")} AS segment
        FROM described
        """,
        described=f"""
        SELECT *, avg({population_price}) OVER peers AS mean_price,
               stddev_pop({population_price}) OVER peers AS stddev_price,
               quantile_cont({population_price}, 0.25) OVER peers AS q1,
               quantile_cont({population_price}, 0.75) OVER peers AS q3
        FROM ({query}) WINDOW peers AS ({by and f"PARTITION BY {by}"})
        """,
    )
