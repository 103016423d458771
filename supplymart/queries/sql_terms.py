"""Builders for the DuckDB SQL fragments shared across queries."""

from supplymart.functions.names import NOISE_PATTERNS

_WHITESPACE_PATTERN = r"[\s\v\p{Z}\x{85}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    """Replace line breaks with spaces, trim, and convert empty strings to null."""
    single_line = rf"regexp_replace({text}, '[\r\n]', ' ', 'g')"
    return f"nullif({strip_whitespace(single_line)}, '')"


def parse_day_first_date(text: str) -> str:
    """Parse a d/M/yyyy date; null if invalid."""
    return rf"if(regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}'), try_strptime({text}, '%d/%m/%Y')::DATE, NULL)"


def day(text: str) -> str:
    """Parse a d/M/yyyy or yyyy-MM-dd date; null if invalid."""
    iso_date = rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"
    return f"coalesce({parse_day_first_date(text)}, {iso_date})"


def parse_integer(text: str, sql_type: str = "INTEGER") -> str:
    """Parse an integer as `sql_type`; null if invalid or out of range."""
    return rf"if(regexp_full_match({text}, '[+-]?\d+'), try_cast({text} AS {sql_type}), NULL)"


def number(text: str, sql_type: str = "DOUBLE") -> str:
    """Parse a finite number as `sql_type`; null if invalid or out of range."""
    is_valid = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite(try_cast({text} AS DOUBLE))"
    return f"if({is_valid}, try_cast({text} AS {sql_type}), NULL)"


def parse_coordinate(text: str, sql_type: str) -> str:
    """Parse a coordinate with a decimal comma or point, ignoring surrounding whitespace."""
    return number(f"replace({strip_whitespace(text)}, ',', '.')", sql_type)


def round_to_hundredths(value: str) -> str:
    """Round a double to two decimal places using half-even rounding."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def ratio(numerator: str, denominator: str, sql_type: str) -> str:
    """Divide two integers to two decimal places using integer arithmetic, rounding half away from zero."""
    hundredths = f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"(({hundredths})::DECIMAL(18,0) * 0.01)::{sql_type}"


def normalize_name(name: str) -> str:
    """Normalize a facility name for matching. DuckDB's word boundary is ASCII-only, so other letters first become `_`."""
    text = f"translate(lower(coalesce({name}, '')), 'áéíóúñ', 'aeioun')"
    text = rf"regexp_replace({text}, '[^\P{{L}}a-z]|[^\P{{N}}0-9]', '_', 'g')"
    for pattern in NOISE_PATTERNS:
        text = rf"regexp_replace({text}, '\b{pattern}\b', '', 'g')"
    text = f"regexp_replace(regexp_replace({text}, '{_WHITESPACE_PATTERN}', ' ', 'g'), '[^a-z0-9 ]', '', 'g')"
    return f"trim(regexp_replace({text}, ' +', ' ', 'g'))"


def risk_band(score: str) -> str:
    """Map a score to its risk band."""
    return (
        f"CASE WHEN {score} >= 0.70 THEN 'ALTO RIESGO' WHEN {score} >= 0.40 THEN 'RIESGO MEDIO' "
        f"WHEN {score} IS NOT NULL THEN 'BAJO RIESGO' END"
    )


def qualify_latest(keys: str) -> str:
    """Build a QUALIFY clause that deduplicates a feed, keeping the latest row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY drop_date DESC, src_seq DESC) = 1"


def qualify_earliest(keys: str) -> str:
    """Build a QUALIFY clause that deduplicates a feed, keeping the earliest row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY drop_date, src_seq) = 1"


def changed_by_latest_drop(facts_sql: str, feed_table: str, keys: str) -> str:
    """Select the rows of `facts_sql` changed by the feed's latest batch, flagged as inserted or updated."""
    return f"""
WITH history AS (FROM {feed_table} WHERE drop_date < (SELECT max(drop_date) FROM {feed_table})),
before AS MATERIALIZED (WITH {feed_table} AS (FROM history) FROM ({facts_sql}))
SELECT after.*, if(known IS NULL, 'inserted', 'updated') AS change
FROM (FROM ({facts_sql}) EXCEPT FROM before) after
     LEFT JOIN (SELECT [{keys}] AS known FROM before) ON known IS NOT DISTINCT FROM [{keys}]
"""


def with_forest_score(features_sql: str) -> str:
    """Add the stored random forest's `score` to a query that provides the feature vector `x`."""
    return f"""
WITH RECURSIVE given AS MATERIALIZED ({features_sql}),
nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true) FROM risk_trees),
walk (x, tree_id, place) AS (
    SELECT x, unnest((SELECT list(tree_id) FROM risk_trees)), 0 FROM (SELECT DISTINCT x FROM given)
    UNION ALL
    SELECT x, tree_id, if(x[feature + 1] <= threshold, le_child, gt_child)
    FROM walk JOIN nodes USING (tree_id, place) WHERE feature IS NOT NULL),
chances AS (
    SELECT x, avg(p_late) AS chance FROM walk JOIN nodes USING (tree_id, place) WHERE feature IS NULL GROUP BY x)
SELECT given.*, {round_to_hundredths("chance")}::DECIMAL(5,2) AS score FROM given JOIN chances USING (x)
"""
