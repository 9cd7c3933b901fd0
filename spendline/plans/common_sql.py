"""DuckDB SQL fragments shared across plans. Each ``*_CTE`` defines relations for a WITH clause."""


def hour_sql(time_expr: str) -> str:
    return f"({time_expr} - ({time_expr} % 3600 + 3600) % 3600)"


def day_sql(time_expr: str) -> str:
    return f"(DATE '1970-01-01' + floor({time_expr} / 86400)::INTEGER)"


def local_time_sql(
    time_expr: str, zone: str, pattern: str = "%Y-%m-%dT%H:%M:%S"
) -> str:
    return f"strftime(timezone({zone}, to_timestamp({time_expr})), '{pattern}')"


def integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def amount_sql(text: str) -> str:
    return rf"""CASE WHEN NOT regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN NULL
                     WHEN abs(TRY_CAST({text} AS DOUBLE)) < 0.004 THEN 0
                     ELSE TRY_CAST({text} AS DECIMAL(18,2)) END"""


SUM_SQL = "sum(spend)::DECIMAL(28,2)"
MIDDLE_SQL = "(SELECT (min(from_s) + max(to_s)) >> 1 FROM batch_runs)"

COMPLETE_CTE = """complete AS (
    SELECT * FROM spend_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL AND spend IS NOT NULL)"""

# Defines hourly sums, totals and the union of all three datasets. Requires a relation named ledger.
ROLLUPS_CTE = f"""hourly AS (
    SELECT batch_id, user_id, {hour_sql("epoch_s")} AS hour_s, {SUM_SQL} AS spend FROM ledger GROUP BY ALL),
totals AS (SELECT batch_id, user_id, as_of_s, {SUM_SQL} AS spend FROM ledger GROUP BY ALL),
datasets AS (
    SELECT batch_id, 'ledger' AS dataset, user_id, epoch_s AS time_s, spend::DECIMAL(28,2) AS spend FROM ledger
    UNION ALL SELECT batch_id, 'hourly', user_id, hour_s, spend FROM hourly
    UNION ALL SELECT batch_id, 'totals', user_id, as_of_s, spend FROM totals)"""

LEDGER_CTE = f"""{COMPLETE_CTE},
ledger AS (
    SELECT user_id, epoch_s, spend, batch_id, to_s AS as_of_s
    FROM complete JOIN batch_runs USING (batch_id) WHERE from_s < epoch_s AND epoch_s < to_s),
{ROLLUPS_CTE}"""

DOCUMENTS_CTE = r"""texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS text FROM topic_messages),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
                   THEN text END AS document
    FROM texts)"""

DECODED_CTE = f"""{DOCUMENTS_CTE},
members AS (
    SELECT seq, topic, published_s,
           CASE WHEN json_type(document, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN nullif(document ->> '$.user_id', '') END AS user_id,
           {integer_sql("(document ->> '$.timestamp')")} AS epoch_s,
           {amount_sql("(document ->> '$.spend')")} AS spend
    FROM documents),
decoded AS (
    SELECT * FROM members
    WHERE topic = 'spend' AND user_id IS NOT NULL AND epoch_s IS NOT NULL AND spend IS NOT NULL)"""

COPIES_CTE = """copies AS (
    SELECT subscription_id, seq, topic, published_s, octet_length(payload) AS payload_bytes
    FROM topic_messages JOIN subscription_calls USING (topic)
    WHERE at_seq <= seq AND call_kind IN ('create', 'delete')
    GROUP BY ALL HAVING last(call_kind ORDER BY at_seq, call_id) = 'create')"""

DRAINS_CTE = """drains AS (
    SELECT seq, first(batch_id ORDER BY drained_s, batch_id) AS batch_id
    FROM topic_messages JOIN batch_runs ON drained_s >= published_s GROUP BY seq)"""

SCALES_CTE = """scales AS (
    SELECT user_id, last(user_info.scale ORDER BY entry_id) AS scale
    FROM user_settings GROUP BY ALL HAVING scale > 0)"""

_UNIT_PATTERNS = (
    "w|wks?|weeks?",
    "d|dys?|days?",
    "h|hrs?|hours?",
    "m|mins?|minutes?",
    "s|secs?|seconds?",
)
_DURATION_PATTERN = "(?i)[+-]? *" + "".join(
    rf"([0-9]{{1,9}}(\.[0-9]+)? *({names}) *([,/] *)?)?" for names in _UNIT_PATTERNS
)
_ELAPSED_PATTERN = r"[+-]? *([0-9]{0,2}|[0-9]{1,9}(:[0-9]{2}){1,2}):[0-9]{2}(\.[0-9]+)?"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_DATETIME_PATTERN = rf"[0-9]{{4}}(-[0-9]{{2}}){{2}}(T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"


def _bound_sql(text: str) -> str:
    duration = " + ".join(
        f"('0' || regexp_extract(lower({text}), '([0-9.]+) *{unit}', 1))::DECIMAL(30,15) * {seconds}"
        for unit, seconds in {
            "w": 604800,
            "d": 86400,
            "h": 3600,
            "m": 60,
            "s": 1,
        }.items()
    )
    elapsed = " + ".join(
        f"('0' || split_part(regexp_extract({text}, '[0-9:]+'), ':', {-position}))::BIGINT * {seconds}"
        for position, seconds in enumerate([1, 60, 3600, 86400], 1)
    )
    offset = f"({text}[-5:-4]::INTEGER * 3600 + {text}[-2:]::INTEGER * 60)"
    return f"""CASE
        WHEN regexp_full_match({text}, '-?[0-9]{{1,18}}') THEN {text}::BIGINT
        WHEN regexp_full_match({text}, '{_DURATION_PATTERN}') AND regexp_matches({text}, '[A-Za-z]$')
            THEN requested_s + if({text} LIKE '-%', -1, 1) * floor({duration})::BIGINT
        WHEN regexp_full_match({text}, '{_ELAPSED_PATTERN}') THEN requested_s + if({text} LIKE '-%', -1, 1) * ({elapsed})
        WHEN regexp_full_match({text}, '[0-9]{{8}}T[0-9]{{6}}Z')
            THEN epoch(try_strptime({text}, '%Y%m%dT%H%M%SZ'))::BIGINT
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}')
            THEN epoch(TRY_CAST({text}[:19] AS TIMESTAMP))::BIGINT
                 - CASE WHEN {text} LIKE '%+__:__' THEN {offset} WHEN {text} LIKE '%-__:__' THEN -{offset} ELSE 0 END
        END"""


RESOLVED_CTE = f"""bounds AS (
    SELECT *, {_bound_sql("lower_text")} AS from_s, {_bound_sql("upper_text")} AS to_s
    FROM (SELECT *, trim(coalesce(from_expr, '-1h'), ' ') AS lower_text,
                 trim(coalesce(to_expr, '0m'), ' ') AS upper_text
          FROM api_requests)),
resolved AS MATERIALIZED (
    SELECT *, user_id IS NOT NULL AND from_s IS NOT NULL AND to_s IS NOT NULL AS accepted FROM bounds)"""
