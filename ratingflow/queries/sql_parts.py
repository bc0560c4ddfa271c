"""SQL fragments shared by the ``*_SQL`` statements, written for readability rather than scale."""

from collections.abc import Sequence

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def build_tokens_sql(column: str) -> str:
    """Build an expression that splits a string column on commas and trims each token."""
    return f"[regexp_replace(piece, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') FOR piece IN string_split({column}, ',')]"


def build_valid_vectors_sql(table: str, id_column: str) -> str:
    """Build a subquery that parses ``vector`` for export rows with a non-null ID and only finite decimal values."""
    return f"""(
    SELECT *, [try_cast(token AS FLOAT) FOR token IN tokens] AS vector
    FROM (SELECT *, {build_tokens_sql("features")} AS tokens FROM {table} WHERE {id_column} IS NOT NULL)
    WHERE list_bool_and([
        regexp_full_match(token, '{_DECIMAL_PATTERN}') AND coalesce(isfinite(try_cast(token AS FLOAT)), false)
        FOR token IN tokens
    ]))"""


def build_padded_vectors_sql(table: str) -> str:
    """Build a subquery that leniently parses a vector export into ``n_parsed`` and zero-padded ``components``."""
    return f"""(
    SELECT *, len(numbers)::INT AS n_parsed, list_resize(numbers, max(len(numbers)) OVER (), 0) AS components
    FROM (
        SELECT *, CASE
            WHEN list_bool_and([regexp_full_match(t, '{_DECIMAL_PATTERN}|(?i)[+-]?(nan|inf|infinity)') FOR t IN tokens])
            THEN [if(t ILIKE '%nan', 0, try_cast(t AS DOUBLE)) FOR t IN tokens] ELSE [] END AS numbers
        FROM (SELECT *, {build_tokens_sql("features")} AS tokens FROM {table})
    ))"""


def build_pruning_ctes(source: str) -> str:
    """Build one CTE per k-core pruning step: ``users_1``, ``pruned_1`` and so on through ``pruned_10``."""
    cte_template = (
        "{} AS MATERIALIZED (FROM {} QUALIFY count(*) OVER (PARTITION BY {}) >= 3)"
    )
    ctes = [f"pruned_0 AS MATERIALIZED (SELECT * FROM {source})"]
    for i in range(1, 11):
        ctes.append(cte_template.format(f"users_{i}", f"pruned_{i - 1}", "user_id"))
        ctes.append(cte_template.format(f"pruned_{i}", f"users_{i}", "business_id"))
    return ",\n".join(ctes)


def build_user_histories_sql(source: str) -> str:
    """Build a subquery for users with at least three rows, adding chronological ``position`` and row count ``n``."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
        row_number() OVER (PARTITION BY user_id ORDER BY date NULLS LAST, review_id) AS position
    FROM {source} QUALIFY n >= 3
    )"""


def build_chronological_split_sql(source: str, split_names: Sequence[str]) -> str:
    """Build a subquery for the chronological 60/20/20 split; ``kept`` flags rows whose business is in training."""
    train, validation, test = split_names
    return f"""(
    SELECT *, bool_or(split = '{train}') OVER (PARTITION BY business_id) AS kept
    FROM (
        SELECT *, CASE WHEN position <= greatest(n * 6 // 10, 1) THEN '{train}'
            WHEN position <= greatest(n * 6 // 10, 1) + greatest(n * 2 // 10, 1) THEN '{validation}'
            ELSE '{test}' END AS split
        FROM {build_user_histories_sql(source)}
    ))"""


RATED_PAIRS_CTE = """
rated_pairs AS (
    SELECT DISTINCT review_id, user_id, business_id, if(isnan(stars), NULL, stars) AS stars, date
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

RESTAURANTS = f"""
restaurants AS (
    SELECT *, {build_tokens_sql("categories")} AS tokens
    FROM businesses WHERE categories ILIKE '%food%' OR categories ILIKE '%restaurant%'
)"""

VOCABULARY_CTE = f"""{RESTAURANTS},
vocabulary AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS idx, count(*) AS freq
    FROM (SELECT unnest(tokens) AS category FROM restaurants)
    WHERE NOT contains(category, 'Restaurant')
    GROUP BY category HAVING count(*) >= 10
),
flagged AS (
    SELECT business_id, [list_contains(tokens, label)::INT FOR label IN labels] AS flags
    FROM (SELECT *, (SELECT coalesce(list(category ORDER BY idx), []) FROM vocabulary) AS labels FROM restaurants)
)"""

STORED_FACTORS_CTE = f"""
user_factors AS (
    SELECT user_id, arg_max(vector, row_no)::DOUBLE[] AS user_vector
    FROM {build_valid_vectors_sql("user_vectors", "user_id")} WHERE len(vector) = 10 GROUP BY user_id
),
item_factors AS (
    SELECT business_id, vector::DOUBLE[] AS item_vector
    FROM {build_valid_vectors_sql("item_vectors", "business_id")} WHERE len(vector) = 10
)"""

DOT_PRODUCT_EXPR = (
    "(" + " + ".join(f"user_vector[{i}] * item_vector[{i}]" for i in range(1, 11)) + ")"
)

FULL_RANKING_CTE = f"""{STORED_FACTORS_CTE},
ranking AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS rank,
        business_id, score
    FROM (SELECT user_id, business_id, {DOT_PRODUCT_EXPR} AS score FROM user_factors, item_factors)
)"""

ERROR_METRIC_EXPRS = """
    avg((prediction - truth) ** 2) AS mse,
    sqrt(avg((prediction - truth) ** 2)) AS rmse,
    avg(abs(prediction - truth)) AS mae,
    1 - avg((prediction - truth) ** 2) / nullif(var_pop(truth), 0) AS r2,
    coalesce(100 * avg((round_even(prediction, 0) = truth)::INT), 0) AS accuracy_pct"""

WINDOW_STARTS_EXPR = "unnest([time_bucket(INTERVAL 15 SECOND, ts) - to_seconds(15 * i) FOR i IN range(4)]) AS window_start"
