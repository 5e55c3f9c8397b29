"""Common table expressions shared by the ``*_SQL`` queries. They favour clarity over speed."""

EVENTS = """
flagged AS (SELECT c.*, e.is_contact FROM clickstream c JOIN event_codes e USING (event)),
log AS (SELECT * FROM flagged WHERE cookie IS NOT NULL AND node IS NOT NULL)"""

SPLIT = f"""{EVENTS},
cutoff AS (SELECT max(event_date) - INTERVAL 14 DAY AS instant FROM flagged),
train AS (SELECT * FROM log WHERE event_date <= (SELECT instant FROM cutoff)),
holdout AS (SELECT * FROM log WHERE event_date > (SELECT instant FROM cutoff)),
truth AS (
    SELECT DISTINCT cookie, node FROM holdout ANTI JOIN train USING (cookie, node)
    WHERE is_contact = 1 AND cookie IN (SELECT cookie FROM train) AND node IN (SELECT node FROM train)
)"""

WEEK = """CAST(
    (epoch_us(date_trunc('day', event_date)::TIMESTAMP) - (SELECT epoch_us(min(event_date)) FROM clickstream))
    // 86400000000 // 7 + 1 AS INTEGER)"""

BUCKETS = """
reach AS (SELECT node, count(DISTINCT cookie) AS freq FROM train GROUP BY node),
places AS (SELECT freq, row_number() OVER (ORDER BY freq DESC) - 1 AS place, count(*) OVER () AS n FROM reach),
bounded AS (
    SELECT *, (SELECT freq FROM places WHERE place = n // 10) AS high_from,
           (SELECT freq FROM places WHERE place = 3 * n // 10) AS medium_from
    FROM reach
),
buckets AS (
    SELECT node, freq,
           CASE WHEN freq >= high_from THEN 'high' WHEN freq >= medium_from THEN 'medium' ELSE 'low' END AS bucket,
           high_from, medium_from
    FROM bounded
)"""

VECTORS = ",".join(
    f"""
{name} AS (
    SELECT {key}, embedding, embedding::DOUBLE[] AS v FROM {table}
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)"""
    for name, key, table in (
        ("users", "cookie", "user_vectors"),
        ("nodes", "node", "node_vectors"),
    )
)

DOT = "list_dot_product(users.v, nodes.v)"

COSINE = f"""coalesce(
    {DOT} / nullif(sqrt(list_dot_product(users.v, users.v) * list_dot_product(nodes.v, nodes.v)), 0), 0)"""

BEST_SCORE = "max(score) FILTER (NOT isnan(score))"


def pool(events: str, size: int = 1000) -> str:
    """Build the ``pool`` CTE: the top ``size`` nodes by row count in ``events``."""
    return f"""
pool AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, node)::INTEGER AS rank, node, count(*) AS n_events
    FROM {events} GROUP BY node QUALIFY rank <= {size}
)"""


def nearest_nodes_cte(
    name: str,
    target_users: str,
    n: int,
    score_expr: str = DOT,
    unseen_in: str | None = None,
) -> str:
    """Build a CTE of each target user's top ``n`` nodes, using brute-force scoring."""
    anti_join = f"ANTI JOIN {unseen_in} USING (cookie, node)" if unseen_in else ""
    return f"""
{name} AS (
    SELECT cookie, row_number() OVER (PARTITION BY cookie ORDER BY round(score, 9) DESC, node)::INTEGER AS rank,
           node, score
    FROM (
        SELECT cookie, node, {score_expr} AS score FROM users, nodes WHERE cookie IN (SELECT cookie FROM {target_users})
    ) {anti_join}
    QUALIFY rank <= {n}
)"""


def padded_lists_cte(
    name: str, requests_query: str, candidates: str, seen: str, keys: str = "cookie"
) -> str:
    """Build a CTE of up to 40 unseen nodes per request, taken from ``candidates`` and padded from ``pool``."""
    return f"""
{name} AS (
    SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY source, place, node)::INTEGER AS rank,
           node, score, source
    FROM (
        SELECT {keys}, rank AS place, node, score, 'model' AS source FROM {candidates}
        UNION ALL
        SELECT {keys}, rank, node, 0, 'popular'
        FROM (SELECT * FROM ({requests_query}), pool) ANTI JOIN {candidates} USING ({keys}, node)
    ) ANTI JOIN {seen} USING (cookie, node)
    QUALIFY rank <= 40
)"""


def overfetch_lists_cte(
    name: str, target_users: str, seen: str, score_expr: str = DOT
) -> str:
    """Build CTEs that fetch each target user's top 120 nodes, drop seen nodes and pad from ``pool``."""
    requests_query = (
        f"SELECT cookie FROM users WHERE cookie IN (SELECT cookie FROM {target_users})"
    )
    return f"{nearest_nodes_cte(f'{name}_fetched', target_users, 120, score_expr)},{padded_lists_cte(name, requests_query, f'{name}_fetched', seen)}"


def matrix(events: str, agg_func: str = "max", tfidf: bool = True) -> str:
    """Build the ``pairs`` CTE of interaction weights and the ``entries`` CTE, L2-normalised per node."""
    return f"""
pairs AS (SELECT cookie, node, {agg_func}(1 + is_contact)::DOUBLE AS weight FROM {events} GROUP BY ALL),
damped AS (
    SELECT *, ln((SELECT count(DISTINCT node) FROM pairs) / (1 + count(*) OVER (PARTITION BY cookie))) AS idf
    FROM pairs
),
weighted AS (SELECT *, {"sqrt(weight) * idf" if tfidf else "weight"} AS raw FROM damped),
entries AS (
    SELECT *, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY node)), 0), 0) AS unit FROM weighted
)"""


NEIGHBOURS = """
neighbours AS (
    SELECT node, row_number() OVER (PARTITION BY node ORDER BY round(similarity, 9) DESC, neighbour)::INTEGER AS rank,
           neighbour, similarity
    FROM (
        SELECT a.node, b.node AS neighbour, sum(a.unit * b.unit) AS similarity
        FROM entries a JOIN entries b USING (cookie) GROUP BY ALL
    )
    QUALIFY rank <= 40
)"""


def neighbour_scores_cte(target_users: str) -> str:
    """Build the ``scored`` CTE: each target user's top 40 unseen nodes by weighted sum of neighbour similarities."""
    return f"""{NEIGHBOURS},
scored AS (
    SELECT cookie, row_number() OVER (PARTITION BY cookie ORDER BY round(score, 9) DESC, node)::INTEGER AS rank,
           node, score
    FROM (
        SELECT cookie, neighbour AS node, sum(weight * similarity) AS score
        FROM pairs JOIN neighbours USING (node) WHERE cookie IN (SELECT cookie FROM {target_users})
        GROUP BY cookie, neighbour
    ) ANTI JOIN pairs USING (cookie, node)
    QUALIFY rank <= 40
)"""


def popular_lists_cte(name: str, events: str, target_users: str) -> str:
    """Build a CTE that gives each target user the top 40 nodes by row count in ``events``."""
    return f"""
{name} AS (
    WITH {pool(events, 40)}
    SELECT cookie, rank, node, n_events::DOUBLE AS score FROM (SELECT DISTINCT cookie FROM {target_users}), pool
)"""


def tfidf_lists_cte(name: str, events: str, target_users: str) -> str:
    """Build a CTE of TF-IDF recommendations for target users in ``events``, padded with top nodes by total weight."""
    warm_users_query = (
        f"SELECT DISTINCT cookie FROM {target_users} SEMI JOIN pairs USING (cookie)"
    )
    return f"""
{name} AS (
    WITH {matrix(events)}, {neighbour_scores_cte(target_users)},
    pool AS (SELECT node, row_number() OVER (ORDER BY sum(weight) DESC, node) AS rank FROM pairs GROUP BY node),
    {padded_lists_cte("complete", warm_users_query, "scored", "pairs")}
    SELECT cookie, rank, node, score FROM complete
)"""


def node_features_cte(events: str) -> str:
    """Build the ``categories``, ``node_counts``, ``shares``, ``node_table`` and ``user_shares`` feature CTEs."""
    return f"""
categories AS (
    SELECT node, category FROM cat_features WHERE node IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY item) = 1
),
node_counts AS (
    SELECT node, sum(is_contact)::BIGINT AS n_contacts, sum(1 - is_contact)::BIGINT AS n_views,
           n_contacts / nullif(n_views, 0) AS node_view_contact_rate
    FROM {events} WHERE node IS NOT NULL GROUP BY node
),
shares AS (
    SELECT *, n_contacts / nullif(sum(n_contacts) OVER (), 0) AS category_contact_share
    FROM (
        SELECT category, sum(n_contacts)::BIGINT AS n_contacts
        FROM categories JOIN node_counts USING (node) GROUP BY ALL
    )
),
node_table AS (
    SELECT node, category, node_view_contact_rate, category_contact_share
    FROM categories LEFT JOIN node_counts USING (node) LEFT JOIN shares USING (category)
),
user_shares AS (
    SELECT cookie, category, count(*) AS n_events, sum(is_contact)::BIGINT AS n_contacts,
           avg(is_contact) AS user_category_contact_share
    FROM {events} JOIN cat_features USING (item) WHERE cookie IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)"""


def enriched_candidates_cte(candidates: str, events: str) -> str:
    """Build the ``enriched`` CTE: ``candidates`` joined with their context features."""
    return f"""{node_features_cte(events)},
enriched AS (
    SELECT c.* REPLACE (CASE WHEN NOT isnan(score) THEN score ELSE 0 END AS score),
           coalesce(n.category, 0) AS category,
           coalesce(node_view_contact_rate, 0) AS node_view_contact_rate,
           coalesce(category_contact_share, 0) AS category_contact_share,
           coalesce(user_category_contact_share, 0) AS user_category_contact_share
    FROM {candidates} c
    LEFT JOIN node_table n ON n.node = c.node AND n.category IS NOT NULL
    LEFT JOIN user_shares u ON u.cookie = c.cookie AND u.category = n.category
)"""


def labelled_candidates_query(candidates: str, events: str) -> str:
    """Build a query that labels ``candidates`` with a graded relevance ``target``."""
    return f"""
SELECT c.*, coalesce(grade, 0)::INTEGER AS target FROM {candidates} c
LEFT JOIN (SELECT cookie, node, max(1 + 9 * is_contact) AS grade FROM {events} GROUP BY ALL) USING (cookie, node)"""


def recall(predictions: str) -> str:
    """Build a query that computes the macro recall of ``predictions`` against ``truth``."""
    return f"""
SELECT count(*) AS n_cookies, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / wanted) AS recall
FROM (
    SELECT cookie, count(p.rank) AS hits, count(*) AS wanted
    FROM truth LEFT JOIN {predictions} p USING (cookie, node) GROUP BY cookie
)"""
