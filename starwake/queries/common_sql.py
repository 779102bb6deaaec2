"""Shared DuckDB reference SQL. It uses joins where Spark uses windows, so the two are unlikely to share a bug."""

from starwake.rules import FEATURES

EVENT_TYPE_FILTER = "event_type IN ('WatchEvent', 'ForkEvent', 'PushEvent', 'PullRequestEvent', 'IssuesEvent', 'CreateEvent')"
GOLD_COLUMNS = "repo_id, archive_date, repo_name, stars, forks, pushes, prs, issues"
FEATURE_COLUMNS = ", ".join(FEATURES)

VALIDATED_LINES = f"""
SELECT *, CASE
    WHEN doc IS NULL THEN 'not_object'
    WHEN event_type IS NULL THEN 'no_type'
    WHEN NOT {EVENT_TYPE_FILTER} THEN NULL
    WHEN list_count(id_types || text_types) < 4 THEN 'missing_key'
    WHEN NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], id_types) OR NOT list_has_all(['NULL', 'VARCHAR'], text_types)
        OR greatest(TRY_CAST(doc ->> '$.repo.id' AS HUGEINT), TRY_CAST(doc ->> '$.actor.id' AS HUGEINT))
           > 9223372036854775807 THEN 'wrong_type'
    END AS reason
FROM (
    SELECT *, CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS event_type,
           [json_type(doc, '$.repo.id'), json_type(doc, '$.actor.id')] AS id_types,
           [json_type(doc, '$.repo.name'), json_type(doc, '$.created_at')] AS text_types
    FROM (
        SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{{]') THEN raw_line END AS doc
        FROM archive_lines WHERE raw_line <> ''))
"""

VALID_EVENTS = f"""
SELECT event_type, CAST(doc ->> '$.repo.id' AS BIGINT) AS repo_id, doc ->> '$.repo.name' AS repo_name,
       CAST(doc ->> '$.actor.id' AS BIGINT) AS actor_id,
       CASE WHEN regexp_full_match(doc ->> '$.created_at', '[0-9-]{{10}}T[0-9:]{{8}}(Z|[+-][0-9:]{{5}})')
            THEN timezone('UTC', TRY_CAST(doc ->> '$.created_at' AS TIMESTAMPTZ)) END AS created_at,
       archive_date, archive_hour, line_id AS event_seq
FROM ({VALIDATED_LINES}) WHERE reason IS NULL AND {EVENT_TYPE_FILTER}
"""

COMPLETE_HOUR_EVENTS = f"""
SELECT e.* FROM ({VALID_EVENTS}) e JOIN archive_hours h USING (archive_date, archive_hour)
WHERE h.http_status = 200 AND NOT h.cut_short
"""


def daily_counts(events_table: str) -> str:
    """Return SQL that aggregates events into gold rows, one per repository and day."""
    return f"""
SELECT repo_id, archive_date,
       first(repo_name ORDER BY archive_hour, event_seq) FILTER (repo_name IS NOT NULL) AS repo_name,
       count(*) FILTER (event_type = 'WatchEvent') AS stars, count(*) FILTER (event_type = 'ForkEvent') AS forks,
       count(*) FILTER (event_type = 'PushEvent') AS pushes, count(*) FILTER (event_type = 'PullRequestEvent') AS prs,
       count(*) FILTER (event_type = 'IssuesEvent') AS issues
FROM {events_table} WHERE repo_id IS NOT NULL GROUP BY repo_id, archive_date
"""


def features(gold_table: str) -> str:
    """Return SQL that adds the feature columns to every gold row."""
    return f"""
SELECT *, stars / (avg_stars_7d + 1) AS star_velocity, forks / (stars + 1) AS fork_ratio,
       pushes + prs + issues AS activity_score
FROM (
    SELECT g.*, coalesce(sum(p.stars) / count(p.stars), 0) AS avg_stars_7d,
           coalesce(sum(p.forks) / count(p.forks), 0) AS avg_forks_7d,
           coalesce(sum(p.pushes) / count(p.pushes), 0) AS avg_pushes_7d
    FROM (SELECT {GOLD_COLUMNS} FROM {gold_table}) g
    LEFT JOIN {gold_table} p ON p.repo_id = g.repo_id AND g.archive_date - p.archive_date BETWEEN 1 AND 7
    GROUP BY ALL)
"""


def days_with_history(gold_table: str) -> str:
    """Return SQL for the gold dates that have data in the preceding seven days."""
    return f"""
SELECT DISTINCT d.archive_date FROM (SELECT DISTINCT archive_date FROM {gold_table}) d
JOIN (SELECT DISTINCT archive_date FROM {gold_table}) p ON d.archive_date - p.archive_date BETWEEN 1 AND 7
"""


def features_with_history(gold_table: str) -> str:
    """Return SQL for ``features``, filtered to ``days_with_history``."""
    return f"SELECT * FROM ({features(gold_table)}) WHERE archive_date IN ({days_with_history(gold_table)})"


def eligible_days(gold_table: str, horizon_days: int = 2) -> str:
    """Return SQL for the gold dates that are eligible for training."""
    return f"""
SELECT archive_date FROM (SELECT DISTINCT archive_date FROM {gold_table})
QUALIFY row_number() OVER (ORDER BY archive_date) BETWEEN 8 AND count(*) OVER () - {horizon_days}
INTERSECT {days_with_history(gold_table)}
"""


def labels(gold_table: str) -> str:
    """Return SQL that adds ``future_stars`` and the viral and trending labels to ``features``."""
    return f"""
SELECT *, CAST(future_stars >= 20 AS INT) AS viral,
       CAST(future_stars >= 5 AND future_stars >= 3 * avg_stars_7d AS INT) AS trending
FROM (
    SELECT f.*, CAST(coalesce(sum(n.stars), 0) AS BIGINT) AS future_stars FROM ({features(gold_table)}) f
    LEFT JOIN {gold_table} n ON n.repo_id = f.repo_id AND n.archive_date - f.archive_date BETWEEN 1 AND 2
    GROUP BY ALL)
"""


def training_rows(gold_table: str) -> str:
    """Return SQL for ``labels``, filtered to ``eligible_days``."""
    return f"SELECT * EXCLUDE (future_stars) FROM ({labels(gold_table)}) WHERE archive_date IN ({eligible_days(gold_table)})"


def latest_model(label: str) -> str:
    """Return a scalar subquery for the name of the label's production model."""
    return f"(SELECT max(model_name) FROM saved_models WHERE regexp_full_match(model_name, '{label}(_[0-9]{{8}})?'))"


def scored(feature_relation: str, join_condition: str) -> str:
    """Return SQL that adds ``model_name`` and ``probability`` for each matching model. Feature rows must be distinct."""
    weighted_sum = " + ".join(
        f"(r.{feature} - low{i}) / spread{i} * weight{i}"
        for i, feature in enumerate(FEATURES, 1)
    )
    parameter_columns = ", ".join(
        f"feature_min[{i}] AS low{i}, coalesce(nullif(feature_max[{i}] - feature_min[{i}], 0), 1) AS spread{i}, "
        f"hidden_weights[{100 * (i - 1)} + unit] AS weight{i}"
        for i in range(1, len(FEATURES) + 1)
    )
    return f"""
SELECT * EXCLUDE (margin), 1 / (1 + exp(least(-margin, 700))) AS probability
FROM (
    SELECT r.*, model_name, max(output_bias) + sum(greatest(0, bias + {weighted_sum}) * output_weight) AS margin
    FROM {feature_relation} r JOIN (
        SELECT model_name, output_bias, hidden_bias[unit] AS bias, output_weights[unit] AS output_weight, {parameter_columns}
        FROM (SELECT *, unnest(range(1, 101)) AS unit FROM saved_models)) ON {join_condition}
    GROUP BY ALL)
"""


CONFUSION_COUNTS = """
count(*) FILTER (probability >= 0.7 AND viral = 1) AS tp, count(*) FILTER (probability >= 0.7 AND viral = 0) AS fp,
count(*) FILTER (probability < 0.7 AND viral = 1) AS fn, count(*) FILTER (probability < 0.7 AND viral = 0) AS tn
"""

CLASSIFICATION_METRICS = """
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""


def class_report(scores_relation: str, model_col: str) -> str:
    """Return SQL for the classification report of a relation with ``viral``, ``probability`` and a model name column."""
    return f"""
WITH counts AS (SELECT {model_col}, {CONFUSION_COUNTS} FROM {scores_relation} GROUP BY ALL),
classes AS (
    SELECT {model_col}, entry, {CLASSIFICATION_METRICS}, tp + fn AS support
    FROM (SELECT {model_col}, '1' AS entry, tp, fp, fn FROM counts UNION ALL SELECT {model_col}, '0', tn, fn, fp FROM counts))
SELECT * FROM classes
UNION ALL SELECT {model_col}, 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), tp + fp + fn + tn FROM counts
UNION ALL SELECT {model_col}, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT {model_col}, 'weighted', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
"""
