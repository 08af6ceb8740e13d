"""DuckDB SQL queries for evaluating candidate models."""

SCORED_CASES = """
WITH cases AS (
    SELECT DISTINCT model_name, case_id, y_true, y_pred,
           CASE WHEN isfinite(probability) THEN probability END AS p, CASE WHEN isfinite(margin) THEN margin END AS m
    FROM holdout_cases
    WHERE y_true IN (0, 1) AND y_pred IN (0, 1)
), sourced AS (
    SELECT *, min(m) OVER model AS low, max(m) OVER model AS high,
           CASE WHEN count(p) OVER model > 0 THEN 'probability' WHEN count(m) OVER model > 0 THEN 'margin'
                ELSE 'label' END AS score_source
    FROM cases
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, case_id, y_true, y_pred,
       CASE WHEN score_source = 'probability' THEN p WHEN score_source = 'label' THEN y_pred
            WHEN low >= 0 THEN m WHEN low = high THEN m - low ELSE (m - low) / (high - low) END AS score,
       score_source
FROM sourced
WHERE score IS NOT NULL
"""

_RATES = """
tp / greatest(tp + fp, 1) AS precision,
tp / greatest(tp + fn, 1) AS recall,
2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
"""

_CONFUSION_COUNTS = f"""
SELECT model_name, sum(y_true * y_pred)::BIGINT AS tp, sum((1 - y_true) * y_pred)::BIGINT AS fp,
       sum(y_true * (1 - y_pred))::BIGINT AS fn, sum((1 - y_true) * (1 - y_pred))::BIGINT AS tn,
       avg((y_true = y_pred)::INTEGER) AS accuracy
FROM ({SCORED_CASES})
GROUP BY model_name
"""

CONFUSION_MATRICES = f"""
SELECT model_name, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred, unnest([tn, fp, fn, tp]) AS n
FROM ({_CONFUSION_COUNTS})
"""

BINARY_METRICS = f"SELECT *, {_RATES} FROM ({_CONFUSION_COUNTS})"

CLASSIFICATION_REPORTS = f"""
WITH sides AS (
    SELECT model_name, 'class_1' AS entry, tp, fp, fn, accuracy FROM ({_CONFUSION_COUNTS})
    UNION ALL
    SELECT model_name, 'class_0', tn, fn, fp, accuracy FROM ({_CONFUSION_COUNTS})
), classes AS (
    SELECT model_name, entry, {_RATES}, tp + fn AS support, accuracy FROM sides
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model_name, accuracy
UNION ALL
SELECT model_name, 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model_name, accuracy
"""

_OPERATING_POINTS = f"""
SELECT DISTINCT model_name, dense_rank() OVER downwards AS point_no, score AS threshold,
       sum(y_true) OVER downwards::BIGINT AS tp, sum(1 - y_true) OVER downwards::BIGINT AS fp,
       sum(y_true) OVER model::BIGINT - tp AS fn, sum(1 - y_true) OVER model::BIGINT - fp AS tn
FROM ({SCORED_CASES})
WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC)
"""

ROC_CURVES = f"""
SELECT model_name, point_no, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM ({_OPERATING_POINTS})
"""

PR_CURVES = f"""
SELECT model_name, point_no, threshold, tp / (tp + fp) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / (2 * tp + fp + fn) AS f1, (tp + fn) / (tp + fp + fn + tn) AS baseline
FROM ({_OPERATING_POINTS})
"""

RANKING_METRICS = f"""
WITH ranks AS (
    SELECT model_name, y_true, rank() OVER (PARTITION BY model_name ORDER BY score)
                               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM ({SCORED_CASES})
), areas AS (
    SELECT model_name, sum(y_true)::BIGINT AS n_positive, sum(1 - y_true)::BIGINT AS n_negative,
           (sum(y_true * midrank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM ranks
    GROUP BY model_name
), steps AS (
    SELECT model_name, precision * (recall - lag(recall, 1, 0) OVER (PARTITION BY model_name ORDER BY point_no)) AS step
    FROM ({PR_CURVES})
)
SELECT *
FROM areas
JOIN (SELECT model_name, coalesce(sum(step), 0) AS average_precision FROM steps GROUP BY ALL) USING (model_name)
"""

BEST_THRESHOLDS = f"""
SELECT model_name, threshold, {_RATES}, tp, fp, fn, tn
FROM ({_OPERATING_POINTS})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
"""

LEADERBOARD = f"""
SELECT model_name, row_number() OVER (ORDER BY f1 DESC, model_name)::INTEGER AS rank, rank <= 4 AS finalist,
       tp + fp + fn + tn AS n_cases, f1, recall, precision, accuracy, roc_auc, average_precision
FROM ({BINARY_METRICS}) JOIN ({RANKING_METRICS}) USING (model_name)
"""

CASES_PER_RISK_TIER = f"""
WITH tiers AS (
    SELECT model_name, threshold, unnest(['alto', 'moderado', 'bajo']) AS riesgo FROM ({BEST_THRESHOLDS})
)
SELECT t.model_name, riesgo, count(case_id) AS n_cases, count(*) FILTER (y_true = 1) AS n_stunted,
       100 * avg(y_true) AS pct_stunted
FROM tiers t
LEFT JOIN ({SCORED_CASES}) c ON c.model_name = t.model_name
    AND riesgo = CASE WHEN score >= threshold THEN 'alto' WHEN score >= 0.4 THEN 'moderado' ELSE 'bajo' END
GROUP BY ALL
"""
