"""DuckDB reference queries for fold assignment and the evaluation of stored predictions."""

from comeback.plans.common_sql import comma_join, statement


def _grouped_auc_sql(group_cols: str, source: str) -> str:
    """Build a per-group AUC query from the rank sum of positives, using average ranks for ties."""
    return f"""
        SELECT {group_cols}, count(*) FILTER (label = 1) AS positives,
            count(*) FILTER (label = 0) AS negatives,
            (sum(mid_rank * label) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS mid_rank
              FROM {source})
        GROUP BY {group_cols}"""


STRATIFIED_FOLDS_SQL = """
    SELECT snapshot_id, user_id, label,
        (ntile(5) OVER (PARTITION BY label ORDER BY snapshot_id, user_id) - 1)::INT AS fold
    FROM model_examples WHERE label IN (0, 1)"""

FOLD_AUC_SQL = statement(_grouped_auc_sql("fold", "scored_examples"))

_ENSEMBLE = """(SELECT snapshot_id, user_id, label, round(avg(probability), 12) AS probability
    FROM scored_examples GROUP BY 1, 2, 3)"""
ENSEMBLE_AUC_SQL = statement(f"""
    SELECT snapshot_id, any_value(e.positives + e.negatives) AS example_count,
        count(f.auc) AS fold_count, avg(f.auc) AS mean_auc, min(f.auc) AS min_auc,
        max(f.auc) AS max_auc, any_value(e.auc) AS ensemble_auc
    FROM ({_grouped_auc_sql("snapshot_id, fold", "scored_examples")}) f
    JOIN ({_grouped_auc_sql("snapshot_id", _ENSEMBLE)}) e USING (snapshot_id)
    GROUP BY 1""")

FOLD_MEANS_SQL = f"""
    SELECT snapshot_id, user_id,
        {comma_join(f"max(p) FILTER (fold = {k}) AS prob_{k}" for k in range(5))},
        count(p) AS fold_count, avg(p) AS mean_prob
    FROM (SELECT DISTINCT snapshot_id, user_id, fold,
              if(fold BETWEEN 0 AND 4 AND probability BETWEEN 0 AND 1, probability, NULL) AS p
          FROM prior_scores)
    GROUP BY 1, 2"""

LATEST_SCORES_SQL = f"""
    SELECT user_id AS userid, mean_prob AS probability FROM ({FOLD_MEANS_SQL})
    WHERE fold_count > 0 AND snapshot_id = (SELECT max(snapshot_id) FROM prior_scores)"""
