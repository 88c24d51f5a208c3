"""DuckDB queries for catalog-driven feature selection on a matrix with features f01 to f40."""

_FEATURES = [f"f{number:02d}" for number in range(1, 41)]

IMPORTANT_FEATURES_SQL = f"""
    WITH chosen AS (
        SELECT coalesce(list(feature_name ORDER BY feature_name), []) AS names FROM feature_catalog
        WHERE importance >= 1 AND feature_name IN {_FEATURES})
    SELECT snapshot_id, user_id, label, coalesce(array_to_string(names, ','), '') AS feature_names,
        list_select([{", ".join(_FEATURES)}], [list_position({_FEATURES}, name) FOR name IN names])
            AS feature_values
    FROM (SELECT *, (SELECT names FROM chosen) AS names FROM model_examples)"""

_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature_name, count({name}) FILTER (label IN (0, 1)) AS in_train,
            count({name}) AS in_all FROM model_examples"""
    for name in _FEATURES
)
SELECTION_STATUS_SQL = f"""
    SELECT feature_name,
        CASE WHEN passes IS NULL THEN 'uncatalogued' WHEN NOT passes THEN 'rejected'
             WHEN in_all IS NULL THEN 'missing' ELSE 'selected' END AS status,
        if(passes, in_train, NULL) AS train_filled,
        if(passes, in_all - in_train, NULL) AS score_filled
    FROM (SELECT feature_name, coalesce(importance >= 1 AND abs(r_value) >= 0.01
                     AND NOT isnan(r_value) AND p_value <= 0.05, false) AS passes
          FROM feature_catalog)
    FULL JOIN ({_NON_NULL_COUNTS_SQL}) USING (feature_name)"""
