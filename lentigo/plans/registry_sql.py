"""DuckDB reference queries for the model store jobs."""

MODEL_CATALOG = r"""
    WITH parts AS (SELECT *, string_split(path, '/') AS part FROM model_files),
    listed AS (
        SELECT *, regexp_extract(part[3], '[0-9]+') AS fold, NULL AS model_seed, NULL AS set_no FROM parts
        WHERE regexp_full_match(path, 'model_exp10[12](_[2-5])?/pt/img_model_[0-9]{1,9}\.pt')
        UNION ALL
        SELECT *, part[3][6:], part[4][12:], regexp_extract(part[5], '[0-9]+') FROM parts
        WHERE starts_with(part[5], part[2] || '_') AND regexp_full_match(path,
            'model_exp20[12](_[2-5])?/[a-z]+/fold_[0-9]{1,9}/model_seed_[0-9]{1,9}/'
            || '(lgb_[0-9]{1,9}\.txt|xgb_[0-9]{1,9}\.json|catb_[0-9]{1,9}\.cbm)')
    ), placed AS (
        SELECT file_id, path, part[1][12]::INT AS pattern, part[2] AS family,
            coalesce(TRY_CAST(part[1][14] AS INT), 1) AS split_no,
            fold::INT AS fold, model_seed::INT AS model_seed, set_no::INT AS set_no
        FROM listed
    )
    SELECT *, (row_number() OVER (PARTITION BY pattern, family ORDER BY split_no, path, file_id) - 1)::INT AS load_order
    FROM placed
"""

DEPLOYED_NODES = f"""(
    SELECT * EXCLUDE (nodes), unnest(nodes, recursive := true)
    FROM ({MODEL_CATALOG}) JOIN tree_models USING (file_id) WHERE family <> 'pt'
)"""

MODEL_STORE = f"""
    SELECT file_id, pattern, family, split_no, fold, model_seed, set_no, count(DISTINCT tree)::INT AS n_trees,
        count(feature)::INT AS n_splits, (count(*) - count(feature))::INT AS n_leaves,
        floor(log2(max(node)))::INT AS max_depth, base_margin,
        sum(IF(feature IS NULL, abs(leaf), 0)) AS leaf_abs_sum,
        sum(IF(feature IS NULL, 0, abs(threshold))) AS threshold_abs_sum
    FROM {DEPLOYED_NODES} GROUP BY ALL
"""

FEATURE_USAGE = f"""
    SELECT *, n_splits / sum(n_splits) OVER (PARTITION BY pattern, family) AS share,
        (row_number() OVER (PARTITION BY pattern, family ORDER BY n_splits DESC, feature))::INT AS place
    FROM (
        SELECT pattern, family, feature, count(*) AS n_splits, count(*) FILTER (node = 1) AS n_root_splits,
            count(DISTINCT file_id) AS n_models
        FROM {DEPLOYED_NODES} WHERE feature IS NOT NULL GROUP BY ALL
    )
"""
