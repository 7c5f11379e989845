-- Feature, dataset and target drift with alerts.
WITH r AS (SELECT pair, feature, statistic, drifted FROM (@data_drift@)
           UNION ALL SELECT pair, 'target', statistic, drifted FROM (@target_drift@))
SELECT *, coalesce(CASE WHEN feature = '*' THEN statistic ELSE CAST(drifted AS DOUBLE) END > 0.1, false) AS alert FROM r
