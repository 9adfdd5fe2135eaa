WITH labelled AS (SELECT DISTINCT building_id, anomaly_date FROM anomaly_labels),
flagged AS (SELECT building_id, reading_date FROM ${curated_energy_load} WHERE is_statistical_outlier),
counts AS (
    SELECT (SELECT count(*) FROM labelled) AS labelled_days,
           (SELECT count(*) FROM flagged) AS flagged_days,
           (SELECT count(*) FROM (SELECT * FROM flagged INTERSECT SELECT * FROM labelled)) AS caught_days
)
SELECT *, coalesce(caught_days / nullif(flagged_days, 0), 0) AS precision_score,
       coalesce(caught_days / nullif(labelled_days, 0), 0) AS recall_score,
       coalesce(2 * caught_days / nullif(flagged_days + labelled_days, 0), 0) AS f1_score
FROM counts
