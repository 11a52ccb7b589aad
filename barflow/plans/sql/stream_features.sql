-- The streaming job ends with the same table as the batch job.
SELECT * FROM {build_features}
