"""The job catalogue: each report and job as a function of (spark, tables root)."""
