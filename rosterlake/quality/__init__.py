"""Data quality: rules, suites that store their failures, the quality gate and source freshness checks."""
