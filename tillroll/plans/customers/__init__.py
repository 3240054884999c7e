"""Customer analytics: metrics, cohorts and segments."""
