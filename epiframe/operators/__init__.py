"""Row-level and grouped operators over the panel: cleaning, metrics, rules, profiling."""
