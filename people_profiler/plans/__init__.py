"""Query plans over person records: the profile report, comparisons, quality checks, SQL requests and staleness."""
