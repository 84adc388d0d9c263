"""DataFrame-to-DataFrame operators: cohorts, mining, ranking, clustering and statistics."""
