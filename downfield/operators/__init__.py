"""DataFrame-in, DataFrame-out operators: dedup, panels, form, games, screening, models, markets, quality."""
