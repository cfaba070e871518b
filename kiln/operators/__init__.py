"""DataFrame operators: series joins and windows, preparation, metrics, summaries,
matrices, regression and dense networks."""
