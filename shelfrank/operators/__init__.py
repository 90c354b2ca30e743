"""DataFrame operators: rollups, joins, features, splits, metrics, ranking, boosting."""
