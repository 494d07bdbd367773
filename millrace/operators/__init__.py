"""DataFrame operators: histograms, call rules, joins, itemsets and sketches."""
