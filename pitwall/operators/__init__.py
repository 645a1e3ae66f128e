"""Generic DataFrame operators that Spark lacks as one call: range and as-of
joins, exact quantiles, per-group top-k, segmented running sums and table
statistics.  Each is a composition of built-in operators that partitions well."""
