"""DataFrame operators: decode, validate, lines, totals, running totals, merges."""
