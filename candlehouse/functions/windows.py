"""SQL window clauses over daily rows, partitioned by symbol.

Only daily rows are partitioned by symbol. Each symbol has at most one row per calendar day,
regardless of its bar count, so heavily traded symbols don't cause data skew. All clauses share
the same partitioning and ordering, so they need only one shuffle and one sort.
"""

_SYMBOL_WINDOW_SPEC = "PARTITION BY symbol ORDER BY date"

ORDERED_WINDOW = f"OVER ({_SYMBOL_WINDOW_SPEC})"
CUMULATIVE_WINDOW = (
    f"OVER ({_SYMBOL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
PRECEDING_ROWS_WINDOW = (
    f"OVER ({_SYMBOL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
SYMBOL_WINDOW = "OVER (PARTITION BY symbol)"


def trailing_window(num_rows: int) -> str:
    """Return a window of ``num_rows`` rows ending at the current row. Missing dates don't count."""
    if num_rows < 1:
        raise ValueError(f"a window needs at least one row, not {num_rows}")
    return f"OVER ({_SYMBOL_WINDOW_SPEC} ROWS BETWEEN {num_rows - 1} PRECEDING AND CURRENT ROW)"
