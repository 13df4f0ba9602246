"""Tuning thresholds for the amount of work per task.

These values control partitioning and the choice between two exact algorithms. They never affect
results. Operators read them at call time, so jobs and tests can override them.
"""

# Maximum rows per key in a single task before the key is split.
ROWS_PER_TASK = 250_000

# Maximum comparisons per join key in a single task before the key is treated as skewed.
PAIRS_PER_TASK = 4_000_000

# Maximum rows in a broadcast table.
BROADCAST_ROWS = 500_000

# Bytes of rows a task buffers before compressing them into one chunk per group.
TARGET_CHUNK_BYTES = 16 * 2**20

# Maximum terms of a word list to inline as literals in a query plan.
INLINE_TERMS = 2_000

# Maximum points per cell to compare by brute force; denser cells are first probed through their boundary.
POINTS_PER_CELL = 12

# Maximum candidate words per blocking key in spelling comparisons; larger blocks are split using longer keys.
WORDS_PER_KEY = 128

# Each file of a stored table holds at most FILE_ROWS_PER_ROOT * sqrt(table row count) rows.
FILE_ROWS_PER_ROOT = 32
