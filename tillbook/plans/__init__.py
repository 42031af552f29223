"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries only select input tables and dates, and delegate processing to operators and jobs. Queries
that write data accept an ``output`` directory, which defaults to a new scratch directory.

Most queries have a ``.sql`` file with a DuckDB reference implementation that is not designed to
scale. The tests compare the results of the two.
"""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

# Default query dates: the close of the 2025 business year, and the starts of its second half and
# last quarter, which are the cutoffs for model backtests.
YEAR_CLOSE = date(2026, 1, 1)
SECOND_HALF_START = date(2025, 7, 1)
LAST_QUARTER_START = date(2025, 10, 1)
# Customer data is retained for two years after the customer's last activity.
RETENTION_START = date(2024, 1, 1)


def load_sql(name: str) -> str:
    """Load a query's SQL, replacing each ``{{other}}`` include with the SQL for ``other``."""
    sql_paths = list(Path(__file__).parent.glob(f"*/{name}.sql"))
    if not sql_paths:
        raise KeyError(f"No SQL states {name!r}.")
    return expand_includes(sql_paths[0].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), sql)
