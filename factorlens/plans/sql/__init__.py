"""Reference SQL (DuckDB dialect) that states what each screen returns.

Each file is named for the query it restates and runs over the stored tables
registered as views under their own names. Tests compare the Spark result
with it. DuckDB divides and averages decimals as doubles, so every rounded
figure is cast to ``decimal(30,10)`` before ``round``, which restores the
exact half-away-from-zero result the Spark plan computes on decimals.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
