"""Reference SQL for the reports, as DuckDB queries over the input tables.

Each ``sql/NAME.sql`` states what the report ``NAME`` returns, over views
named after the input tables.  The tests run both and compare rows.
"""

from __future__ import annotations

from importlib import resources

from crowdlens.config import STRICT, ClusterConfig


def reference_sql_names() -> list[str]:
    folder = resources.files("crowdlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, config: ClusterConfig = STRICT) -> str:
    """The query for ``name``, with the thresholds of ``config`` filled in."""
    text = resources.files("crowdlens.plans").joinpath("sql", f"{name}.sql").read_text()
    return text.replace("{community_min}", str(config.community_min)).replace("{author_min}", str(config.author_min))
