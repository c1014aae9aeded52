"""DuckDB statements stating what some jobs return, for testing.

Each ``<job>.sql`` beside the job code computes the same rows as the job over
views named after the tables.  Jobs whose result depends on a trained model
or a hash-driven draw have no statement; they are checked by their laws.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the jobs."""
    folder = resources.files("tabrisk.plans")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
