"""DuckDB statements of what the reports return, over the landed tables
registered as views under their own names.

They restate each report in another engine's SQL so tests can compare the
Spark jobs with an independent formulation. A report's run-time column
(``created_date``) has no counterpart in its statement. A statement file may start
with ``-- uses: <state>``, naming shared CTEs (the folded processed tables
or the stored legacy tables) placed in front of it.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("paddock.plans") / "sql"
_STATES = ("archive_state", "legacy_state")


def names() -> list[str]:
    """Reports that have a reference statement."""
    return sorted(
        p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in _STATES
    )


def statement(name: str) -> str:
    """The complete statement of one report."""
    body = (_SQL / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    states = [s.strip() for s in first[len("-- uses:") :].split(",")]
    ctes = ",\n".join((_SQL / f"{s}.sql").read_text().strip() for s in states)
    return f"WITH\n{ctes}\n{body}"
