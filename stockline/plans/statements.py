"""Reference SQL of the jobs, read from the ``.sql`` files beside the operators.

Each file states in DuckDB SQL what the job of the same name returns with its
default parameters, over views named like the tables. The statements are
used to test the Spark jobs; they are not part of any job.
"""

from __future__ import annotations

from importlib import resources


def reference_statements() -> dict[str, str]:
    """Statement text by job name."""
    folder = resources.files("stockline.operators") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
