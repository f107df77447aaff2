"""The named queries stated plainly in DuckDB SQL, without regard for scale. The tests compare the two.

A statement reads the input tables by name, and includes another statement as `${its_name}`.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """The names of all statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """One statement, with those that it includes filled in."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda included: f"({statement(included[1])})", text)
