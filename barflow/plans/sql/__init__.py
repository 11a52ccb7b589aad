"""Reference DuckDB SQL that defines each job's expected output from the input tables.

Each file is named after the result it defines, and a ``{name}`` placeholder expands to the definition of that name. The
queries favor obvious correctness over performance; the tests compare the Spark jobs against them.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def render_definition(name: str) -> str:
    """Return a self-contained SQL statement, recursively inlining referenced definitions as subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{render_definition(match[1])})", template
    )
