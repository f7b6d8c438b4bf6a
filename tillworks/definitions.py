"""Reference DuckDB SQL for each query, used to verify results without Spark.

Each query's SQL is stored in `sql/<query>.sql` in its package. It is written for clarity rather than scale,
and shares no code with the Spark jobs. A `-- uses: <name> [parameter=value ...]` directive prepends the
common table expressions (CTEs) from `sql/shared/<name>.sql`.
"""

import re
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (\w+)(.*)$", re.MULTILINE)
_DEFAULTS_PATTERN = re.compile(r"^-- defaults:(.*)$", re.MULTILINE)


def _shared(name: str, overrides: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/shared/{name}.sql")
    sql = path.read_text()
    parameters = dict(
        pair.split("=", 1)
        for pair in " ".join([*_DEFAULTS_PATTERN.findall(sql), overrides]).split()
    )
    return Template(sql).substitute(parameters).strip()


def assemble_sql(sql: str) -> str:
    """Expand any `-- uses:` directives to produce a self-contained SQL statement."""
    ctes = ",\n".join(
        _shared(name, overrides) for name, overrides in _USES_PATTERN.findall(sql)
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load and assemble the `.sql` files from the library and `extra_dirs`, keyed by file stem."""
    sql_dirs = [*_PACKAGE_DIR.glob("*/sql"), *extra_dirs]
    return {
        path.stem: assemble_sql(path.read_text())
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }
