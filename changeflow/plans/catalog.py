"""Discover named queries and load their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


class _SqlTemplate(Template):
    """SQL template in which ``@name`` expands to the query in ``shared/name.sql``."""

    delimiter = "@"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules([str(_PLANS_DIR)]) if info.ispkg
    ]
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def expected_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL over the same tables, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_sql(path) if path.exists() else None


def _render_sql(path: Path) -> str:
    template = _SqlTemplate(path.read_text(encoding="utf-8"))
    names = template.get_identifiers()
    shared_sql = {
        name: _render_sql(_PLANS_DIR / "shared" / f"{name}.sql") for name in names
    }
    return template.substitute(shared_sql)
