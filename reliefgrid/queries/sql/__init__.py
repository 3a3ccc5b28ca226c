"""DuckDB SQL reference implementations of the queries, over views named after the tables."""

from importlib import resources
from string import Template

from reliefgrid.schemas import FIVE_W

_SQL_FILES = resources.files(__name__)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

# Values for ``$name`` placeholders. Any other name expands to the statement in ``<name>.sql``.
_TEMPLATE_CONSTANTS = {
    "report_columns": ", ".join(FIVE_W.names),
    "space": _WHITESPACE_PATTERN,
    "padding": f"^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$",
    "number": rf"^{_WHITESPACE_PATTERN}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_WHITESPACE_PATTERN}*$",
}


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return _SQL_FILES.joinpath(f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Render ``<name>.sql``, recursively expanding the statements that it references."""
    template = Template(
        _SQL_FILES.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    substitutions = {
        key: _TEMPLATE_CONSTANTS.get(key) or render_statement(key)
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
