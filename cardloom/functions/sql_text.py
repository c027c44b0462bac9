"""Literal and identifier quoting for SQL with no DataFrame equivalent, such as view definitions."""


def sql_literal(value: object) -> str:
    """Quote a value as a SQL string literal, escaping ``$`` to prevent variable substitution."""
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Quote each part of a simple or qualified identifier with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
