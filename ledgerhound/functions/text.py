"""String expressions."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    lit,
    regexp_replace,
    when,
)

# The lookbehind keeps matching time linear on long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def format_template(template: str, **values: Column) -> Column:
    """Fill a template's ``{name}`` placeholders. Returns null if any substituted value is null."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            parts.append(values[field].cast("string"))
    return concat(*parts)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
