"""JSON text read as variants, which keep text and numbers apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsed behind each value, so that text after the value is noticed.
_END = "end of value"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_objects(text: Column | str) -> Column:
    """Variant of a list with the value of `text` first; null if that is no valid JSON.

    Repeated keys are refused unless the session allows them, see
    `session.configure`. Keep the result in a column of its own and read it
    with the functions below, so the text is parsed once.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))


def is_object(parsed: Column | str, text: Column | str) -> Column:
    """Whether `text` is one JSON object and nothing else, blanks around it aside."""
    whole = F.try_variant_get(parsed, "$[1]", "string") == _END
    return F.coalesce(whole & _col(text).rlike(r"^\s*\{"), F.lit(False))


def text_at(parsed: str, path: str) -> Column:
    """The text at a path of the object, such as `.process.serviceName`; null if it is missing or not text."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$[0]{path}", "variant"))
    return F.when(kind == "STRING", F.try_variant_get(parsed, f"$[0]{path}", "string"))


def value_at(parsed: str, path: str, kind: str) -> Column:
    """The value at a path of the object as a Spark type; null if it is missing or can't be one."""
    return F.try_variant_get(parsed, f"$[0]{path}", kind)
