"""JSON text columns: canonical form and the supported-asset list of a pool."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_json(c: Column | str) -> Column:
    """One text per JSON value: compact, keys sorted.

    Two texts that parse to the same value (key order and spacing aside) get
    the same form. Text that is not valid JSON is kept verbatim, NULL stays NULL.
    """
    c = _col(c)
    return F.coalesce(F.to_json(F.try_parse_json(c)), c)


def json_array(c: Column | str) -> Column:
    """Elements of a JSON array text as ``array<variant>``; NULL unless the text is a valid array."""
    return F.try_variant_get(F.try_parse_json(_col(c)), "$", "array<variant>")


def asset_elements(c: Column | str) -> Column:
    """The ``asset`` field of every element of a JSON array text, as an array of strings.

    An element without the field (or not an object) gives NULL; text that is
    not a JSON array gives NULL.
    """
    return F.transform(json_array(c), lambda e: F.try_variant_get(e, "$.asset", "string"))
