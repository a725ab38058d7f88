"""Typed columns from JSON texts whose fields are not known beforehand."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def typed_fields(rows: DataFrame, json_col: str) -> DataFrame:
    """Replaces ``json_col`` by one column ``<json_col>_<field>`` per field of its objects.

    The types fit all rows: a field that holds numbers of several sizes gets the wider type, and one
    that holds, say, both numbers and texts stays a ``variant`` with every value as it was.  A row
    without a field has NULL there.  Texts that are not JSON objects are kept in
    ``<json_col>_other``, which is NULL elsewhere.
    """
    parsed = F.try_parse_json(json_col)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))
    fields = F.when(is_object, parsed)
    found = rows.agg(F.schema_of_variant_agg(fields)).first()[0]
    kept = [F.col(c) for c in rows.columns if c != json_col]
    other = F.when(~is_object, F.col(json_col)).alias(f"{json_col}_other")
    if not found.startswith("OBJECT<"):
        return rows.select(*kept, other)
    # quoted names stay as they are
    ddl = re.sub(r"`(?:[^`]|``)*`|\bOBJECT<|: VOID\b", lambda m: {"OBJECT<": "STRUCT<", ": VOID": ": STRING"}.get(m[0], m[0]), found)
    typed = fields.cast(ddl)
    names = rows.select(typed.alias("fields")).schema["fields"].dataType.names
    return rows.select(*kept, *[typed.getField(n).alias(f"{json_col}_{n}") for n in names], other)
