"""Text renderings of rows, keyed rows and topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logferry.functions.text import BRACKET_DELIMITER


def _as_text(c: Column) -> Column:
    return c.cast("string")


def bracketed_row(*cols: Column | str) -> Column:
    """``[a,b,null]``: the values in order, joined by commas, NULL written ``null``, unquoted."""
    values = [_as_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.concat(F.lit("["), F.array_join(F.array(*values), ",", "null"), F.lit("]"))


def delimited_row(*cols: Column | str, delimiter: str = BRACKET_DELIMITER) -> Column:
    """The values joined by the log delimiter, NULL written as empty: the form topic parsers read."""
    values = [F.coalesce(_as_text(F.col(c) if isinstance(c, str) else c), F.lit("")) for c in cols]
    return F.array_join(F.array(*values), delimiter)


def trace_line(offset: Column | str, key: Column | str, value: Column | str) -> Column:
    """``offset = 5, key = k, value = x``, with a NULL key or value written ``null``."""
    o, k, v = (F.col(c) if isinstance(c, str) else c for c in (offset, key, value))
    return F.format_string(
        "offset = %d, key = %s, value = %s", o, F.coalesce(k, F.lit("null")), F.coalesce(v, F.lit("null"))
    )


def keyed_row_json(row_key: Column | str, cells: Column | str) -> Column:
    """``{"row_key": .., "cells": {"family:qualifier": value}}`` from an array of current cells."""
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    cs = F.col(cells) if isinstance(cells, str) else cells
    entries = F.transform(cs, lambda c: F.struct(F.concat(c["family"], F.lit(":"), c["qualifier"]), c["value"]))
    return F.to_json(F.struct(rk.alias("row_key"), F.map_from_entries(entries).alias("cells")))


def keyed_row_summary(row_key: Column | str, cells: Column | str) -> Column:
    """The keyed store's debug form: coordinates, time and value length of each cell, no values.

    ``keyvalues={r/cf:q/5/Put/vlen=3/seqid=0, ...}`` with cells in the order given.
    """
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    cs = F.col(cells) if isinstance(cells, str) else cells
    parts = F.transform(
        cs,
        lambda c: F.concat(
            rk,
            F.lit("/"),
            c["family"],
            F.lit(":"),
            c["qualifier"],
            F.lit("/"),
            c["ts_ms"].cast("string"),
            F.lit("/Put/vlen="),
            F.octet_length(c["value"]).cast("string"),
            F.lit("/seqid=0"),
        ),
    )
    return F.concat(F.lit("keyvalues={"), F.array_join(parts, ", "), F.lit("}"))
