"""Rendering a record as one display line, ``Label(a=1, b=x)``, on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.schema import col


def render_record(label: str, names: list[str], null_text: str = "null") -> Column:
    """``label(name1=value1, name2=value2)`` with values inserted as written and null as ``null``."""
    parts = [F.lit(f"{label}(")]
    for i, name in enumerate(names):
        parts.append(F.lit(("" if i == 0 else ", ") + f"{name}="))
        parts.append(F.coalesce(col(name).cast("string"), F.lit(null_text)))
    parts.append(F.lit(")"))
    return F.concat(*parts)
