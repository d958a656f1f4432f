"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, column: str = "doc_id") -> Column:
    """A row's fold from 0: crc32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def schema_with(df: DataFrame, added: str) -> str:
    """The columns of ``df`` and then ``added``, as a schema string."""
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join([*own, added])
