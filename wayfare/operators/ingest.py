"""Ingest: validate a raw table and clean its text columns.

Validation works on the values as read; text is cleaned only afterwards, so
two raw rows that differ only in padding are distinct rows (and clash if they
share a key), exactly as the stored raw data says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import clean_text, flatten_keywords
from wayfare.operators.validate import Validated, validate
from wayfare.sources.schemas import COMMENTS, TableSpec


def clean_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the text cleaning of ``spec`` to a frame of its declared columns."""
    exprs = []
    for name in spec.columns:
        if name not in spec.text:
            exprs.append(F.col(name))
        elif spec is COMMENTS and name == "commentsKeyWords":
            exprs.append(flatten_keywords(clean_text(name)).alias(name))
        else:
            exprs.append(clean_text(name).alias(name))
    return df.select(*exprs)


@dataclass
class Ingested:
    """Cleaned rows and quarantined rows of one raw table."""

    spec: TableSpec
    validated: Validated

    @property
    def clean(self) -> DataFrame:
        return clean_columns(self.validated.clean, self.spec)

    @property
    def quarantine(self) -> DataFrame:
        return self.validated.quarantine

    @property
    def annotated(self) -> DataFrame:
        return self.validated.annotated


def ingest(raw: DataFrame, spec: TableSpec) -> Ingested:
    """Validate ``raw`` against ``spec``; see :mod:`wayfare.operators.validate`."""
    return Ingested(spec, validate(raw, spec))
