"""Declared layout of the five raw input tables.

Each table has a fixed Spark schema, a declared key, a set of required
columns and a set of text columns that ingest cleans.  The registry is the
single place that names the raw tables of each split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SPLITS = ("train", "test")


@dataclass(frozen=True)
class TableSpec:
    """Layout of one logical input table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    text: tuple[str, ...] = ()
    # Whether the table exists in the scoring split as well (labels do not).
    has_test_split: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def integer_columns(self) -> list[str]:
        return [
            f.name
            for f in self.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType))
        ]

    def source_name(self, split: str) -> str:
        """File stem of the raw table for a split: ``user_actions`` or ``user_actions_test``."""
        if split not in SPLITS:
            raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
        if split == "test":
            if not self.has_test_split:
                raise ValueError(f"{self.name} has no scoring-split table")
            return f"{self.name}_test"
        return self.name


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACTIONS = TableSpec(
    name="user_actions",
    schema=_schema(
        ("userid", T.LongType()),
        ("actionType", T.IntegerType()),
        ("actionTime", T.LongType()),
    ),
    key=("userid", "actionTime"),
    required=("userid", "actionTime"),
)

ORDERS = TableSpec(
    name="order_history",
    schema=_schema(
        ("userid", T.LongType()),
        ("orderid", T.LongType()),
        ("orderTime", T.LongType()),
        ("orderType", T.IntegerType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("continent", T.StringType()),
    ),
    key=("orderid",),
    required=("userid", "orderid"),
    text=("city", "country", "continent"),
)

COMMENTS = TableSpec(
    name="user_comments",
    schema=_schema(
        ("userid", T.LongType()),
        ("orderid", T.LongType()),
        ("rating", T.DoubleType()),
        ("tags", T.StringType()),
        ("commentsKeyWords", T.StringType()),
    ),
    key=("orderid",),
    required=("userid", "orderid"),
    text=("tags", "commentsKeyWords"),
)

PROFILES = TableSpec(
    name="user_profiles",
    schema=_schema(
        ("userid", T.LongType()),
        ("gender", T.StringType()),
        ("province", T.StringType()),
        ("age", T.StringType()),
    ),
    key=("userid",),
    required=("userid",),
    text=("gender", "province", "age"),
)

# Labels are declared with key (userid, orderType); ingest keeps one label per
# user, so a user with two distinct labels is a key clash on userid.
LABELS = TableSpec(
    name="future_orders",
    schema=_schema(
        ("userid", T.LongType()),
        ("orderType", T.IntegerType()),
    ),
    key=("userid",),
    required=("userid", "orderType"),
    has_test_split=False,
)

TABLES: dict[str, TableSpec] = {
    s.name: s for s in (ACTIONS, ORDERS, COMMENTS, PROFILES, LABELS)
}

# Output layout of the 17-column feature table, in order.
FEATURE_COLUMNS = (
    "response",
    "userid",
    "province",
    "age",
    "bought1",
    "bought0",
    "ordnum",
    "avgrt",
    "cmtnum",
    "maxact",
    "numactall",
    "numact24",
    "numact59",
    "act59",
    "ordrate24",
    "ordrate59",
    "ordrateall",
)

# The model's inputs: every feature column except the label and the id.
MODEL_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in ("response", "userid"))
