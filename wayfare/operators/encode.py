"""Province dictionary and profile encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.encode import parse_age
from wayfare.operators.ranking import dense_codes


def province_codes(train_profiles: DataFrame) -> DataFrame:
    """Distinct cleaned training provinces numbered from 0 in code point order.

    Fitted on the training split only and reused for scoring, so both splits
    share one encoding.  ``''`` and other non-NULL spellings are ordinary values.
    """
    return dense_codes(train_profiles, "province", "code")


def province_code(profiles: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``province`` by its dictionary code; NULL or unseen gives -1.

    The dictionary holds one row per distinct province, so Catalyst broadcasts
    it whenever its measured size is under the broadcast threshold and falls
    back to a shuffled join otherwise.
    """
    joined = profiles.join(codes, "province", "left")
    return joined.withColumn("province", F.coalesce(F.col("code"), F.lit(-1))).drop("code")


def encode_profiles(profiles: DataFrame, codes: DataFrame) -> DataFrame:
    """``userid, gender, province, age`` with province coded and age as a decade integer."""
    coded = province_code(profiles, codes)
    return coded.select(
        "userid", "gender", F.col("province").cast("int"), parse_age("age").alias("age")
    )
