"""Resolve one store category per app from the categories recorded on its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import argmax_by
from coplay.functions.nulls import all_not_null


def get_primary_categories(runs: DataFrame) -> DataFrame:
    """Return the most frequent category ``gp`` per ``pkgname``, omitting apps without one."""
    counts = runs.filter(all_not_null("pkgname", "gp")).groupBy("pkgname", "gp").count()
    return counts.groupBy("pkgname").agg(
        argmax_by(F.col("gp"), F.col("count")).alias("gp")
    )
