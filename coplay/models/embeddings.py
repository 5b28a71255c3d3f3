"""Game embeddings in which games with similar player bases are close together.

Each game is initialized with a random vector, then iteratively updated to the weighted mean of its
top co-played games (Chen et al., "Fast and accurate network embeddings via very sparse random
projection", 2019). The vectors stay distributed, so they never have to fit on one machine.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.operators.baskets import Baskets
from coplay.operators.graph import personalized_pagerank
from coplay.operators.nearest import nearest_by_cosine
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import replace_table
from coplay.sources.workspace import materialize, create_scratch_folder, scratch_scope

# Restart weight of a game's initial random vector. Ensures that isolated games get a vector too.
OWN_SHARE = 0.02

# Nearest-neighbour search prunes candidates that could improve the cosine by at most this much.
NEAREST_SLACK = 0.0009


def embed_games(
    baskets: Baskets, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Return ``pkgname``, ``players`` and an L2-normalized ``embedding`` for every indexed game."""
    weight = F.col("cosine") / F.sum("cosine").over(Window.partitionBy("app1"))
    edges = baskets.closest().select("app2", "app1", weight).toDF("src", "dst", "share")
    axes = {
        f"axis{axis}": F.xxhash64("node", F.lit(axis)) / 2.0**63
        for axis in range(dimensions)
    }
    initial = baskets.apps.rows.select(F.col("app").alias("node")).withColumns(axes)
    smoothed = personalized_pagerank(
        materialize(edges, "edges"), initial, list(axes), iterations, OWN_SHARE
    )
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform("raw", lambda x: x / F.col("length"))
    raw_vectors = smoothed.select(
        F.col("node").alias("app"), F.array(*axes).alias("raw")
    )
    games = baskets.apps.name(raw_vectors.withColumn("length", norm))
    return games.select(
        "pkgname", F.col("num").alias("players"), normalized.alias("embedding")
    )


def write_embeddings(baskets: Baskets, path: str, min_players: int = 5) -> DataFrame:
    """Write and read back a table of each game's ``players``, ``embedding`` and ``nearest``."""
    filtered_baskets = replace(baskets, apps=baskets.apps.at_least(min_players))
    with scratch_scope():
        games = materialize(embed_games(filtered_baskets), "vectors")
        vectors = games.select("pkgname", "embedding").toDF("name", "vector")
        nearest = nearest_by_cosine(vectors, NEAREST_SLACK).selectExpr(
            "name AS pkgname", "nearest"
        )
        return replace_table(
            games.join(nearest, "pkgname"), path, file_format="parquet"
        )


def game_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-dimensional embeddings and nearest neighbours for games with 5+ active players."""
    runs = Inputs(spark, data_dir, dated=False).runs
    output_dir = create_scratch_folder(spark, "model")
    with scratch_scope():
        return write_embeddings(Baskets.of_runs(runs), f"{output_dir}/embeddings")
