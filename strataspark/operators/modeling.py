"""Learning from the survey points: depth models, depth domains and gridded surfaces.

Model statistics are grouped sums with partial aggregation and the models are applied
through equi-joins, so training and scoring stay inside Spark's JVM operators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from strataspark.functions.numeric import bin_index, is_finite
from strataspark.plans.stored import store

FEATURES = ("easting", "northing", "aem_dem")

_DOMAIN_COLUMNS = (
    "survey_name", "survey_line", "vertex", "boundary_name", "age_type", "easting", "northing",
    "longitude", "latitude", "depth",
)


def _finite(*names: str):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(is_finite(F.col(n)), F.lit(False))
    return cond


def _keyed(rows: DataFrame, cell_m: float, band_m: float) -> DataFrame:
    return rows.withColumns({
        "cx": bin_index("easting", cell_m), "cy": bin_index("northing", cell_m),
        "tz": bin_index("aem_dem", band_m),
    })


def _cell_model(rows: DataFrame, cell_m: float, band_m: float) -> dict[str, DataFrame]:
    """Sums behind the hierarchical depth model fitted on ``rows``."""
    keyed = _keyed(rows, cell_m, band_m)
    return {
        "boundary": keyed.groupBy("boundary_name").agg(
            F.count(F.lit(1)).alias("n1"), F.avg("depth").alias("mu")),
        "cell": keyed.groupBy("boundary_name", "cx", "cy").agg(
            F.count(F.lit(1)).alias("n2"), F.sum("depth").alias("s2")),
        "band": keyed.groupBy("boundary_name", "cx", "cy", "tz").agg(
            F.count(F.lit(1)).alias("n3"), F.sum("depth").alias("s3")),
    }


def _predict(rows: DataFrame, model: dict[str, DataFrame], cell_m: float, band_m: float,
             prior: float) -> DataFrame:
    """Attach the boundary mean ``mu`` and the model prediction ``pred`` to ``rows``.

    The prediction shrinks the mean of the row's (position cell, terrain band) towards
    the mean of its position cell, and that towards the boundary mean, each with
    ``prior`` pseudo-rows; unseen cells fall back to the level above.
    """
    joined = (
        _keyed(rows, cell_m, band_m)
        .join(model["boundary"], "boundary_name", "inner")
        .join(model["cell"], ["boundary_name", "cx", "cy"], "left")
        .join(model["band"], ["boundary_name", "cx", "cy", "tz"], "left")
    )
    m = F.lit(float(prior))
    level2 = (F.coalesce(F.col("s2"), F.lit(0.0)) + m * F.col("mu")) / (F.coalesce(F.col("n2"), F.lit(0)) + m)
    level3 = (F.coalesce(F.col("s3"), F.lit(0.0)) + m * level2) / (F.coalesce(F.col("n3"), F.lit(0)) + m)
    return joined.withColumn("pred", level3)


def depth_model_by_boundary(points: DataFrame, record_no: str = "record_no", cell_m: float = 10000.0,
                            band_m: float = 25.0, prior: float = 5.0, margin: float = 0.9,
                            min_train: int = 100, min_test: int = 20) -> DataFrame:
    """Held-out error of a per-boundary depth model against the training mean.

    Test rows are those with ``record_no`` divisible by 5; all else is training. The
    model predicts a pick's depth from the training picks of its boundary near it: the
    mean over its ``cell_m`` position cell and ``band_m`` terrain-height band, shrunk
    towards coarser levels (see ``_predict``). Predictions stay within the range of
    training depths, so outlying positions cannot extrapolate. Whether a boundary uses
    the model or falls back to its mean is decided by leave-one-out error over its
    training rows: the model must beat the mean there by the ``margin`` factor.
    Everything is grouped sums and equi-joins.
    """
    usable = points.where(
        _finite(*FEATURES, "depth") & F.col("boundary_name").isNotNull() & F.col(record_no).isNotNull()
    ).select("boundary_name", *FEATURES, "depth", F.col(record_no).alias("__rec"))
    train = usable.where(F.col("__rec") % 5 != 0)
    test = usable.where(F.col("__rec") % 5 == 0)
    model = _cell_model(train, cell_m, band_m)

    # Leave-one-out check on the training rows: both predictors are means, so removing
    # a row's own depth from the sums gives its out-of-sample prediction exactly.
    own = _predict(train, model, cell_m, band_m, prior)
    m = F.lit(float(prior))
    y = F.col("depth")
    mu_loo = F.try_divide(F.col("mu") * F.col("n1") - y, F.col("n1") - 1)
    level2_loo = (F.col("s2") - y + m * mu_loo) / (F.col("n2") - 1 + m)
    level3_loo = (F.col("s3") - y + m * level2_loo) / (F.col("n3") - 1 + m)
    choice = own.groupBy("boundary_name").agg(
        (F.sqrt(F.avg((y - level3_loo) ** 2)) < F.lit(margin) * F.sqrt(F.avg((y - mu_loo) ** 2)))
        .alias("use_model")
    )
    scored = _predict(test, model, cell_m, band_m, prior).join(choice, "boundary_name", "left")
    pred = F.when(F.coalesce(F.col("use_model"), F.lit(False)), F.col("pred")).otherwise(F.col("mu"))
    summary = scored.groupBy("boundary_name").agg(
        F.first("n1").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("depth") - F.col("mu")) ** 2)).alias("rmse_baseline"),
        F.sqrt(F.avg((F.col("depth") - pred) ** 2)).alias("rmse_model"),
    )
    return summary.where(
        (F.col("n_train") >= min_train) & (F.col("n_test") >= min_test)
    ).select("boundary_name", "n_train", "n_test", "rmse_baseline", "rmse_model")


def depth_domain_clusters(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 100_000) -> DataFrame:
    """K-means depth domains over standardised easting, northing and depth.

    Spark ML's distributed k-means (k-means|| initialisation) runs in the JVM over all
    points with finite coordinates and depth, until the centres settle. Returns every such point with its domain
    and the domain's size and mean depth. Since fitting reads the points several times, they
    are stored first, so whatever made them runs once. While the centres move, points are held
    as blocks of numbers, which take a fraction of the memory that single vectors do.
    """
    usable = store(points.where(_finite("easting", "northing", "depth")).select(*_DOMAIN_COLUMNS))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["easting", "northing", "depth"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(featuresCol="__features", predictionCol="domain", k=k, seed=seed, maxIter=max_iter, solver="block"),
    ])
    model = pipeline.fit(usable)
    assigned = model.transform(usable).drop("__raw", "__features")
    stats = assigned.groupBy("domain").agg(
        F.count(F.lit(1)).alias("domain_points"), F.avg("depth").alias("domain_mean_depth")
    )
    return assigned.join(F.broadcast(stats), "domain").select(
        *_DOMAIN_COLUMNS, "domain", "domain_points", "domain_mean_depth",
    )


def depth_surface_grid(points: DataFrame, cell_size: float = 1000.0, radius: int = 2,
                       power: float = 2.0) -> DataFrame:
    """Each boundary's depth on a regular grid, filling empty cells by inverse distance.

    Picks are averaged per (boundary, age type, grid cell) of ``cell_size`` metres. Cells count
    from the origin in both directions, so those below it have negative numbers. Every
    cell within ``radius`` cells of an occupied one receives the inverse-distance
    weighted mean of the occupied cells in that window (distance between cell centres,
    weight ``1/d^power``); an occupied cell keeps its own mean. The stencil has a fixed
    size, so the fan-out is bounded by ``(2*radius+1)^2`` per occupied cell.
    """
    keys = ["boundary_name", "age_type"]
    usable = points.where(_finite("easting", "northing", "depth")).select(
        *keys, *[F.floor(F.col(c) / cell_size).try_cast("int").alias(name) for c, name in (("easting", "cx"), ("northing", "cy"))], "depth"
    ).where(F.col("cx").isNotNull() & F.col("cy").isNotNull())
    cells = usable.groupBy(*keys, "cx", "cy").agg(F.avg("depth").alias("cell_depth"), F.count(F.lit(1)).alias("n"))
    offsets = [(dx, dy) for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)]
    stencil = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets]))
    spread = cells.withColumn("__o", stencil).select(
        *keys,
        (F.col("cx").cast("long") + F.col("__o.dx")).alias("tx"),
        (F.col("cy").cast("long") + F.col("__o.dy")).alias("ty"),
        F.col("cell_depth"),
        F.sqrt(F.col("__o.dx") ** 2 + F.col("__o.dy") ** 2).alias("d"),
    )
    weighted = spread.withColumn("w", F.when(F.col("d") > 0, F.pow(F.col("d"), -power)))
    grid = weighted.groupBy(*keys, "tx", "ty").agg(
        F.max(F.when(F.col("d") == 0, F.col("cell_depth"))).alias("own"),
        (F.sum(F.col("w") * F.col("cell_depth")) / F.sum("w")).alias("idw"),
        F.count(F.lit(1)).alias("source_cells"),
    )
    return grid.select(
        *keys,
        F.col("tx").cast("int").alias("grid_x"),
        F.col("ty").cast("int").alias("grid_y"),
        (F.col("tx") * F.lit(cell_size) + F.lit(cell_size / 2)).alias("centre_easting"),
        (F.col("ty") * F.lit(cell_size) + F.lit(cell_size / 2)).alias("centre_northing"),
        F.coalesce("own", "idw").alias("depth"),
        F.col("own").isNull().alias("filled"),
        "source_cells",
    )

