"""Weather regimes learned by k-means, as an alternative to the fixed wind classes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from barotick.catalog import job
from barotick.functions.stats import varies
from barotick.operators.enrich import filter_not_null
from barotick.operators.series import SNAPSHOT_MEASURES, weather_windows
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize

NUM_REGIMES = 4
# Clustering has converged when at most this fraction of rows is closer to another cluster's mean than to its own.
MAX_MISASSIGNED_FRACTION = 0.005
MAX_ITERATIONS = 100
CENTRE_TOLERANCE = 0.01

# Pressure comes first, so that sorting centres orders them by pressure.
MEASURE_COLUMNS = [f"avg_{measure}" for measure in SNAPSHOT_MEASURES]
Z_SCORE_COLUMNS = [f"{measure}_score" for measure in SNAPSHOT_MEASURES]

Centre = tuple[float, ...]


def cluster_weather_regimes(
    weather: DataFrame, regimes: int = NUM_REGIMES, seed: int = 0
) -> DataFrame:
    """Assign each weather window a ``regime``, numbered by ascending pressure, and a ``distance`` to its mean.

    Windows with null measures are dropped. Fewer than ``regimes`` clusters are returned only if there are too few
    distinct points.
    """
    columns = ["location_id", "window_ts", *MEASURE_COLUMNS]
    points = _with_z_scores(
        materialize(filter_not_null(weather, *MEASURE_COLUMNS).select(*columns))
    )
    centres = [
        tuple(row)
        for row in points.select(*Z_SCORE_COLUMNS).distinct().take(regimes + 1)
    ]
    if len(centres) > regimes:
        features = points.select(
            array_to_vector(array(*Z_SCORE_COLUMNS)).alias("features")
        )
        model = KMeans(
            k=regimes, seed=seed, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE
        ).fit(features)
        centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
    elif centres:
        regimes = len(centres)
    else:
        return points.select(
            *columns, lit(0).alias("regime"), lit(0.0).alias("distance")
        )

    centres, means = _refine_clusters(points, centres, regimes)
    cluster = col("cluster")
    return points.withColumn("cluster", _nearest_centre_index(centres)).select(
        *columns,
        lit([sorted(means).index(mean) for mean in means])[cluster].alias("regime"),
        sqrt(_squared_distances(means)[cluster]).alias("distance"),
    )


def _with_z_scores(windows: DataFrame) -> DataFrame:
    """Add a z-score column for each measure, using 0 for constant measures."""
    stats = windows.agg(
        *[struct(varies(name), avg(name), stddev_pop(name)) for name in MEASURE_COLUMNS]
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (has_variance, mean, stddev) in zip(MEASURE_COLUMNS, stats)
    ]
    return windows.withColumns(dict(zip(Z_SCORE_COLUMNS, z_scores)))


def _squared_distances(centres: list[Centre]) -> Column:
    return array(
        *[
            sum(
                (col(name) - value) ** 2 for name, value in zip(Z_SCORE_COLUMNS, centre)
            )
            for centre in centres
        ]
    )


def _nearest_centre_index(centres: list[Centre]) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_clusters(
    points: DataFrame, centres: list[Centre], num_clusters: int
) -> tuple[list[Centre], list[Centre]]:
    """Run Lloyd's algorithm until ``num_clusters`` non-empty clusters converge, and return their centres and means.

    ``KMeans`` stops when its centres barely move, and may leave a cluster empty. This continues until the cluster
    assignments are stable, and reseeds an empty cluster at the point farthest from its nearest centre.
    """
    means = centres
    for _ in range(MAX_ITERATIONS):
        centres = means
        if len(centres) < num_clusters:
            farthest = (
                points.orderBy(
                    array_min(_squared_distances(centres)).desc(), *Z_SCORE_COLUMNS
                )
                .select(*Z_SCORE_COLUMNS)
                .first()
            )
            centres = [*centres, tuple(farthest)]
        assignments = points.withColumn("cluster", _nearest_centre_index(centres))
        means = [
            tuple(row[1:])
            for row in sorted(
                assignments.groupBy("cluster").avg(*Z_SCORE_COLUMNS).collect()
            )
        ]
        if len(means) == num_clusters:
            misassigned_fraction = assignments.agg(
                avg((_nearest_centre_index(means) != col("cluster")).cast("int"))
            ).first()[0]
            if misassigned_fraction <= MAX_MISASSIGNED_FRACTION:
                return centres, means
    raise RuntimeError(f"the regimes did not settle in {MAX_ITERATIONS} iterations")


@job
def weather_regime_clusters(
    spark: SparkSession, data_dir: str, regimes: int = NUM_REGIMES, seed: int = 0
) -> DataFrame:
    """Cluster weather into regimes, as an alternative to the fixed wind classes.

    Runs k-means on four standardized measures of the 30-minute windows. Regime 0 has the lowest pressure, and
    ``distance`` is the Euclidean distance from a window to its regime's mean in z-score space.
    """
    return cluster_weather_regimes(
        weather_windows(Landing(spark, data_dir).readings), regimes, seed
    )
