"""Coordinate cleaning and k-means jobs.

Points come from three places: coordinate lines (strict or lenient parsing),
incident CSV lines (the trailing location) and the embedding table.  Fits follow
the rules in ``edgepoint.operators.kmeans``; every K of a sweep is fitted in the
same passes over the cached points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.operators import kmeans as km
from edgepoint.operators.density import hot_spots
from edgepoint.session import fresh_dir, held
from edgepoint.sources import incidents as inc
from edgepoint.sources import points as pts
from edgepoint.sources.tables import read_table
from edgepoint.sources.text import read_delimited, write_delimited

COORDS = ["latitude", "longitude"]
SWEEP_KS = list(range(1, 11))
# K whose members the sweep jobs write, one folder per cluster.
WRITTEN_K = 9
DEFAULT_FIT_K = 9
DEFAULT_SEED_K = 10
# Seeds of the restarts of the best-of-restarts fit, and its K.
RESTART_SEEDS = (42, 43, 44, 45, 46)
RESTART_K = 6


def coordinate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, latitude, longitude) of the strictly parsed point_lines."""
    return pts.parse_points(read_table(spark, data_dir, "point_lines"))


def _curve_df(spark: SparkSession, fits: dict) -> DataFrame:
    rows = [(int(k), int(f.iterations), float(f.sse)) for k, f in sorted(fits.items())]
    return spark.createDataFrame(rows, "k int, iterations int, sse double")


def write_members(points: DataFrame, centres: list[list[float]], path: str, id_cols: list[str]) -> None:
    """Write the points of each cluster to their own folder (``cluster=<n>``)."""
    members = km.assign(points, COORDS, centres, keep=[*id_cols, *COORDS]).drop("distance")
    # Rebalancing gives each cluster few files, and a large one several tasks.
    members.hint("rebalance", "cluster").write.mode("errorifexists").partitionBy("cluster").parquet(path)


def run_sweep(points: DataFrame, output_path: str | None, ks=SWEEP_KS, id_cols=("id",),
              tolerance: float = km.DEFAULT_TOLERANCE, written_k: int | None = WRITTEN_K) -> DataFrame:
    """Fit every K, write the members of ``written_k``, return (k, iterations, sse)."""
    with held(points.select(*id_cols, *COORDS)) as cached:
        fits = km.sweep(cached, COORDS, list(ks), list(id_cols), tolerance=tolerance)
        if output_path is not None and written_k in fits:
            write_members(cached, fits[written_k].centres, output_path, list(id_cols))
    return _curve_df(points.sparkSession, fits)


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of k-means for K = 1..10 on the coordinate lines; members of K = 9 written per cluster."""
    return run_sweep(coordinate_points(spark, data_dir), fresh_dir(spark, "kmeans-sweep"))


def kmeans_elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep's (k, sse) curve with its elbow marked."""
    curve = run_sweep(coordinate_points(spark, data_dir), None, written_k=None)
    return mark_elbow(curve)


def mark_elbow(curve: DataFrame) -> DataFrame:
    """(k, sse, is_elbow) over a collected (k, sse) curve, one row per K."""
    rows = [(int(r.k), float(r.sse)) for r in curve.select("k", "sse").collect()]
    chosen = km.elbow(rows)
    return curve.select("k", "sse", (F.col("k") == F.lit(chosen)).alias("is_elbow"))


def k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cluster counts listed in k_lines."""
    return pts.parse_k_values(read_table(spark, data_dir, "k_lines"))


def k_values_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster counts to try."""
    return k_values(spark, data_dir)


def points_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain-decimal point token of the coordinate lines."""
    return pts.parse_points_lenient(read_table(spark, data_dir, "point_lines"))


def run_sweep_assignments(points: DataFrame, ks: list[int], output_path: str,
                          tolerance: float = km.DEFAULT_TOLERANCE) -> DataFrame:
    """Fit each K on lenient points and write every point's cluster per K, partitioned by k and cluster."""
    spark = points.sparkSession
    id_cols = ["line_id", "point_no"]
    with held(points.select(*id_cols, *COORDS)) as cached:
        fits = km.sweep(cached, COORDS, ks, id_cols, tolerance=tolerance)
        assigned = km.assign_all(cached, COORDS, {k: fit.centres for k, fit in fits.items()}, keep=id_cols).drop("distance")
        assigned.hint("rebalance", "k", "cluster").write.mode("errorifexists").partitionBy("k", "cluster").parquet(output_path)
    return spark.read.parquet(output_path).select("k", "line_id", "point_no", "cluster")


def kmeans_sweep_assignments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every leniently parsed point for every K listed in k_lines."""
    ks = [r.k for r in k_values(spark, data_dir).collect()]
    return run_sweep_assignments(points_parse_lenient(spark, data_dir), ks, fresh_dir(spark, "kmeans-assignments"))


def run_coordinates_clean(lines: DataFrame, output_path: str) -> DataFrame:
    """Extract incident coordinates and write them as one headerless 'latitude,longitude' file."""
    coords = pts.extract_coordinates(lines)
    write_delimited(coords.select(*COORDS), output_path, single_file=True)
    return coords


def coordinates_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of every incident line with a location, written as one CSV file."""
    return run_coordinates_clean(read_table(spark, data_dir, "incident_lines"), fresh_dir(spark, "coordinates"))


def incidents_to_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incident coordinates, then fit k-means for K = 1..10 on them."""
    out = fresh_dir(spark, "incidents-to-clusters")
    coords = run_coordinates_clean(read_table(spark, data_dir, "incident_lines"), f"{out}/coordinates")
    points = coords.select(F.col("line_id").alias("id"), *COORDS)
    return run_sweep(points, f"{out}/members")


def run_cluster_profile(lines: DataFrame, k: int = WRITTEN_K) -> DataFrame:
    """Incidents and arrests per cluster and primary type, for the located lines among ``lines``.

    Lines with a location that are no full record count under the null type.
    """
    located = pts.extract_coordinates(lines).select(F.col("line_id").alias("id"), *COORDS)
    clusters = km.assign(located, COORDS, fit_one(located, k).centres, keep=["id"])
    records, _ = inc.parse_incident_records(lines)
    typed = clusters.join(records.select(F.col("line_id").alias("id"), "primary_type", "arrest"), "id", "left")
    return typed.groupBy("cluster", "primary_type").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests"))


def incident_cluster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of incident, with how many arrests, make up each cluster of incident locations."""
    return run_cluster_profile(read_table(spark, data_dir, "incident_lines"))


def incident_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incidents in places where incidents lie densely, with the spot that each belongs to."""
    return hot_spots(pts.extract_coordinates(read_table(spark, data_dir, "incident_lines")))


def kmeans_spread_starts(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(SWEEP_KS)) -> DataFrame:
    """(k, iterations, sse, digest_iterations, digest_sse): fits from starts that lie apart, beside those from digest seeds."""
    with held(coordinate_points(spark, data_dir)) as points:
        starts = {k: km.spread_seeds(points, k, ["id"], COORDS) for k in ks}
        seeds = km.pick_seeds(points, max(ks), ["id"], COORDS)
        fits = km.fit_all(points, COORDS, {("spread", k): c for k, c in starts.items()} | {("digest", k): seeds[:k] for k in ks})
        errors = km.score(points, COORDS, fits)
    rows = [(k, *(v for name in ("spread", "digest") for v in (fits[name, k].iterations, float(errors[name, k])))) for k in ks]
    return spark.createDataFrame(rows, "k int, iterations int, sse double, digest_iterations int, digest_sse double")


def kmeans_seeds(spark: SparkSession, data_dir: str, k: int = DEFAULT_SEED_K, seed: int = km.DEFAULT_SEED) -> DataFrame:
    """The k starting centres picked by seeded digest order."""
    points = coordinate_points(spark, data_dir)
    seeds = km.seed_table(points, k, "id", COORDS, seed)
    rows = seeds.collect()
    if len(rows) < k:
        raise ValueError(f"k = {k} exceeds the number of points ({len(rows)})")
    return seeds


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest seed centre (k = 10) and its squared distance for every point."""
    points = coordinate_points(spark, data_dir)
    centres = km.pick_seeds(points, DEFAULT_SEED_K, ["id"], COORDS)
    return km.assign(points, COORDS, centres, keep=["id"])


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means update from the k = 10 seeds: sizes, new centres and how far each moved."""
    points = coordinate_points(spark, data_dir)
    centres = km.pick_seeds(points, DEFAULT_SEED_K, ["id"], COORDS)
    fit = km.fit_all(points, COORDS, {0: centres}, tolerance=float("inf"), max_iter=1)[0]
    rows = [(c, fit.last_sizes[c], *fit.centres[c], fit.last_moves[c]) for c in range(len(centres))]
    return spark.createDataFrame(rows, "cluster int, size bigint, latitude double, longitude double, moved double")


def fit_one(points: DataFrame, k: int) -> km.Fit:
    """The k-means fit of (id, latitude, longitude) points for one K."""
    with held(points.select("id", *COORDS)) as cached:
        return km.sweep(cached, COORDS, [k], ["id"])[k]


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_FIT_K) -> DataFrame:
    """Final centres of one fit with the size and error of each cluster."""
    points = coordinate_points(spark, data_dir)
    fit = fit_one(points, k)
    return km.cluster_summary(points, COORDS, fit.centres)


def kmeans_trace(spark: SparkSession, data_dir: str, k: int = DEFAULT_FIT_K) -> DataFrame:
    """Shift of the centres at each step of one fit."""
    fit = fit_one(coordinate_points(spark, data_dir), k)
    rows = [(i + 1, s) for i, s in enumerate(fit.shifts)]
    return spark.createDataFrame(rows, "iteration int, shift double")


def incident_clusters_assign(spark: SparkSession, data_dir: str, k: int = DEFAULT_FIT_K) -> DataFrame:
    """Label cleaned incidents with the nearest centre of a fit on the coordinate lines.

    The fitted centres are saved as a model table first and read back for labelling.
    """
    fit = fit_one(coordinate_points(spark, data_dir), k)
    model_path = fresh_dir(spark, "incident-model")
    rows = [(c, *centre) for c, centre in enumerate(fit.centres)]
    spark.createDataFrame(rows, "cluster int, latitude double, longitude double").write.parquet(model_path)
    model = spark.read.parquet(model_path).orderBy("cluster").collect()
    centres = [[r.latitude, r.longitude] for r in model]
    incidents = pts.extract_coordinates(read_table(spark, data_dir, "incident_lines"))
    return km.assign(incidents, COORDS, centres, keep=["line_id"])


def kmeans_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means error for K = 1..10 on the document embeddings, in all their dimensions."""
    table = read_table(spark, data_dir, "embeddings")
    id_col = table.columns[0]
    vectors = table.select(F.col(id_col).alias("id"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("v").isNotNull())
    common = vectors.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return spark.createDataFrame([], "k int, iterations int, sse double")
    dims = int(common.d)
    finite = F.forall("v", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    cols = [f"f{i}" for i in range(dims)]
    points = vectors.where((F.size("v") == dims) & finite).select("id", *[F.col("v").getItem(i).alias(c)
                                                                           for i, c in enumerate(cols)])
    with held(points) as cached:
        fits = km.sweep(cached, cols, SWEEP_KS, ["id"])
    return _curve_df(spark, fits)


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str, k: int = RESTART_K,
                            seeds=RESTART_SEEDS) -> DataFrame:
    """Fit one K from several seeded starts at once and keep the start with the lowest error.

    Returns one row per cluster of the best fit, with the seed that produced it and
    the error of every restart as an array for comparison.
    """
    with held(coordinate_points(spark, data_dir).select("id", *COORDS)) as points:
        starts = {s: km.pick_seeds(points, k, ["id"], COORDS, seed=s) for s in seeds}
        fits = km.fit_all(points, COORDS, starts)
        errors = km.score(points, COORDS, fits)
        best = min(errors, key=lambda s: (errors[s], s))
        summary = km.cluster_summary(points, COORDS, fits[best].centres)
    return summary.select(
        F.lit(best).alias("seed"), "cluster", *COORDS, "size", "sse",
        F.lit(errors[best]).alias("total_sse"),
        F.lit(fits[best].iterations).alias("iterations"),
    )


def cluster_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elbow K over the K values of k_lines and that fit's clusters."""
    ks = [r.k for r in k_values(spark, data_dir).collect()]
    with held(coordinate_points(spark, data_dir).select("id", *COORDS)) as points:
        fits = km.sweep(points, COORDS, ks, ["id"])
        chosen = km.elbow([(k, f.sse) for k, f in fits.items()])
        summary = km.cluster_summary(points, COORDS, fits[chosen].centres)
    return summary.select(F.lit(chosen).cast("int").alias("chosen_k"), "cluster", *COORDS, "size")


def incident_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident records; lines that do not fit are written to a quarantine table."""
    records, rejected = inc.parse_incident_records(read_table(spark, data_dir, "incident_lines"))
    rejected.write.mode("errorifexists").parquet(fresh_dir(spark, "incident-quarantine"))
    return records.select(*inc.RECORD_COLUMNS)


def incident_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids exported more than once, with their copies."""
    records, _ = inc.parse_incident_records(read_table(spark, data_dir, "incident_lines"))
    return inc.incident_duplicates(records)


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Read a written 'latitude,longitude' coordinates file."""
    return read_delimited(spark, path, "latitude double, longitude double")
