"""Principal component analysis (PCA) of the snapshot archive. All results are empty if the input has no variance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.operators.pca import Components, fit_components, score_names
from neurotab.snapshots import (
    FEATURES,
    ROW_ID,
    complete,
    double_columns,
    labelled,
    read_archive,
)
from neurotab.sources.tables import create_small_df

DENSITY_CELL_SIZE = 0.25
NUM_OUTLIERS = 100
NUM_LEADING_COMPONENTS = 5


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return explained variance per component of the eight features, flagging those needed to reach 95%."""
    return fit_components(complete(read_archive(spark, data_dir)), FEATURES).spectrum(
        spark
    )


def pca_wide_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return explained variance per component of all double columns, including constant and collinear ones."""
    return _fit_wide_components(spark, data_dir).spectrum(spark)


def approx_pca_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five principal components of all double columns.

    The result is exact: at this column count, the full covariance needs one scan, fewer than a randomized sketch.
    """
    components = _fit_wide_components(spark, data_dir)
    top_components = zip(
        components.loadings[:NUM_LEADING_COMPONENTS],
        components.variances[:NUM_LEADING_COMPONENTS],
        strict=True,
    )
    rows = (
        (rank, components.n_rows, *component)
        for rank, component in enumerate(top_components, start=1)
    )
    return create_small_df(
        spark,
        rows,
        "component int, n_rows long, loadings array<double>, variance double",
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the eight features on each principal component."""
    return fit_components(
        complete(read_archive(spark, data_dir)), FEATURES
    ).loading_table(spark)


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete snapshots onto the fewest components that explain 95% of the variance."""
    snapshots_df, components = _fit_feature_components(
        complete(read_archive(spark, data_dir))
    )
    n_components = components.needed_for()
    scores = F.array(*score_names(n_components)).cast("array<double>")
    return components.project(snapshots_df, n_components).select(
        ROW_ID,
        F.lit(n_components).alias("n_components"),
        scores.alias("scores"),
        "label",
    )


def pca_project_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete snapshots onto the first two components, with labels and explained variance ratios."""
    snapshots_df, components = _fit_feature_components(
        complete(read_archive(spark, data_dir))
    )
    pc1_share, pc2_share, *_ = [*components.shares.tolist(), 0.0, 0.0]
    projected_df = components.project(snapshots_df, 2).select(
        ROW_ID, "pc1", "pc2", "label"
    )
    return projected_df.withColumns(
        {"pc1_share": F.lit(pc1_share), "pc2_share": F.lit(pc2_share)}
    )


def pca_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the 2D projection into a grid of row counts and CT win rates, for tables too large to plot directly."""
    labelled_df, components = _fit_feature_components(
        labelled(read_archive(spark, data_dir))
    )
    return (
        components.project(labelled_df, 2)
        .selectExpr(
            f"int(floor(pc1 / {DENSITY_CELL_SIZE})) cell_x",
            f"int(floor(pc2 / {DENSITY_CELL_SIZE})) cell_y",
            "label",
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("ct_wins"),
            F.avg("label").alias("win_rate"),
        )
    )


def pca_reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 snapshots with the highest reconstruction error when retaining 95% of the variance."""
    snapshots_df, components = _fit_feature_components(
        complete(read_archive(spark, data_dir))
    )
    return (
        components.with_residual(snapshots_df, components.needed_for())
        .select(ROW_ID, "residual")
        .orderBy(F.desc("residual"), ROW_ID)
        .limit(NUM_OUTLIERS)
        .withColumn(
            "outlier_rank",
            F.expr(f"row_number() OVER (ORDER BY residual DESC, {ROW_ID})"),
        )
    )


def _fit_feature_components(rows: DataFrame) -> tuple[DataFrame, Components]:
    """Fit PCA on the eight features and return (rows, components), with no rows if there are no components."""
    components = fit_components(rows, FEATURES)
    return rows.filter(F.lit(components.variances.size > 0)), components


def _fit_wide_components(spark: SparkSession, data_dir: str) -> Components:
    archive_df = read_archive(spark, data_dir)
    feature_cols = double_columns(archive_df)
    return fit_components(complete(archive_df, feature_cols), feature_cols)
