"""Principal component analysis (PCA) of the six measures."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import pearson
from skyledger.plans.observations import filter_dated
from skyledger.schemas import ARCHIVE_SOURCE, MEASURES

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "measure": pa.string(),
        "row_count": pa.int64(),
        "variance_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def compute_principal_components(history: DataFrame) -> DataFrame:
    """Return each measure's ``loading`` on each eigenvector of the correlation matrix of all complete archive rows.

    Spark aggregates the table to one row of fifteen correlations, and only that matrix is decomposed on the driver.
    Each eigenvector's largest-magnitude loading is positive. The result is empty if any measure is constant.
    """
    complete_rows = (
        filter_dated(history)
        .filter(F.col("source") == ARCHIVE_SOURCE)
        .dropna(subset=MEASURES)
    )
    correlation_exprs = (pearson(a, b) for a, b in combinations(MEASURES, 2))
    row_count, *correlations = complete_rows.agg(
        F.count("*"), *correlation_exprs
    ).first()
    rows = []
    if None not in correlations:
        matrix = np.eye(len(MEASURES))
        matrix[np.triu_indices(len(MEASURES), 1)] = correlations
        eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            variance_share = max(eigenvalue, 0.0) / len(MEASURES)
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, measure, row_count, variance_share, loading)
                for measure, loading in zip(MEASURES, loadings)
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in rows], _LOADINGS_SCHEMA
    )
    return history.sparkSession.createDataFrame(table)
