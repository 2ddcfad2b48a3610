import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from syncline.llm import queries
from syncline.llm.qdwh import leading_eigenpairs, polar_factor
from syncline.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import make_embeddings_df, invalid_vector_rows

SPECTRA = {
    "even": np.linspace(-3, 9, 64),
    "graded": np.logspace(-14, 3, 40),
    "tied": np.repeat([0.0, 1.0, 2.0], 7),
    "one stands out": np.append(np.ones(30), 1 + 1e-9),
    "all equal": np.full(5, 3.0),
    "zero": np.zeros(4),
    "single": np.array([2.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = SPECTRA[name]
    for seed in range(5):
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(spectrum), len(spectrum)))
        )
        matrix = rotation * spectrum @ rotation.T
        tolerance = 1e-13 * np.abs(spectrum).max()
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 1_000)
        assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= tolerance
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= tolerance
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(spectrum))).max() <= 1e-13
        )


def test_handles_shift_equal_to_an_eigenvalue():
    for seed in range(200):
        factor = (
            np.random.default_rng(seed)
            .integers(-1, 2, (2 + seed % 5, 1 + seed % 4))
            .astype(float)
        )
        eigenvalues, _ = leading_eigenpairs(factor @ factor.T, 7)
        assert eigenvalues == pytest.approx(
            np.linalg.eigvalsh(factor @ factor.T)[::-1], abs=1e-13
        )


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).normal(size=(20, 20))
    u, _, vt = np.linalg.svd(matrix)
    assert polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-12)


def test_duplicate_vectors_count_once_and_invalid_vectors_yield_null(spark):
    distinct = np.random.default_rng(3).normal(size=(50, 3)) * [5, 2, 1] + 1e6
    distinct[0, 2] = 0
    vectors = [
        distinct[0, :2].tolist(),
        *distinct[1:].tolist(),
        *[distinct[1].tolist()] * 25,
    ]
    embeddings = make_embeddings_df(
        spark, [(None, vector, None) for vector in vectors] + invalid_vector_rows()
    )
    name_collision_df = embeddings.withColumns(
        {name: lit(name) for name in ("vector", "pos", "col", "whitened")}
    )
    model = fit_whitening(name_collision_df, col("embedding"))
    result = whiten(name_collision_df, col("embedding"), model).collect()

    whitened = np.array([row.whitened for row in result[:50]])
    assert (
        model.n == 50
        and model.identity_error < 1e-4
        and sum(model.explained) == pytest.approx(1)
    )
    assert whitened.T @ whitened / 50 == pytest.approx(np.eye(3), abs=1e-4)
    assert [row.whitened for row in result if row.vec_id] == [None] * 5 and {
        row.vector for row in result
    } == {"vector"}


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[1.0, 2.0]] * 2, [[None, None]] * 2),
        ([[0.0, 7.0], [4.0, 7.0]], [[-1.0, None], [1.0, None]]),
    ],
)
def test_zero_variance_components_are_null(spark, vectors, expected):
    embeddings = make_embeddings_df(spark, [(1, vector, 1) for vector in vectors])
    model = fit_whitening(embeddings, col("embedding"), 4)
    assert [
        row.whitened for row in whiten(embeddings, col("embedding"), model).collect()
    ] == expected
    assert model.identity_error == 0


def test_query_matches_numpy_eigendecomposition(spark, sample_dir, sample_sql):
    ids, vectors = zip(
        *sample_sql("SELECT vec_id, embedding FROM embeddings ORDER BY vec_id")
    )
    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, ddof=0))
    )
    expected = (quantized - sums / n) @ eigenvectors[:, :4] / np.sqrt(eigenvalues[:4])

    result = (
        queries.embedding_whitening(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(ids), 4)
        for name in result.column_names
    }
    assert (
        (actual["vec_id"].T == ids).all()
        and (actual["component"] == [1, 2, 3, 4]).all()
        and (actual["n"] == n).all()
    )
    assert (actual["deviation"].T == ((n * quantized - sums) ** 2).sum(axis=1)).all()
    assert actual["whitened"] * np.sign(
        (actual["whitened"] * expected).sum(axis=0)
    ) == pytest.approx(expected, abs=1e-9)
    assert (
        actual["explained"][0] == pytest.approx(eigenvalues[:4] / eigenvalues.sum())
        and actual["identity_error"].max() < 1e-12
    )
