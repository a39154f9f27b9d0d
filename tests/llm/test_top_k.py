import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from issuemill.llm import queries
from issuemill.llm.sql import NEAREST_VECTORS_SQL
from issuemill.llm.top_k import quantize, top_k
from tests.llm.corpus import assert_same_as_sql
from tests.support import collect_sorted_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.withColumns(
        {name: F.lit("clash") for name in ("slot", "low", "score", "squared")}
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), n)
            for n, vector in candidate_rows
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("largest", [2, 300_000_000])
def test_many_small_tiles_match_brute_force(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 60)
    ]
    rows += [(n, [largest] * 4) for n in range(60, 100)]
    result_df = top_k(vectors(spark, rows[::7]), vectors(spark, rows), 9, 5, 16)
    assert collect_sorted_rows(result_df) == list(brute_force_top_k(rows[::7], rows, 9))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [-1, -1, 7]),
        (8, [2**40, 1]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1])]
    df = vectors(spark, [*valid_rows, valid_rows[1], *invalid_rows])
    assert collect_sorted_rows(top_k(df, df, 20)) == list(
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[1]], 20)
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = vectors(spark, [(1, [5])])
    empty_df = vectors(spark, [])
    for query_df, candidate_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert top_k(query_df, candidate_df, 3).isEmpty()


def test_quantize_floors_components_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.01, float("nan"), float("-inf"), 2.0**120, None]
    df = spark.createDataFrame([(values,)], "v array<float>")
    (quantized,) = df.select(quantize(F.col("v"), 64)).first()
    assert quantized == [32, -1, None, None, 2**126, None]


def test_query_scores_large_components_exactly(spark, tmp_path):
    embeddings = [[1.0, n / 64, 0.0, 0.0] for n in range(30)]
    embeddings[0], embeddings[20] = [1.0, 1.0, 1.0, 1.0], [2e7, 1.0, 3.0, 3.0]
    embeddings[1:4] = (
        [2e7, 0.0, 0.0, 0.0],
        [2.0, 0.0, 2.0**100, -(2.0**100)],
        [-(2.0**99)] * 4,
    )
    table = pa.table({"vec_id": range(30), "embedding": embeddings})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    rows = [(n, [int(64 * x) for x in vector]) for n, vector in enumerate(embeddings)]
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(rows[::20], rows, 20)
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_top_k_score_overflows_int64(spark, sign):
    df = vectors(spark, [(1, [2**40]), (2, [sign * 2**40])])
    with pytest.raises(PySparkException, match="does not fit a 64-bit integer"):
        top_k(df, df, 1).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_same_as_sql(result_df, NEAREST_VECTORS_SQL, sample_dir, "embeddings")
