"""Pipeline tests on a synthetic corpus seeded with toxic text, duplicates and near-duplicates."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows

TOXIC_DOC_IDS = set(range(0, 200, 5))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [
        prose(rng, 50) + " stupid idiot" * (n in TOXIC_DOC_IDS) for n in range(200)
    ]
    obfuscated_text = f"{prose(rng, 50)} 5tup1d i d i o t"
    texts += [obfuscated_text, texts[1].title(), texts[2].replace(" ", "\n")]
    rows = [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)]
    documents(spark, rows, ", source string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(200)]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, planted):
    docs, id_counts_by_stage = spark.read.parquet(f"{planted}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, planted)
        assert result.dtypes == docs.dtypes
        docs = spark.createDataFrame(result.toArrow())
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )

    clean_ids = set(range(203)) - TOXIC_DOC_IDS - {200}
    assert id_counts_by_stage[:3] == [
        Counter(clean_ids),
        Counter(clean_ids - {1}),
        Counter(clean_ids - {1, 202}),
    ]
    source_counts = Counter(source for (source,) in collect_sorted_rows(docs, "source"))
    assert source_counts == {"a": 100, "b": 40, "c": 20}
    token_rows = corpus_pipeline.run(spark, planted).collect()
    assert Counter(row.doc_id for row in token_rows) == id_counts_by_stage[3]
    assert all(4 * row.n_tokens == len(row.ids) > 0 for row in token_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    rows = [(None, None, None), (-1, "twice", "a"), (-1, "twice", "a")]
    rows += [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    result = stage(spark, documents(spark, rows, ", source string"), planted).collect()
    assert {-1} <= {row.doc_id for row in result} <= {row[0] for row in rows}
    assert stage(spark, documents(spark, [], ", source string"), planted).isEmpty()


def test_full_pipeline_handles_empty_input(spark, planted, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{planted}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
