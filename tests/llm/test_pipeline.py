import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm.queries import get_tokenizer_model_path
from starloom.sources.folders import staged
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, apply_random_edits, generate_text

CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(30)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 120).replace(" ", "### ")) for n in range(30, 45)
]


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(n, 1) for n in [*range(20), 53, 54]] + [(n, 0) for n in range(30, 40)]
    benchmark_df = spark.createDataFrame(
        [(0, generate_text(99, 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_transforms_data_and_preserves_schema(spark, tables):
    # The email address is synthetic.
    rows = [
        (50, apply_random_edits(CLEAN_DOCS[3][1], 0, 1)),
        (51, f"{generate_text(51, 90)} {generate_text(99, 30)}"),
    ]
    rows += [(52, f"{generate_text(52, 120)} jo@example.org"), (53, None), (54, "")]
    rows += [*CLEAN_DOCS, *LOW_QUALITY_DOCS, CLEAN_DOCS[0], (None, CLEAN_DOCS[1][1])]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, tables))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert row_counts == [37, 34, 33, 33]
    assert docs.filter("n_chars != length(text)").isEmpty()
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_model_path())
    expected = [
        *CLEAN_DOCS,
        (52, f"{generate_text(52, 120)} <EMAIL>"),
        (53, ""),
        (54, ""),
    ]
    actual = corpus_pipeline.STAGES[-1][1](spark, docs, tables).drop("n_tokens")
    assert_rows_equal(
        actual, [(doc_id, tokenizer.encode(text)) for doc_id, text in expected]
    )


def test_pipeline_handles_empty_corpus(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.isEmpty() and result.columns == ["doc_id", "ids", "n_tokens"]
