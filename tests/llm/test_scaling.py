"""Work is split into bounded partitions, even when ``spark.sql.shuffle.partitions`` is low."""

import pyarrow as pa
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor

from starloom.llm import corpus, pieces
from starloom.llm.queries import get_tokenizer_model_path
from tests.compare import assert_rows_equal
from tests.helpers import get_final_plan, settings
from tests.llm.corpora import documents, generate_text

SINGLE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "1"}


def test_logical_partitions_share_tasks_as_separate_groups(spark):
    def describe_group(group):
        partition_id = TaskContext.get().partitionId()
        return pa.table(
            {
                "part": group["part"][:1],
                "size": [group.num_rows],
                "task": [partition_id],
            }
        )

    with settings(spark, SINGLE_PARTITION_SETTINGS):
        grouped = corpus.group_by_partition(
            spark.range(300).selectExpr("id % 100 AS part"), "part", 100
        )
        actual = grouped.applyInArrow(describe_group, "part int, size long, task long")
        assert_rows_equal(actual, [(part, 3, part % 16) for part in range(100)])


def test_chunk_table_shard_count_scales_with_text_size(spark):
    rows = [(n, generate_text(n, 100)) for n in range(12)]
    shard_bytes = sum(len(text.encode()) for _, text in rows) // 5 + 1
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_model_path())
    with settings(spark, SINGLE_PARTITION_SETTINGS):
        encoded = pieces.encode(
            documents(spark, rows), get_tokenizer_model_path(), shard_bytes=shard_bytes
        )
        assert ", 5), REPARTITION_BY_NUM" in get_final_plan(encoded)
        assert_rows_equal(encoded, [(n, tokenizer.encode(text)) for n, text in rows])
