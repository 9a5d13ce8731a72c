import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from starloom.llm import pieces
from starloom.llm.queries import get_tokenizer_model_path, piece_round_trip
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, stored_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_model_path())


def test_encode_and_decode_match_sentencepiece(spark, library):
    rng = random.Random(0)
    fragments = [" ", " ", "▁", " " * 17, "\n", "\r", "the", "é", "😀", "\0"]
    fragments += ["<s>", "<0x41>", "12", "\ufffd"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "a" * 20_000, " " * 5000]
    rows = [*enumerate(texts), (0, "an id again"), (0, "an id again"), (None, "no id")]
    encoded_df = pieces.encode(documents(spark, rows), get_tokenizer_model_path())
    actual = encoded_df.withColumn(
        "text", pieces.decode(col("ids"), get_tokenizer_model_path())
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected]
    assert_rows_equal(actual, expected)
    assert_rows_equal(
        pieces.round_trip(documents(spark, rows), get_tokenizer_model_path()), expected
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, library):
    rng = random.Random(1)
    token_ids = [0, 1, 2, 35, 198, 172, 229, 259, 28705, 272, 1000]
    rows = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(2000)] + [None]
    ids_df = spark.createDataFrame([(row,) for row in rows], "ids array<int>")
    actual = ids_df.select("ids", pieces.decode(col("ids"), get_tokenizer_model_path()))
    assert_rows_equal(actual, [(row, library.decode(row or [])) for row in rows])


def test_decode_rejects_out_of_range_id(spark):
    with pytest.raises(PythonException, match="ids must be from 0 to 31999"):
        spark.range(1).select(
            pieces.decode(lit([32000]), get_tokenizer_model_path())
        ).collect()


def test_encode_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    # Build a synthetic model from the real one by moving a whitespace marker inside a piece.
    altered_model = (
        Path(get_tokenizer_model_path())
        .read_bytes()
        .replace("▁which".encode(), "wh▁ich".encode())
    )
    (tmp_path / "altered.model").write_bytes(altered_model)
    with pytest.raises(ValueError, match="cross white-space markers"):
        pieces.encode(documents(spark, []), str(tmp_path / "altered.model"))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert_rows_equal(
        pieces.encode(documents(spark, rows), get_tokenizer_model_path()),
        [(n, []) for n, _ in rows],
    )
    actual = pieces.round_trip(documents(spark, rows), get_tokenizer_model_path())
    assert_rows_equal(actual, [(n, [], "") for n, _ in rows])


def test_positions_are_not_shuffled(spark):
    encoded_df = pieces.encode(
        documents(spark, [(1, "some words")]), get_tokenizer_model_path()
    )
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning(block" not in plan


def test_piece_round_trip_on_sample_data(spark, sample_tables, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in stored_rows(sample_tables, "documents", "doc_id", "text"):
        ids = library.encode(text)
        digests = digest(",".join(map(str, ids))), digest(library.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(piece_round_trip(spark, sample_tables), expected)
