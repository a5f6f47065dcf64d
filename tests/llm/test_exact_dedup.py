from pyspark.sql import functions as F

from tests.building import values
from tests.comparing import assert_same_rows, run_reference_query
from tests.llm.corpus import write_documents
from tickertide.llm import queries
from tickertide.llm.exact_dedup import ExactDedup

LONG_TEXT = "word " * 40_000


def land(base_dir, name, *rows):
    write_documents(
        base_dir / "landed" / f"{name}.parquet",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )


def run_dedup_stream(spark, base_dir, **options):
    dedup = ExactDedup(
        spark, str(base_dir / "landed"), str(base_dir / "state"), **options
    )
    query = dedup.start()
    query.awaitTermination()
    return (
        values(dedup.decisions(), "doc_id", "keep_id", "group_size", "kept"),
        query.lastProgress,
    )


def test_sample_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_reference_query(data_dir, "exact_duplicates"),
    )


def test_persisted_state_detects_duplicates_across_restarts(spark, tmp_path):
    land(
        tmp_path,
        "first day",
        (5, "Straße Ä"),
        (1, None),
        (2, LONG_TEXT),
        (7, "twice"),
        (7, "twice"),
    )
    run_dedup_stream(spark, tmp_path)
    land(
        tmp_path,
        "second",
        (3, "sTRAßE Ä"),
        (4, "straße ä"),
        (6, ""),
        (8, LONG_TEXT + "."),
        (None, LONG_TEXT.upper()),
    )
    decisions, progress = run_dedup_stream(spark, tmp_path)
    assert decisions == [
        (None, 2, 2, False),
        (1, 6, 2, False),
        (2, 2, 2, True),
        (3, 5, 2, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 6, 2, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
    ]
    (state_operator,) = progress.stateOperators
    assert (
        state_operator.numRowsTotal == 6
        and "rocksdbGetCount" in state_operator.customMetrics
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path, any_join):
    def length_digest(text):
        return F.length(text).cast("string")

    land(tmp_path, "first", (5, "aa"), (6, "bb"), (7, "AA"))
    run_dedup_stream(spark, tmp_path, digest=length_digest)
    land(tmp_path, "second", (1, "BB"), (2, "cc"), (3, "aa"))
    decisions, _ = run_dedup_stream(spark, tmp_path, digest=length_digest)
    assert [row[:3] for row in decisions] == [
        (1, 6, 2),
        (2, 2, 1),
        (3, 7, 3),
        (5, 7, 3),
        (6, 6, 2),
        (7, 7, 3),
    ]


def test_batch_replay_is_idempotent_and_empty_input_returns_no_rows(spark, tmp_path):
    land(tmp_path, "empty")
    assert run_dedup_stream(spark, tmp_path)[0] == []
    land(tmp_path, "first", (1, "a"), (2, "a"))
    before, _ = run_dedup_stream(spark, tmp_path)
    for name in ("1", ".1.crc"):
        (tmp_path / "state/checkpoint/commits" / name).unlink()
    after, progress = run_dedup_stream(spark, tmp_path)
    assert progress.numInputRows and after == before == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
