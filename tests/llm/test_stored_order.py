"""Tests that row positions match the order in which a table was written."""

from moodwire.llm.stored_order import with_stored_position
from moodwire.session import scoped_settings
from tests.comparison import rows
from tests.llm import corpora


def test_preserves_write_order_across_file_splits(spark, tmp_path):
    path = str(tmp_path / "sorted")
    # Make the later files larger, because Spark scans the largest files first.
    input_df = spark.range(10, numPartitions=1).union(
        spark.range(10, 3000, numPartitions=2)
    )
    input_df.write.option("parquet.block.size", 1024).parquet(path)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        result_df = with_stored_position(spark.read.parquet(path))
        assert rows(result_df, "id", "position") == [(n, n) for n in range(3000)]


def test_assigns_positions_to_in_memory_edge_case_rows(spark):
    input_rows = corpora.odd_rows()
    result_df = with_stored_position(
        corpora.with_clashing_columns(corpora.documents(spark, input_rows))
    )
    assert rows(result_df, "position") == [(n,) for n in range(len(input_rows))]
    corpora.assert_clashing_columns_intact(result_df)
