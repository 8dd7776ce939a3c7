"""Test the command-line interface for the corpus operators."""

from studylake.llm.__main__ import main


def test_query_writes_result_to_output_path(spark, generated_tables, tmp_path):
    main(["page_texts", generated_tables, "--output", f"{tmp_path}/texts"], spark)
    result = spark.read.parquet(f"{tmp_path}/texts")
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    assert (
        result.count()
        == spark.read.parquet(f"{generated_tables}/pages.parquet").count()
    )
