from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from fathomark.llm.inputs import read_repartitioned


def write_documents(spark, data_dir, n_rows: int, n_files: int) -> None:
    docs = spark.range(n_rows, numPartitions=n_files).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")


def test_single_split_is_repartitioned_across_all_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    write_documents(spark, tmp_path, 10 * n_cores, n_files=1)
    docs = read_repartitioned(spark, str(tmp_path), "documents")
    doc_ids, partition_ids = zip(*docs.select("doc_id", spark_partition_id()).collect())
    assert sorted(doc_ids) == list(range(10 * n_cores))
    assert len(set(partition_ids)) == n_cores


def test_many_splits_are_not_shuffled(spark, tmp_path, set_conf, capsys):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    n_cores = spark.sparkContext.defaultParallelism
    write_documents(spark, tmp_path, 10 * n_cores, n_files=n_cores)
    read_repartitioned(spark, str(tmp_path), "documents").explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_empty_table_returns_no_rows(spark, tmp_path):
    write_documents(spark, tmp_path, 0, n_files=1)
    assert read_repartitioned(spark, str(tmp_path), "documents").collect() == []
