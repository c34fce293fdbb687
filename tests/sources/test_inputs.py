from rollbook.sources.inputs import load, spread
from tests.support import write_table


def test_only_small_tables_are_repartitioned_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "a folder é"
    data_dir.mkdir()
    documents_df = load(
        spark, write_table(data_dir, "documents", [{"doc_id": 1}]), "documents"
    )
    assert (
        spread(documents_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("rollbook.sources.inputs.ROW_GROUP_BYTES", 10)
    assert spread(documents_df) is documents_df
