import pyarrow as pa

from rollbook.llm.storage import (
    create_file,
    make_temp_file_name,
    list_files,
    create_directory,
    commit_temp_files,
)
from tests.support import to_tuples


def test_commits_only_temp_files_reported_by_tasks(spark, tmp_path):
    output_dir = create_directory(spark, f"{tmp_path}/files")

    def write_partition(batches):
        for content in (b"of an attempt that was lost", b"kept"):
            with create_file(
                f"{output_dir}/{(temp_name := make_temp_file_name('part.bin'))}"
            ) as file:
                file.write(content)
        for _ in batches:
            yield pa.record_batch({"draft": [temp_name, temp_name]})

    temp_files_df = spark.range(1, numPartitions=1).mapInArrow(
        write_partition, "draft string"
    )
    assert (
        to_tuples(commit_temp_files(temp_files_df, output_dir)) == [("part.bin",)] * 2
    )
    assert to_tuples(list_files(spark, output_dir)) == [(f"{output_dir}/part.bin", 4)]
