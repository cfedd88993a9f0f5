import pyarrow as pa
from pyspark import TaskContext

from tillbook.llm.files import read_files, write_files


def test_task_retry_writes_each_file_exactly_once_in_order(spark, tmp_path):
    def generate_flaky_contents(batches):
        for row_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            if row_id % 10 == 7 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("This failure is made up for the test")
            yield pa.record_batch({"content": [bytes([row_id, *range(256)])]})

    write_files(
        spark.range(30, numPartitions=3).mapInArrow(
            generate_flaky_contents, "content binary"
        ),
        str(tmp_path),
        ".bin",
        b"END",
    )
    expected = [bytes([row_id, *range(256)]) + b"END" for row_id in range(30)]
    assert [file.read_bytes() for file in sorted(tmp_path.glob("[!.]*"))] == expected
    assert [
        row.content
        for row in read_files(spark, str(tmp_path), ".bin").orderBy("path").collect()
    ] == expected
