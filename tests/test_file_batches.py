"""Tests that file contents reach Python in small Arrow batches, regardless of the number of files per task."""

import pyarrow as pa

from tests.support.tables import write_files
from tillroll.sources.files import _read_files, list_files, with_content

MEGABYTE = 1024 * 1024


def test_file_contents_are_streamed_in_size_limited_batches(spark, tmp_path):
    contents = {f"{i}.bin": bytes([i]) * MEGABYTE for i in range(24)} | {
        "empty.bin": b""
    }
    files_df = list_files(spark, write_files(tmp_path, contents))
    content_batches = list(
        _read_files(files_df.toArrow().combine_chunks().to_batches())
    )
    assert {
        row["file_path"]: row["content"]
        for batch in content_batches
        for row in batch.to_pylist()
    } == contents
    assert max(batch.nbytes for batch in content_batches) < 4 * MEGABYTE

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    assert (
        max(
            row.n
            for row in with_content(files_df)
            .coalesce(1)
            .mapInArrow(get_batch_sizes, "n long")
            .collect()
        )
        < 8 * MEGABYTE
    )
