import struct

import pytest
import zstandard

from pitchtrace.llm import warc
from tests.compare import to_sorted_rows


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_small_input_skips_compression_dictionary_and_revisit_records(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_warc(
        pages(spark, [(1, "a", "é"), (2, "b", "é")]), archive_dir, min_revisit_bytes=3
    )
    records_df = warc.read_warc(spark, archive_dir)
    assert (
        to_sorted_rows(records_df, "record_type", "payload_bytes")
        == [("response", 2)] * 2
    )
