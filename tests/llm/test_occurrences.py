"""Tests for splitting first and duplicate line occurrences, checked against a full sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from scanledger.llm.occurrences import pack_occurrences, split_occurrences


def test_marks_all_but_first_occurrence_of_each_line_as_duplicates(spark):
    occurrences = np.random.default_rng(1).integers(
        [-200, -3, -2, 0], [200, 3, 2, 4], (1000, 4)
    )
    overlapping_slices = [slice(0, 600), slice(0, 0), slice(400, 1000)]
    packed_table = pa.concat_tables(
        pa.table(pack_occurrences(occurrences[row_slice]))
        for row_slice in overlapping_slices
    )
    first_df, duplicates_df = split_occurrences(
        spark.createDataFrame(packed_table), spark.range(-50, 50)
    )

    distinct_occurrences = set(map(tuple, occurrences.tolist()))
    first_occurrences = set(
        {row[0]: row for row in sorted(distinct_occurrences, reverse=True)}.values()
    )
    assert sorted(first_df.collect()) == sorted(
        row for row in first_occurrences if -50 <= row[0] < 50
    )
    assert set(duplicates_df.collect()) == distinct_occurrences - first_occurrences
