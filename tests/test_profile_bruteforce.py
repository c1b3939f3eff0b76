"""Column profile against a direct count over the raw files."""

import os

import pandas as pd
import pyarrow.parquet as pq

from shiftwise.functions.nulls import NULL_TOKENS
from shiftwise.plans import queries as q
from shiftwise.sources.raw import RAW_TABLES


def test_column_profile_matches_direct_counts(spark, odd):
    got = {(r.table_name, r.column_name): r for r in q.column_profile(spark, odd).collect()}
    for table in RAW_TABLES:
        frame = pq.read_table(os.path.join(odd, f"{table}.parquet")).to_pandas()
        for column in frame.columns:
            values = frame[column]
            if values.dtype == object:
                values = values.where(~values.isin(NULL_TOKENS))
            present = values.dropna()
            row = got[(table, column)]
            assert row.row_count == len(frame)
            assert row.null_count == len(frame) - len(present)
            assert row.distinct_count == present.nunique()
            if len(present) == 0:
                assert row.min_value is None and row.max_value is None
            elif values.dtype == object:
                assert (row.min_value, row.max_value) == (min(present), max(present))
            elif pd.api.types.is_numeric_dtype(values):
                assert float(row.min_value) == present.min() and float(row.max_value) == present.max()
