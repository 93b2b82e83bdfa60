import datetime as dt
import uuid

import pytest
from ledgerloom.sources.csv import EmptyFileError, read_reference_csv, write_reference_csv

D = dt.datetime
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_csv_reads_types_and_fails_on_bad_files(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("merchant_id,merchant_rating,joined_date\nm1,4.5,3/7/2024\nm2,,NA\n")
    df = read_reference_csv(spark, str(good))
    assert dict(df.dtypes) == {"merchant_id": "string", "merchant_rating": "double", "joined_date": "string"}
    assert [tuple(r) for r in df.collect()] == [("m1", 4.5, "3/7/2024"), ("m2", None, "NA")]
    header_only = tmp_path / "empty.csv"
    header_only.write_text("merchant_id,merchant_rating\n")
    with pytest.raises(EmptyFileError):
        read_reference_csv(spark, str(header_only))
    short = tmp_path / "short.csv"
    short.write_text("a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        read_reference_csv(spark, str(short)).collect()
    with pytest.raises(Exception):
        read_reference_csv(spark, str(tmp_path / "missing.csv"))


def test_csv_keeps_text_as_written(spark, tmp_path):
    rows = [(" Acme ", "2024-01-05", 4.5), ("", "2024-01-06", None), (None, "2024-01-07", 3.0),
            ('two\nlines, "quoted"', "2024-01-08", 1.0), ("back\\slash\\", "2024-01-09", 2.0), ("NA", None, 2.5)]
    path = str(tmp_path / "merchants")
    write_reference_csv(spark.createDataFrame(rows, "name string, joined_date string, rating double"), path)
    df = read_reference_csv(spark, path)
    assert dict(df.dtypes) == {"name": "string", "joined_date": "string", "rating": "double"}
    assert [tuple(r) for r in df.collect()] == rows
