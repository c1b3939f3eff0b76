"""Raw extracts delivered as CSV bind by header name, like the Parquet ones."""

import os

from pyspark.sql import functions as F

from shiftwise.operators.staging import stage_stores
from shiftwise.sources.raw import read_raw


def test_csv_binds_by_name_keeps_extra_columns_and_quotes(spark, sf001, scratch):
    path = os.path.join(scratch, "stores.csv")
    # Made-up extract: headers reordered, an extra column, a value with doubled quotes, null tokens.
    with open(path, "w") as out:
        out.write('Opening_Date,Store_Type,Extra,Store_Id,Store_Name,City,City_Latitude,City_Longitude\n')
        out.write('1/2/2020,Express,x,STR1,"Corner ""Fresh"" Shop",NA,1.5,-2.25\n')
        out.write('31/02/2020,,y,STR2,Plain,Town,3.0,4.0\n')
    staged = stage_stores(read_raw(spark, path, "stores")).orderBy("store_id").collect()
    assert staged[0].store_name == 'Corner "Fresh" Shop' and staged[0].city is None
    assert staged[0].opening_date.isoformat() == "2020-02-01" and staged[1].opening_date is None
    assert staged[1].store_type is None and staged[0].city_latitude == 1.5
    assert staged[0].Extra == "x"


def test_csv_copy_of_a_table_stages_like_parquet(spark, sf001, scratch):
    parquet = read_raw(spark, os.path.join(sf001, "stores.parquet"), "stores")
    csv_path = os.path.join(scratch, "stores_export.csv")
    (parquet.select([F.col(c).cast("string") for c in parquet.columns]).write
     .option("header", True).option("escape", '"').csv(csv_path))
    from_csv = stage_stores(read_raw(spark, csv_path, "stores"))
    assert sorted(from_csv.collect()) == sorted(stage_stores(parquet).collect())
