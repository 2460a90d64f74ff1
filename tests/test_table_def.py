import datetime as dt
import os

from pyspark.sql import functions as F

from tidewater.operators import bus
from tidewater.sources import table_def

# a made-up definition document in the JSON form (flags and counts as strings)
JSON_DOC = {
    "TableCount": "1",
    "Tables": [{
        "TableName": "tbl_Bus", "TablePath": "dbo/tbl_bus/", "TableOwner": "dbo",
        "TableColumns": [
            {"ColumnName": "tracking_id", "ColumnType": "INT8", "ColumnNullable": "false", "ColumnIsPk": "true"},
            {"ColumnName": "gps_update", "ColumnType": "DATETIME", "ColumnNullable": "false",
             "ColumnDateFormat": "YYYY-MM-dd HH:mm:ss", "ColumnIsPk": "true"},
            {"ColumnName": "created_utc", "ColumnType": "DATETIME", "ColumnDateFormat": "YYYY-MM-dd HH:mm:ss.F", "ColumnScale": "3"},
            {"ColumnName": "modified_utc", "ColumnType": "DATETIME", "ColumnDateFormat": "YYYY-MM-dd HH:mm:ss.F", "ColumnScale": "3"},
            {"ColumnName": "traction_battery", "ColumnType": "REAL4"},
            {"ColumnName": "battery_health", "ColumnType": "REAL4"},
            {"ColumnName": "range", "ColumnType": "INT2"},
            {"ColumnName": "battery_charging_ind", "ColumnType": "BOOLEAN"},
        ],
        "TableColumnsTotal": "8",
    }],
}

# the same definition in the YAML form (booleans and numbers)
YAML_DEF = {
    "TableName": "tbl_Bus",
    "TableDefinition": {"Columns": [
        {"Name": "tracking_id", "Type": "int8", "IsPk": True, "IsNullable": False},
        {"Name": "gps_update", "Type": "datetime", "IsNullable": False, "DateFormat": "YYYY-MM-dd HH:mm:ss", "IsPk": True},
        {"Name": "created_utc", "Type": "datetime", "DateFormat": "YYYY-MM-dd HH:mm:ss.F", "Scale": 3},
        {"Name": "modified_utc", "Type": "datetime", "DateFormat": "YYYY-MM-dd HH:mm:ss.F", "Scale": 3},
        {"Name": "traction_battery", "Type": "real4"},
        {"Name": "battery_health", "Type": "real4"},
        {"Name": "range", "Type": "int2"},
        {"Name": "battery_charging_ind", "Type": "boolean"},
    ]},
}


def test_both_forms_load_the_declared_table():
    (from_json,) = table_def.from_json_document(JSON_DOC)
    from_yaml = table_def.from_yaml_definition(YAML_DEF)
    assert [c.spark_type for c in from_json.columns] == [c.spark_type for c in from_yaml.columns]
    assert from_json.key == from_yaml.key == ["tracking_id", "gps_update"]
    assert from_json.columns == bus.BUS_TABLE.columns
    assert from_json.schema()["created_utc"].metadata["scale"] == 3


def test_other_date_format_and_scale(spark):
    t = table_def.TableDef("t", (
        table_def.ColumnDef("d", "DATETIME", date_format="dd/MM/yyyy HH:mm.F", scale=1),
        table_def.ColumnDef("day", "DATE", date_format="yyyyMMdd"),
    ))
    df = spark.createDataFrame(
        [(["31/12/2023 23:59.987", "20240229"],), (["31/02/2023 10:00", "20230229"],), (["1/12/2023 10:00", ""],)],
        "f array<string>",
    )
    rows = table_def.type_fields(df, t, "f", []).collect()
    assert rows[0]["d"] == dt.datetime(2023, 12, 31, 23, 59, 0, 900000)
    assert rows[0]["day"] == dt.date(2024, 2, 29)
    assert rows[1]["reject_reason"] == "d"
    assert rows[2]["reject_reason"] == "d"


def test_csv_files_round_trip(spark, scratch, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bus_csv.parquet"))
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    for i, f in enumerate(files):
        rows = lines.where(F.col("file_path") == f).orderBy("line_no").select("line").collect()
        with open(f"{scratch}/file{i:03d}.csv", "w", encoding="utf-8") as out:
            out.write("\n".join(r[0] for r in rows) + "\n")
    got = table_def.csv_typed_scan(spark, scratch, bus.BUS_TABLE)
    want = bus.typed_lines(lines)
    cols = [*bus.BUS_NAMES, "reject_reason"]
    assert sorted(got.select(*cols).collect(), key=repr) == sorted(want.select(*cols).collect(), key=repr)
    raw = table_def.csv_scan(spark, scratch)
    assert raw.count() == lines.count()
