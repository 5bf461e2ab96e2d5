from pathlib import Path

import pytest

from holdfast.errors import MissingColumnError, MissingInputError
from holdfast.sources.csv_extract import ingest_extract, read_csv_table
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import INDUSTRY, USAGE, USAGE_MEASURES

HEADER = "Weight,No. 2,Industry_ID,Industry,Domain,Business_Model,Regulatory_Complexity,Sector,Relative_Churn_Risk"


def read_folder_contents(folder: Path) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def load_industry_csv(spark, folder: Path, content: str):
    (folder / "dim_industry.csv").write_bytes(content.encode())
    return read_csv_table(Folder(spark, str(folder)), INDUSTRY)


def test_resolves_columns_by_name_in_spreadsheet_export(spark, tmp_path):
    df = load_industry_csv(
        spark,
        tmp_path,
        f'\ufeff{HEADER}\r\n3,extra,51," Mills, Ltd ","two\r\nlines",,,,Low\r\n',
    )
    assert df.collect() == [
        (1, 51, " Mills, Ltd ", "two\r\nlines", None, None, None, "Low", 3, "extra")
    ]


def test_plain_export_rows_are_preserved_and_numbered_in_file_order(spark, tmp_path):
    header = ",".join(
        ["customer_id", "workspace_no", "snapshot_month", *USAGE_MEASURES]
    )
    (tmp_path / f"{USAGE}.csv").mkdir()
    for file_name, customer_ids in {"a": [9, 3], "b": [5, 9, 1, 7]}.items():
        lines = [
            header,
            *(
                f"{customer_id},1,2025-01{',' * len(USAGE_MEASURES)}"
                for customer_id in customer_ids
            ),
        ]
        (tmp_path / f"{USAGE}.csv" / file_name).write_text("\n".join(lines))
    df = read_csv_table(Folder(spark, str(tmp_path)), USAGE).filter(
        "loaded_at IS NOT NULL"
    )
    assert sorted(df.select("usage_id", "customer_id").collect()) == [
        (1, 9),
        (1, 9),
        (2, 3),
        (3, 5),
        (4, 1),
        (5, 7),
    ]
    assert df.distinct().count() == 5


def test_undeclared_numeric_column_is_read_as_numeric(spark, tmp_path):
    df = load_industry_csv(spark, tmp_path, f"{HEADER}\n3,1.5,51,,,,,,\n3,,52,,,,,,\n")
    assert [row[-1] for row in df.orderBy("source_row").collect()] == [1.5, None]


def test_invalid_extract_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="fact_customers"):
        ingest_extract(spark, str(tmp_path), str(tmp_path / "loaded"))
    with pytest.raises(MissingColumnError, match="sector"):
        load_industry_csv(spark, tmp_path, HEADER.replace("Sector", "Other"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_industry_csv(spark, tmp_path, f"{HEADER}\nheavy,,51,,,,,,\n").collect()


def test_rejects_mismatched_headers_across_table_files(spark, tmp_path):
    (tmp_path / f"{INDUSTRY}.csv").mkdir()
    swapped_header = HEADER.replace("Industry,Domain", "Domain,Industry")
    for file_name, header in {"a": HEADER, "b": swapped_header}.items():
        (tmp_path / f"{INDUSTRY}.csv" / file_name).write_text(
            f"{header}\n3,,51,x,y,,,,\n"
        )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_table(Folder(spark, str(tmp_path)), INDUSTRY).collect()


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('two', chr(10), 'lines') AS note"
    )
    Folder(spark, str(tmp_path)).write_csv("notes.csv", df)
    loaded_df = spark.read.csv(
        str(tmp_path / "notes.csv"), df.schema, header=True, multiLine=True
    )
    sizes = [
        size
        for _, size in loaded_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 250_000 > max(sizes) and len(loaded_df.inputFiles()) == 3
    assert df.exceptAll(loaded_df).isEmpty()
