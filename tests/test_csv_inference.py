"""Tests for CSV schema inference. The malformed lines and files are synthetic."""

import math

from lentigo.operators.frames import create_local_df
from lentigo.plans.ingest import csv_infer_types
from lentigo.sources.csv_files import INFERRED_TYPES, read_metadata_csv, type_rank_sql
from tests.support import index_by_key


def test_infers_narrowest_type_for_each_value(spark):
    texts_by_type = {
        None: [None, ""],
        "bigint": [
            "0",
            "+7",
            "-007",
            "9223372036854775807",
            "-9223372036854775808",
            "0" * 30 + "1",
        ],
        "double": [
            "9223372036854775808",
            "1.",
            ".5",
            "-1e5",
            "1e999",
            "NaN",
            "inf",
            "-inf",
        ],
        "string": ["NA", " 1", "1 ", "1\n", "nan", "+inf", "1d", "0x1", "-", "٥"],
    }
    expected = {text: dtype for dtype, texts in texts_by_type.items() for text in texts}
    ranks = (
        create_local_df(spark, zip(expected), "text string")
        .selectExpr("text", type_rank_sql("text"))
        .collect()
    )
    assert {
        text: None if rank is None else INFERRED_TYPES[rank] for text, rank in ranks
    } == expected


def test_merges_schemas_across_files_and_widens_type_for_late_value(
    spark, tmp_path, sql_settings
):
    sql_settings({"spark.sql.files.maxPartitionBytes": "8000"})
    files = {
        "long.csv": [
            "id,size,note",
            *(f"{i},{i}," for i in range(3000)),
            '3000,"0.5",""',
            "3001,too,many,fields",
            "",
        ],
        "other.csv": [
            "note,id,ID,code,code",
            '"a ""b"", c",-1,inf,7,x',
            'broken",-2,1,1,1',
        ],
        "bare.csv": ["id,never"],
        "headless.csv": ['"id', "5"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    profile = csv_infer_types(
        spark, "unused", tmp_path / "out", str(tmp_path / "in")
    ).collect()
    assert {(row.file_name.rpartition("/")[2], *row[1:]) for row in profile} == {
        ("long.csv", 0, "id", 3001, 3001, "bigint", "bigint", 0, 3000),
        ("long.csv", 1, "size", 3001, 3001, "double", "double", 0, 2999),
        ("long.csv", 2, "note", 3001, 0, None, "string", None, None),
        ("other.csv", 0, "note", 1, 1, "string", "string", None, None),
        ("other.csv", 1, "id", 1, 1, "bigint", "bigint", -1, -1),
        ("other.csv", 2, "ID", 1, 1, "double", "double", None, None),
        ("other.csv", 3, "code", 1, 1, "bigint", "string", 7, 7),
        ("other.csv", 4, "code", 1, 1, "string", "string", None, None),
        ("bare.csv", 0, "id", 0, 0, None, "bigint", None, None),
        ("bare.csv", 1, "never", 0, 0, None, "string", None, None),
    }

    rows = index_by_key(
        spark.read.parquet(f"{tmp_path}/out/rows").drop("file_name", "line_id"), "id"
    )
    null_defaults = dict.fromkeys(["size", "never", "ID__2", "code", "code__2"])
    assert len(rows) == 3002
    assert rows[3000] == null_defaults | {"id": 3000, "size": 0.5, "note": ""}
    assert rows[-1] == null_defaults | {
        "id": -1,
        "note": 'a "b", c',
        "ID__2": math.inf,
        "code": "7",
        "code__2": "x",
    }
    assert set(
        spark.read.parquet(f"{tmp_path}/out/quarantine")
        .select("line_no", "line_text", "reason")
        .collect()
    ) == {
        (3003, "3001,too,many,fields", "bad_shape"),
        (3004, "", "bad_shape"),
        (3, 'broken",-2,1,1,1', "bad_shape"),
        (2, "5", "no_header"),
    }


def test_infers_unknown_metadata_column_types_from_all_files(spark, tmp_path):
    header = "image_id,target,Count,thick.mm,grade,blank\n"
    (tmp_path / "1.csv").write_text(header + "007,1,3,2,1,\n" * 2000)
    (tmp_path / "2.csv").write_text(header + '008,0,"",2.5,NA,\n')
    lesions_df = read_metadata_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in lesions_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert sorted(lesions_df.distinct().collect()) == [
        ("007", 1, 3, 2.0, "1", None),
        ("008", 0, None, 2.5, "NA", None),
    ]
