from datetime import datetime
from decimal import Decimal

from pacelake.operators.profiling import infer_types
from tests.support import frame

NAN = float("nan")

# Column name -> (Spark type, first value, second value, expected SQL type).
CASES = {
    "all_null": ("bigint", None, None, "VARCHAR(255)"),
    "all_nan": ("double", NAN, None, "VARCHAR(255)"),
    "flags": ("boolean", True, None, "BOOLEAN"),
    "bits": ("bigint", 0, 1, "BOOLEAN"),
    "float_bits": ("float", 1.0, NAN, "BOOLEAN"),
    "text_bits": ("string", "0", "1", "VARCHAR(1)"),
    "nine_digits": ("bigint", 999_999_999, -999_999_999, "INTEGER"),
    "ten_digits": ("int", 2, 1_000_000_000, "BIGINT"),
    "ten_digits_below_zero": ("bigint", 2, -1_000_000_000, "BIGINT"),
    "smallest": ("bigint", -(2**63), None, "BIGINT"),
    "tiny_with_null": ("tinyint", 5, None, "INTEGER"),
    "whole_floats": ("double", 2.0, 3.0, "FLOAT"),
    "almost_zero": ("decimal(38,38)", Decimal("1e-38"), Decimal(0), "FLOAT"),
    "padded": ("string", "O'Neil ", "", "VARCHAR(7)"),
    "code_points": ("string", "a🏃é", None, "VARCHAR(3)"),
    "only_empty": ("string", "", "", "VARCHAR(1)"),
    "times": ("timestamp_ntz", datetime(2024, 1, 1), None, "VARCHAR(255)"),
    "lists": ("array<int>", [0, 1], [], "VARCHAR(255)"),
}


def make_cases_df(spark):
    dtypes, first_row, second_row, _ = zip(*CASES.values(), strict=True)
    return frame(
        spark,
        [first_row, second_row],
        ", ".join(f"{name} {dtype}" for name, dtype in zip(CASES, dtypes, strict=True)),
    )


def test_inference_rules_apply_in_precedence_order(spark):
    sql_types, row_count = infer_types(make_cases_df(spark))
    assert list(sql_types.items()) == [(name, case[-1]) for name, case in CASES.items()]
    assert row_count == 2


def test_inferred_types_are_independent_of_duplicates_and_partitioning(spark):
    cases_df = make_cases_df(spark)
    assert (
        infer_types(cases_df.union(cases_df).repartition(7))[0]
        == infer_types(cases_df)[0]
    )


def test_numeric_boolean_inference_can_be_disabled(spark):
    sql_types, _ = infer_types(
        make_cases_df(spark).select("flags", "bits", "float_bits"),
        numeric_booleans=False,
    )
    assert sql_types == {"flags": "BOOLEAN", "bits": "INTEGER", "float_bits": "FLOAT"}


def test_empty_dataframe_uses_fallback_types(spark):
    assert infer_types(make_cases_df(spark).limit(0)) == (
        dict.fromkeys(CASES, "VARCHAR(255)"),
        0,
    )


def test_column_names_are_not_parsed_as_sql(spark):
    names = [
        "a.b",
        "it's",
        "back`tick",
        "back\\slash",
        "select",
        "${spark.app.name}",
        "row_count",
    ]
    df = frame(
        spark, [(5,) * len(names)], ", ".join(f"c{n} int" for n in range(len(names)))
    ).toDF(*names)
    assert infer_types(df)[0] == dict.fromkeys(names, "INTEGER")
