"""Test that packing string columns is lossless and reduces shuffle size. The malformed strings are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from garimpo.jobs.lookups import LAYOUTS
from garimpo.plans.bundles import apply_with_packed_strings
from garimpo.plans.ordering import sorted_evenly
from tests.support import assert_same_rows, collect_rows, stage_totals, table


def test_packed_strings_round_trip_unchanged(spark):
    values = [
        None,
        b"",
        b" ",
        b"\x1f",
        b"\x1e",
        b"a\x1fb\x1e",
        b"\0\n",
        "ação 🙂".encode(),
        b"\xc3",
        b"\xa7",
    ]
    binary_df = table(
        spark,
        "id long, a binary, b binary",
        [(n, *pair) for n, pair in enumerate(product(values, values))],
    )
    string_df = binary_df.selectExpr("string(a) AS a", "id", "string(b) AS b")
    shuffled_df = apply_with_packed_strings(
        string_df,
        [],
        lambda packed_df: packed_df.repartition(3, "id").withColumn("added", F.lit(1)),
    )
    assert shuffled_df.dtypes == [*string_df.dtypes, ("added", "int")]
    assert_same_rows(
        shuffled_df.select("id", F.hex("a"), F.hex("b")),
        binary_df.select("id", F.hex("a"), F.hex("b")),
    )


def test_layout_matches_plain_sort_order_with_fewer_shuffle_bytes(spark):
    columns = ["uf", "cnpj_basico", *(f"text{index}" for index in range(25))]
    layout = LAYOUTS["leads"]
    string_exprs = (
        f"left(md5(id || '{name}'), pmod(hash(id, '{name}'), 9)) AS {name}"
        for name in columns
    )
    df = spark.range(5000).selectExpr("string(id) AS cnpj", *string_exprs)
    with stage_totals(spark) as sort_metrics:
        expected = collect_rows(sorted_evenly(df, layout.order))
    with stage_totals(spark) as layout_metrics:
        assert collect_rows(layout.arrange(df)) == expected
    assert layout_metrics["shuffleWriteBytes"] < 0.8 * sort_metrics["shuffleWriteBytes"]
