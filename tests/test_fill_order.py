"""Tests for the order in which imputed rows are written."""

from pyspark.sql.functions import lit

from grantmill.features.accounts import LINE_SUPPLIER
from grantmill.features.imputation import impute
from grantmill.vocabulary import HISTORY_RATIOS
from tests.support import create_df


def test_imputed_rows_are_contiguous_by_fill_kind(spark):
    ratios = dict.fromkeys(
        LINE_SUPPLIER.columns(HISTORY_RATIOS), lit(None).cast("double")
    )
    flags = dict.fromkeys(
        ("nif_fornec_valido", "tipo_fornec_estrangeiro", *LINE_SUPPLIER.missing_flags),
        lit(1),
    )
    features_df = spark.range(2, numPartitions=1).withColumns(
        {"agency": lit("a")} | ratios | flags
    )
    markers_df = create_df(
        spark,
        "agency string, column_name string, marker double",
        [("a", "fornec_mscore_t1", -3.0)],
    )
    imputed_df = impute(features_df, markers_df, [LINE_SUPPLIER]).select(
        "fill_kind", "fornec_mscore_t1", "fornec_mscore_t2"
    )
    assert (
        list(map(tuple, imputed_df.collect()))
        == [("mean", -3, None)] * 2 + [("zero", 0, 0)] * 2
    )
