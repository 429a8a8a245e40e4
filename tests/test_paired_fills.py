"""Both imputation variants (fill kinds) are stored in full, but their shared values use disk space only once."""

from pyspark.sql.functions import col, expr, lit

from grantmill.features.accounts import LINE_SUPPLIER
from grantmill.features.imputation import impute
from grantmill.plans.preparation import store_imputed
from grantmill.plans.run import Run
from grantmill.vocabulary import HISTORY_RATIOS, LINE_KEY
from tests.support import to_sorted_tuples


def test_storing_both_fill_kinds_does_not_double_storage_size(spark, tmp_path):
    # Synthetic ratios with 5% nulls. On every other line, the nulls have a known cause.
    ratios = {
        name: expr(
            f"if(pmod(xxhash64(id, {n}), 20) = 0, NULL, xxhash64({n}, id) / 1e18)"
        )
        for n, name in enumerate(LINE_SUPPLIER.columns(HISTORY_RATIOS))
    }
    flags = dict.fromkeys(
        ("tipo_fornec_estrangeiro", *LINE_SUPPLIER.missing_flags), lit(0)
    )
    keys = {
        "agency": lit("a"),
        "n_proj": lit(1),
        "n_linha": col("id"),
        "nif_fornec_valido": col("id") % 2,
    }
    with Run(spark, "", str(tmp_path)) as run:
        features_df = run.store(
            "features",
            spark.range(5_000, numPartitions=1).withColumns(keys | flags | ratios),
        )
        store_imputed(
            run, "imputed", features_df, features_df, [LINE_SUPPLIER], LINE_KEY
        )

    def get_size_in_bytes(stage: str) -> int:
        return sum(
            path.stat().st_size for path in tmp_path.glob(f"*/{stage}/**/*.parquet")
        )

    assert get_size_in_bytes("imputed") < 1.5 * get_size_in_bytes("features")
    stored_df = run.load("imputed")
    assert stored_df.columns == [
        "agency",
        "fill_kind",
        *features_df.drop("agency").columns,
    ]
    expected_df = impute(features_df, run.load("fill_markers"), [LINE_SUPPLIER]).select(
        *stored_df.columns
    )
    assert stored_df.dtypes == expected_df.dtypes and to_sorted_tuples(
        stored_df
    ) == to_sorted_tuples(expected_df)
