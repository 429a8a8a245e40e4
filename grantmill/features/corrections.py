"""Correct wrong or missing values entered by applicants and clerks: dates, consultants, partners and amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from grantmill.features import lookups as lists
from grantmill.features.line_joins import join_on_line_key, changed
from grantmill.features.lines import has_supplier
from grantmill.features.readability import with_parsed_values
from grantmill.functions.dates import in_year
from grantmill.functions.flags import flag
from grantmill.functions.numbers import strip_float_suffix
from grantmill.functions.tax_numbers import TAX_NUMBER_KINDS
from grantmill.operators.joins import left_join, with_match_flag
from grantmill.vocabulary import (
    DEFAULT_AGENCY,
    COMPANY_KEY,
    LINE_KEY,
    LINE_DATE_STRING_COLUMNS,
    MISSING_COMPANY_NIF,
    SUPPLIER_KEY,
)

# Date columns in which known typos are replaced, for agency "a" only.
TYPO_PRONE_DATES = ("poc_data", "quit_data")

# A payment year with a mistyped decade digit is only moved forward if the result is before this year.
DECADE_REPAIR_LIMIT = 2020

# Legal forms of a company with a single owner.
SINGLE_OWNER_FORMS = (10, 15, 55)

# Criteria for a consultancy invoice: the item class (per agency), the ledger account and the supplier's activity code.
CONSULTANCY_CLASSES_A = (220, 331, 332, 334, 999)
CONSULTANCY_CLASSES_B = (312, 352)
CONSULTANCY_LEDGER_ACCOUNTS = ("442", "622", "626", "661")
CONSULTANCY_ACTIVITIES = (69200, 70100, 70210, 70220, 73200, 74900, 82110, 82190, 82990)

# Maps each consultant flag to the supplier flag it is copied from when the consultant is imputed.
CONSULTANT_TO_SUPPLIER_FLAG = {
    "nif_consul_valido": "nif_fornec_valido",
    **{f"tipo_consul_{kind}": f"tipo_fornec_{kind}" for kind in TAX_NUMBER_KINDS},
}


def with_manual_corrections(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Apply the patches and typo replacements from the lookup tables to the four date string columns."""
    typos = lists.get_date_typos(lookups).select(lit(DEFAULT_AGENCY), "codigo", "fix")
    lines = left_join(lines, lists.get_date_patches(lookups), lists.PATCH_KEY)
    for name in TYPO_PRONE_DATES:
        lines = left_join(
            lines, typos.toDF("agency", name, f"fix_{name}"), ["agency", name]
        )
    corrected_columns = {
        name: when(col(f"fix_{name}").isNull(), col(name)).otherwise(
            col(f"fix_{name}.texto")
        )
        for name in LINE_DATE_STRING_COLUMNS
    }
    return lines.withColumns(corrected_columns).drop(
        *(f"fix_{name}" for name in LINE_DATE_STRING_COLUMNS)
    )


def with_parsed_dates(lines: DataFrame) -> DataFrame:
    """Parse the raw string values and replace the source dates with invoice, payment and request dates.

    Missing dates fall back to the most closely related date available.
    """
    return (
        with_parsed_values(lines)
        .withColumns(
            {
                "data_fatura": coalesce("doc_data", "poc_data", "pg_data"),
                "data_pagamento": coalesce(
                    "pg_data", "quit_data", "poc_data", "doc_data"
                ),
                "data_ppi": coalesce("evt_data", "doc_data", "poc_data", "pg_data"),
            }
        )
        .drop(*LINE_DATE_STRING_COLUMNS, "evt_data")
    )


def with_repaired_payment_dates(lines: DataFrame) -> DataFrame:
    """Repair the year of payments dated before both their invoice and the application year.

    Adds ``old_pagamento`` and ``rule_no``, which is null where the payment date is plausible. The first
    matching rule sets the new year: (1) ten years later; (2) the application year, if it equals
    ``DECADE_REPAIR_LIMIT``; (3) the invoice year; (4) the application year.
    """
    payment_date = col("data_pagamento")
    application_year = col("ano_cand")
    decade_later = year(payment_date) + 10
    invoice_year = year("data_fatura")
    matching_rule = (
        when(
            (decade_later >= application_year) & (decade_later < DECADE_REPAIR_LIMIT), 1
        )
        .when(application_year == DECADE_REPAIR_LIMIT, 2)
        .when(invoice_year >= application_year, 3)
        .otherwise(4)
    )
    is_implausible = (payment_date < col("data_fatura")) & (
        year(payment_date) < application_year
    )
    lines_with_rule = lines.withColumns(
        {"old_pagamento": payment_date, "rule_no": when(is_implausible, matching_rule)}
    )
    rule_no = col("rule_no")
    new_year = (
        when(rule_no == 1, decade_later)
        .when(rule_no == 3, invoice_year)
        .otherwise(application_year)
    )
    return lines_with_rule.withColumn(
        "data_pagamento",
        when(rule_no.isNull(), payment_date).otherwise(in_year(payment_date, new_year)),
    )


def find_consultancies_by_activity(accounts: DataFrame) -> DataFrame:
    """Return the companies whose accounts have a consultancy activity code in any year."""
    return accounts.where(col("cae").isin(*CONSULTANCY_ACTIVITIES)).select(*COMPANY_KEY)


def is_consultant_imputation_candidate() -> Column:
    """Return whether the line has no consultant and is booked as a consultancy invoice from a known supplier."""
    expense_class = col("classe")
    return (
        (coalesce("nif_consultora", lit(MISSING_COMPANY_NIF)) == MISSING_COMPANY_NIF)
        & has_supplier()
        & when(
            col("agency") == DEFAULT_AGENCY, expense_class.isin(*CONSULTANCY_CLASSES_A)
        ).otherwise(expense_class.isin(*CONSULTANCY_CLASSES_B))
        & strip_float_suffix(col("poc_conta")).isin(*CONSULTANCY_LEDGER_ACCOUNTS)
    )


def with_imputed_consultants(lines: DataFrame, consultancies: DataFrame) -> DataFrame:
    """Impute a missing consultant from the supplier on lines that are consultancy invoices."""
    joined = with_match_flag(
        lines,
        consultancies.withColumnRenamed("nif", "nif_fornecedor"),
        SUPPLIER_KEY,
        "is_consultancy",
    )
    is_imputed = is_consultant_imputation_candidate() & col("is_consultancy")
    flagged = joined.withColumn("consultor_imputado", flag(is_imputed)).drop(
        "is_consultancy"
    )
    return flagged.withColumn(
        "nif_consultora", _supplier_value_if_imputed("nif_fornecedor", "nif_consultora")
    )


def correct_lines(
    merged_lines: DataFrame, lookups: DataFrame, consultancies: DataFrame
) -> DataFrame:
    """Apply all corrections to the merged lines. Patches are keyed by version, so unversioned lines are not patched."""
    if "n_doc" not in merged_lines.columns:
        versioned = merged_lines.withColumn("n_doc", lit(None).cast("long"))
        return correct_lines(versioned, lookups, consultancies).drop("n_doc")
    required_columns = (
        *lists.PATCH_KEY,
        *LINE_DATE_STRING_COLUMNS,
        *("evt_data", "ano_cand", "nat_jur", "socios", "pg_valor_doc"),
        *("classe", "poc_conta", "nif_consultora", "nif_fornecedor"),
        *CONSULTANT_TO_SUPPLIER_FLAG.keys(),
        *CONSULTANT_TO_SUPPLIER_FLAG.values(),
    )
    # Filter first so that only imputation candidates are shuffled for the supplier lookup.
    candidates = with_imputed_consultants(
        merged_lines.where(is_consultant_imputation_candidate()), consultancies
    )
    return changed(
        merged_lines,
        required_columns,
        lambda lines: _apply_corrections(
            lines, lookups, candidates.select(*LINE_KEY, "consultor_imputado")
        ),
    )


def _apply_corrections(
    lines: DataFrame, lookups: DataFrame, imputation_flags: DataFrame
) -> DataFrame:
    lines_with_dates = with_repaired_payment_dates(
        with_parsed_dates(
            with_manual_corrections(join_on_line_key(lines, imputation_flags), lookups)
        )
    )
    is_sole_owner = col("nat_jur").isin(*SINGLE_OWNER_FORMS) & (
        coalesce("socios", lit(0)) == 0
    )
    corrected_columns = {
        "socios": when(is_sole_owner, 1).otherwise(col("socios")),
        "nif_consultora": _supplier_value_if_imputed(
            "nif_fornecedor", "nif_consultora"
        ),
        **{
            name: _supplier_value_if_imputed(supplier_flag, name)
            for name, supplier_flag in CONSULTANT_TO_SUPPLIER_FLAG.items()
        },
    }
    flagged = lines_with_dates.selectExpr(
        "* EXCEPT (consultor_imputado)",
        "coalesce(consultor_imputado, 0) AS consultor_imputado",
    )
    return flagged.withColumns(corrected_columns).drop(
        "nat_jur", "old_pagamento", "rule_no"
    )


def _supplier_value_if_imputed(supplier_column: str, consultant_column: str) -> Column:
    return when(col("consultor_imputado") == 1, col(supplier_column)).otherwise(
        col(consultant_column)
    )
