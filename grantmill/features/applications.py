"""Features derived from the application form and its annexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    length,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
    year,
)

from grantmill.features import lookups as lists
from grantmill.functions.dates import read_date
from grantmill.functions.flags import flag, flag_or_null
from grantmill.functions.money import sum_cents
from grantmill.functions.numbers import percent
from grantmill.functions.tax_numbers import (
    TAX_NUMBER_KINDS,
    parse_company_id,
    read_tax_number,
    valid_kind,
)
from grantmill.operators.joins import left_join
from grantmill.operators.keys import Resolved, resolve_unique_rows
from grantmill.operators.ordering import max_rows_per_group
from grantmill.sources.schemas import FUNDING_YEARS
from grantmill.vocabulary import COMPANY_KEY, MISSING_COMPANY_NIF, PROJECT_KEY

# Labels for the company size codes used in the application form.
COMPANY_SIZE_LABELS = {"1": "Micro", "2": "Pequena", "3": "Média", "4": "Não PME"}

# Funding line codes included in the funding mix: equity, self-financing and loans.
FUNDING_SHARES = {
    1: "cap_proprios_calc",
    2: "autofinanciamento_calc",
    4: "financiamentos_calc",
}

# Activity groups at or above this code are services; lower codes are industry.
FIRST_SERVICES_GROUP = 37


def filter_by_topic(details: DataFrame, topic: str) -> DataFrame:
    """Filter application details to a single topic (an annex of the form)."""
    return details.where(col("topico") == topic)


def get_unique_applications(applications: DataFrame) -> Resolved:
    """Return the application of each project that has exactly one, with tax numbers parsed.

    A missing applicant is null; a missing consultant defaults to the ``MISSING_COMPANY_NIF`` sentinel.
    """
    return (
        resolve_unique_rows(applications, PROJECT_KEY)
        .with_column("nif_promotor", read_tax_number(col("nif_promotor")))
        .with_column("nif_consultora", parse_company_id(col("nif_consultora")))
    )


def build_general_features(applications: DataFrame) -> DataFrame:
    """Derive tax number flags, company size, locations and company age at application from unique applications."""
    founding_year = year(
        least(read_date(col("dt_const")), read_date(col("dt_inicio_act")))
    )
    enriched = applications.withColumns(
        {
            "kind_prom": valid_kind(col("nif_promotor")),
            "kind_consul": valid_kind(col("nif_consultora")),
            "ano_abertura": founding_year,
        }
    ).replace(COMPANY_SIZE_LABELS, subset=["dimensao"])
    age = try_subtract("ano_cand", "ano_abertura")
    return enriched.select(
        *PROJECT_KEY,
        "ano_cand",
        "nat_jur",
        "nif_promotor",
        *_tax_number_flags("prom", "nif_promotor"),
        "nif_consultora",
        flag(col("nif_consultora") != MISSING_COMPANY_NIF).alias(
            "apresenta_consultora"
        ),
        *_tax_number_flags("consul", "nif_consultora"),
        col("dimensao").alias("dimensao_emp"),
        col("concelho_promotor").alias("loc_investimento"),
        col("concelho_resumo").alias("loc_sede"),
        "ano_abertura",
        age.alias("anos_ate_cand"),
        flag_or_null(age <= 0).alias("emp_recente"),
        flag_or_null(age <= 3).alias("emp_menos_3_anos_cand"),
        flag_or_null(age <= 4).alias("emp_menos_4_anos_cand"),
    )


def _tax_number_flags(role: str, nif_column: str) -> list[Column]:
    is_present = col(nif_column).isNotNull()
    kind = col(f"kind_{role}")
    conditions = {
        f"nif_{role}_valido": kind.isNotNull(),
        **{f"tipo_{role}_{name}": kind == name for name in TAX_NUMBER_KINDS},
    }
    return [
        when(is_present, flag(condition)).alias(name)
        for name, condition in conditions.items()
    ]


def build_region_features(applications: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up the investment and head office regions; unmapped municipalities get a null region."""
    region_columns = {
        "concelho_promotor": "regiao_investimento",
        "concelho_resumo": "regiao_sede",
    }
    region_lookup = lists.get_regions(lookups)
    for municipality_column, region_column in region_columns.items():
        applications = left_join(
            applications,
            region_lookup.toDF(municipality_column, region_column),
            [municipality_column],
        )
    return applications.select(*PROJECT_KEY, *region_columns.values())


def funding_mix(funding_lines: DataFrame) -> DataFrame:
    """Compute equity, self-financing and loans as percentages of their total, or all 0 if the total is 0."""
    code, amount = col("rubrica"), col("amount")
    yearly_amounts = funding_lines.where(code.isin(*FUNDING_SHARES)).withColumn(
        "amount", explode(array(*FUNDING_YEARS))
    )
    share_exprs = (
        percent(sum_cents(when(code == funding_code, amount)), sum_cents(amount)).alias(
            name
        )
        for funding_code, name in FUNDING_SHARES.items()
    )
    return (
        yearly_amounts.groupBy(*PROJECT_KEY)
        .agg(*share_exprs)
        .fillna(0.0, subset=list(FUNDING_SHARES.values()))
    )


def get_main_activity_codes(details: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each project's distinct highest-share activity codes and their groups; ``grupo`` is null if unmapped."""
    activity_shares = (
        filter_by_topic(details, "cae").select(*PROJECT_KEY, "cae", "perc").distinct()
    )
    return left_join(
        max_rows_per_group(activity_shares, PROJECT_KEY, col("perc")),
        lists.get_activity_groups(lookups),
        ["cae"],
    )


def main_activity(codes: DataFrame) -> DataFrame:
    """Select one group per project from ``get_main_activity_codes``, preferring the longest (most specific) name."""
    sort_key = struct(length("nome_grupo"), -col("grupo").cast("long"))
    main_groups = (
        codes.where(col("grupo").isNotNull())
        .groupBy(*PROJECT_KEY)
        .agg(max_by(struct("grupo", "nome_grupo"), sort_key).alias("main"))
    )
    return main_groups.select(
        *PROJECT_KEY,
        col("main.grupo").alias("grupo_cae_proj"),
        col("main.nome_grupo").alias("nome_grupo_cae_proj"),
        when(col("main.grupo") >= FIRST_SERVICES_GROUP, "servicos")
        .otherwise("industria")
        .alias("tipo_cae"),
    )


def find_unmapped_codes(codes: DataFrame) -> DataFrame:
    """Return the codes from ``get_main_activity_codes`` that have no group, with the number of affected projects."""
    return (
        codes.where(col("grupo").isNull())
        .groupBy("agency", "cae")
        .agg(count("*").alias("n_projects"), F.min("n_proj").alias("first_proj"))
    )


def get_partners(details: DataFrame) -> DataFrame:
    """Return one row per project and partner ``nif``, with the partner's occurrence count in ``n_rows``."""
    partner_rows = (
        filter_by_topic(details, "socio")
        .withColumn("nif", read_tax_number(col("nif")))
        .where(col("nif").isNotNull())
    )
    return partner_rows.groupBy(*PROJECT_KEY, "nif").agg(count("*").alias("n_rows"))


def get_partners_as_suppliers(details: DataFrame) -> DataFrame:
    """Return each project's partners with ``nif`` aliased to ``nif_fornecedor``, for joining to invoice lines."""
    return get_partners(details).select(
        *PROJECT_KEY, col("nif").alias("nif_fornecedor")
    )


def partner_features(details: DataFrame) -> DataFrame:
    """Count each project's listed partners and flag whether any of them is also a partner in another project."""
    partners = get_partners(details)
    projects_per_partner = partners.groupBy(*COMPANY_KEY).agg(
        count("*").alias("n_projects")
    )
    return (
        left_join(partners, projects_per_partner, COMPANY_KEY)
        .groupBy(*PROJECT_KEY)
        .agg(
            F.sum("n_rows").alias("socios"),
            flag(F.max("n_projects") > 1).alias("pares_socios_dif_projs"),
            lit(1).alias("apresenta_socios"),
        )
    )


def foreign_sales_flag(details: DataFrame) -> DataFrame:
    """Flag whether the applicant's total pre-project foreign sales are greater than zero."""
    has_foreign_sales = flag(sum_cents("vendas_pre") > 0).alias(
        "vendas_merc_ext_sup_0_pre_proj"
    )
    return (
        filter_by_topic(details, "venda").groupBy(*PROJECT_KEY).agg(has_foreign_sales)
    )
