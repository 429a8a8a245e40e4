"""Explicit schemas for all extracts. Schemas are never inferred, and columns not listed here are not read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from grantmill.vocabulary import (
    CLAIMED_AMOUNT_COLUMNS,
    LINE_DATE_STRING_COLUMNS,
    RATIOS,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

APPLICATION_DATE_TEXTS = ("dt_const", "dt_inicio_act", "dt_inicio", "dt_fim")
FUNDING_YEARS = ("val_p1", *(f"val_{year}" for year in range(8)))


def _fields_of_type(data_type: DataType, names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_project_schema(**columns: DataType) -> StructType:
    return _build_schema(n_proj=LONG, agency=TEXT, **columns)


# Fields that the applicant reports for a claimed invoice line.
_CLAIM_FIELDS = {
    **_fields_of_type(LONG, ("n_linha", "ppi", "n_ordem")),
    **_fields_of_type(
        TEXT, ("tipo", "c_an", "doc_nif", "doc_pais", *LINE_DATE_STRING_COLUMNS)
    ),
    **_fields_of_type(DOUBLE, CLAIMED_AMOUNT_COLUMNS),
    **_fields_of_type(TEXT, ("pg_valor_doc", "poc_conta", "cert_sn")),
}

# Extracts delivered separately by each agency.
AGENCY_EXTRACTS = {
    "applications": _build_project_schema(
        ano_cand=INT,
        nif_promotor=TEXT,
        nif_consultora=TEXT,
        nat_jur=INT,
        dimensao=TEXT,
        concelho_promotor=TEXT,
        concelho_resumo=TEXT,
        **_fields_of_type(TEXT, APPLICATION_DATE_TEXTS),
    ),
    "funding_lines": _build_project_schema(
        rubrica=INT,
        rubrica_d=TEXT,
        perc=DOUBLE,
        **_fields_of_type(DOUBLE, FUNDING_YEARS),
    ),
    "application_details": _build_project_schema(
        topico=TEXT,
        cae=TEXT,
        cae_d=TEXT,
        perc=DOUBLE,
        nif=TEXT,
        vendas_pre=DOUBLE,
        tipologia=TEXT,
        selecao=TEXT,
        dominio=TEXT,
    ),
    "application_reviews": _build_project_schema(
        n_doc=LONG,
        parecer=TEXT,
        pontuacao=DOUBLE,
        crit_a=DOUBLE,
        crit_b=DOUBLE,
        crit_c=DOUBLE,
        crit_d=DOUBLE,
    ),
    "request_events": _build_project_schema(
        n_doc=LONG, n_linha=LONG, evt_data=TEXT, loaded_at=TIME
    ),
    "expense_reviews": _build_project_schema(familia=TEXT, n_doc=TEXT, elegivel=DOUBLE),
    "investment_lines": _build_project_schema(
        familia=TEXT, n_doc=TEXT, n_ordem=LONG, classe=INT
    ),
    "invoice_lines": _build_project_schema(
        familia=TEXT,
        n_doc=TEXT,
        **_CLAIM_FIELDS,
        amostra=TEXT,
        an_vd_v=TEXT,
        an_eleg_e=TEXT,
        an_eleg_v=DOUBLE,
        loaded_at=TIME,
    ),
    "request_lines": _build_project_schema(**_CLAIM_FIELDS, loaded_at=TIME),
    "company_accounts": _build_schema(
        nif=TEXT,
        agency=TEXT,
        ficheiro=TEXT,
        ano=INT,
        cae=TEXT,
        **_fields_of_type(TEXT, RATIOS),
    ),
    "project_features": _build_project_schema(
        origem=TEXT,
        anulado=INT,
        investimento=DOUBLE,
        incentivo=DOUBLE,
        postos=INT,
        tm_palavras=INT,
        tm_semelhanca=DOUBLE,
        tm_clareza=DOUBLE,
        tm_novidade=DOUBLE,
    ),
}

# Manually maintained reference tables shared by all agencies.
SHARED_LISTS = {
    "lookup_lists": _build_schema(
        entry_no=LONG,
        lista=TEXT,
        codigo=TEXT,
        texto=TEXT,
        grupo=INT,
        agency=TEXT,
        n_proj=LONG,
        n_doc=LONG,
        n_linha=LONG,
    ),
    "field_docs": _build_schema(
        entry_no=LONG,
        **_fields_of_type(
            TEXT, ("ficheiro_fonte", "campo_fonte", "tipo_fonte", "descricao_fonte")
        ),
        **_fields_of_type(
            TEXT,
            ("ficheiro_destino", "campo_destino", "tipo_destino", "descricao_destino"),
        ),
        agencia=TEXT,
        nivel_analise=TEXT,
        pode_ser_feature=INT,
    ),
}

SCHEMAS = AGENCY_EXTRACTS | SHARED_LISTS


def columns_of_type(table: str, *data_types: DataType) -> list[str]:
    """Return the names of an extract's columns that have one of the given data types."""
    return [field.name for field in SCHEMAS[table] if field.dataType in data_types]
