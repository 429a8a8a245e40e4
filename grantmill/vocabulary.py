"""Keys, codes and column names shared across the library.

Data is never combined across agencies, so every key starts with ``agency``.
"""

AGENCY_KEY = ("agency",)
PROJECT_KEY = ("agency", "n_proj")
LINE_KEY = (*PROJECT_KEY, "n_linha")
REQUEST_KEY = (*PROJECT_KEY, "ppi")
COMPANY_KEY = ("agency", "nif")
SUPPLIER_KEY = ("agency", "nif_fornecedor")
PROJECT_SUPPLIER_KEY = (*PROJECT_KEY, "nif_fornecedor")

# Agency "a" has its own business rules; all other agencies use the rules of "b".
DEFAULT_AGENCY = "a"

# The two families of documents that review a project's expenses.
INTERIM_FAMILY = "appi"
CLOSING_FAMILY = "facie"

# The two prediction targets: ineligible invoice lines and annulled projects.
INELIGIBILITY = "inelegibilidades"
ANNULMENT = "anulacoes"
TARGETS = (INELIGIBILITY, ANNULMENT)

APPROVED_STATUS = "E"
MISSING_COMPANY_NIF = "0"
MISSING_CATEGORY = "nulo"

# Financial ratios from the annual accounts. History ratios are year-over-year comparisons.
YEAR_RATIOS = (
    "n_trabalhadores",
    "volume_negocios",
    "ativo_total",
    "emprestimos_obtidos_passivo_cor",
    "emprestimos_obtidos_passivo_ncor",
    "autonomia_financeira",
    "ebitda_vn",
    "resultado_liquido_vn",
    "alavancagem_financeira",
    "vab_trabalhador",
    "liquidez_geral",
    "rentabilidade_capitais_proprios",
    "cmvmc_fornecedores",
    "cmvmc_inventario",
    "resultadoliquido_ativo",
    "clientes_vn",
)
HISTORY_RATIOS = (
    "crescimento_vn",
    "dsri",
    "aqi",
    "depi",
    "sgai",
    "lvgi",
    "tata",
    "mscore",
)
RATIOS = YEAR_RATIOS + HISTORY_RATIOS

# Columns of the invoice extracts: date strings, claimed amounts and patchable dates.
LINE_DATE_STRING_COLUMNS = ("doc_data", "poc_data", "quit_data", "pg_data")
CLAIMED_AMOUNT_COLUMNS = (
    "doc_valor",
    "desp_valor",
    "desp_inv",
    "desp_eleg",
    "quit_eleg",
    "pg_valor",
)
PATCHABLE_DATE_COLUMNS = ("doc_data", "pg_data")

# Columns of the per-project files supplied by other teams.
ANNULMENT_COLUMNS = ("anulado", "investimento", "incentivo", "postos")
TEXT_METRIC_COLUMNS = ("tm_palavras", "tm_semelhanca", "tm_clareza", "tm_novidade")
