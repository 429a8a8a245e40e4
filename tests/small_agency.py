"""Synthetic agency dataset with two reviewed projects, small enough to compute every expected result by hand.

The lines retained after filtering are lines 1 to 3 of project 1, and lines 1 and 2 of project 2, which is closing.
"""

from datetime import datetime

from tests.support import write_extracts

# Tax IDs (NIFs) in lexicographic order. Only the supplier's is invalid.
SUPPLIER = "11"
SOLE_TRADER = "123456789"
COMPANY = "500000000"
CONSULTANT = "900000007"


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


_FIRST_REQUEST = {"n_proj": 1, "n_doc": "2", "ppi": 1, "n_ordem": 1, "doc_pais": "PT"}
_SECOND_REQUEST = {
    "n_proj": 2,
    "familia": "facie",
    "n_doc": "1",
    "ppi": 1,
    "n_ordem": 1,
}
_DUPLICATE_INVOICE = {
    "n_linha": 1,
    "doc_pais": "PT",
    "doc_valor": 100.0,
    "desp_valor": 100.0,
}

TABLES = {
    "applications": [
        {
            "n_proj": 1,
            "ano_cand": 2016,
            "nif_promotor": COMPANY,
            "nif_consultora": CONSULTANT,
            "dimensao": "1",
        }
        | {
            "concelho_promotor": "Foz",
            "concelho_resumo": "Lis",
            "nat_jur": 10,
            "dt_const": "2010-05-05",
        }
        | {"dt_inicio": "2017-02-01", "dt_fim": "2017-12-31"},
        {
            "n_proj": 2,
            "ano_cand": 2016,
            "nif_promotor": SOLE_TRADER,
            "dimensao": "9",
            "concelho_promotor": "foz",
        }
        | {"nat_jur": 10, "dt_const": "2016-01-01", "dt_inicio_act": "soon"},
        *rows("ano_cand", (2015,), (2016,), n_proj=3),
    ],
    "funding_lines": rows("rubrica val_0", (1, 25.0), (4, 75.0)),
    "application_details": [
        *rows(
            "n_proj cae perc",
            (1, "10", 50.0),
            (1, "20", 50.0),
            (2, "99", 100.0),
            topico="cae",
        ),
        *rows(
            "n_proj nif",
            (1, SUPPLIER),
            (1, SUPPLIER),
            (3, SUPPLIER),
            (3, "22"),
            (4, "33"),
            topico="socio",
        ),
        *rows("n_proj vendas_pre", (1, 5.0), (2, 5.0), (2, -5.0), topico="venda"),
        *rows(
            "n_proj tipologia selecao",
            (1, "X", "no"),
            (2, "Y", None),
            topico="tipologia",
        ),
        {"topico": "dominio", "dominio": "D"},
    ],
    "application_reviews": rows(
        "n_proj n_doc parecer pontuacao",
        (1, 1, "E", 3.0),
        (1, 2, "N", 1.0),
        (2, 1, "E", 4.0),
    ),
    "request_events": [
        *rows(
            "n_doc n_linha evt_data",
            (1, 1, "2017-04-09"),
            (1, 2, "2017-04-03"),
            (3, 1, "2018-06-04"),
        ),
        {
            "n_doc": 2,
            "n_linha": 1,
            "evt_data": "2018-01-08",
            "loaded_at": datetime(2018, 1, 22),
        },
        {"n_proj": 2, "n_doc": 1, "n_linha": 1, "evt_data": "never"},
    ],
    "expense_reviews": rows(
        "n_proj familia n_doc elegivel",
        (1, "appi", "2", 1000.0),
        (2, "appi", "1", 300.0),
        (2, "facie", "1", 400.0),
    ),
    "investment_lines": rows(
        "n_proj familia n_doc classe",
        (1, "appi", "2", 110),
        (2, "facie", "1", 220),
        n_ordem=1,
    ),
    "invoice_lines": [
        _FIRST_REQUEST
        | _DUPLICATE_INVOICE
        | {
            "doc_nif": SUPPLIER,
            "doc_data": "2017-01-15",
            "pg_data": "2017-01-25",
            "pg_valor_doc": "1 000,5",
        }
        | {"desp_eleg": 100.0, "an_vd_v": "A", "an_eleg_v": 60.0, "cert_sn": "S"},
        _FIRST_REQUEST
        | {"n_linha": 2, "doc_nif": CONSULTANT, "poc_data": "2O17-03-02"}
        | {"desp_eleg": 50.0, "amostra": "x", "an_eleg_v": 50.0, "cert_sn": "N"},
        _FIRST_REQUEST
        | {
            "n_linha": 3,
            "ppi": 2,
            "n_ordem": 2,
            "doc_nif": SOLE_TRADER,
            "doc_pais": "ES",
        }
        | {
            "doc_data": "01/01/2018 12:00:00",
            "pg_data": "2018-01-01",
            "desp_eleg": 50.0,
            "an_eleg_e": "N",
        },
        *rows(
            "n_linha doc_nif desp_eleg",
            (1, SUPPLIER, 70.0),
            (9, None, 5.0),
            n_proj=2,
            n_doc="1",
            ppi=1,
        ),
        _SECOND_REQUEST
        | _DUPLICATE_INVOICE
        | {
            "doc_nif": "11.0",
            "doc_data": "15-1-2017",
            "desp_eleg": 80.0,
            "poc_conta": "622",
        },
        _SECOND_REQUEST | {"n_linha": 2, "doc_nif": COMPANY, "desp_eleg": 20.0},
    ],
    "request_lines": [
        {"n_linha": 4, "ppi": 3, "n_ordem": 1, "doc_nif": SUPPLIER, "doc_pais": "PT"}
        | {"desp_eleg": 30.0, "cert_sn": "Q"},
        *rows("n_proj n_linha ppi", (1, 3, 2), (1, 5, None), (2, 3, 1)),
    ],
    "company_accounts": [
        {
            "nif": COMPANY,
            "ano": 2015,
            "mscore": "1",
            "volume_negocios": "300",
            "autonomia_financeira": "0.5",
        },
        {"nif": SUPPLIER, "ano": 2016, "mscore": "2", "cae": "70220"},
        {"nif": SUPPLIER, "ano": 2017, "mscore": "erro", "volume_negocios": "150"},
        *rows(
            "nif ano mscore",
            (COMPANY, 2014, "3"),
            (SUPPLIER, 2012, "7"),
            (CONSULTANT, 2016, "6"),
        ),
    ],
    "project_features": [
        *rows(
            "n_proj anulado investimento incentivo",
            (1, 1, 10.0, 5.0),
            (2, 0, 20.0, None),
            origem="annulments",
        ),
        {"origem": "text_lines", "tm_palavras": 7},
    ],
    "lookup_lists": [
        *rows(
            "entry_no codigo grupo texto",
            (1, "10", 5, "Mining"),
            (2, "20", 40, "Trade"),
            lista="cae",
        ),
        *rows(
            "entry_no codigo texto",
            (3, "Foz", "Old"),
            (4, "Foz", "Norte"),
            lista="nuts",
        ),
        {"entry_no": 5, "lista": "typo", "codigo": "2O17-03-02", "texto": "2017-03-02"},
    ],
    "field_docs": rows(
        "entry_no campo_fonte descricao_fonte campo_destino descricao_destino",
        (1, "desp_eleg", "old", "anulado", "label"),
        (2, "desp_eleg", "claimed", None, None),
    ),
}


def write_small_agency(folder, **extra_rows: list[dict]) -> str:
    """Write the extracts to ``folder``, appending ``extra_rows`` (keyed by table name) to the base rows."""
    return write_extracts(
        folder,
        **{
            table: [*base_rows, *extra_rows.get(table, [])]
            for table, base_rows in TABLES.items()
        }
    )
