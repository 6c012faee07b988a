"""Generate a small synthetic registry made up mostly of edge cases.

All names, IDs, phone numbers and addresses are fictitious, and the malformed values are intentional.
Values are sampled from short lists, so ties, shared phone numbers and duplicate keys are common.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from garimpo.sources.tables import INPUT_SCHEMAS
from tests.support import make_landed_month, write_table

ESTABLISHMENT_VALUES = {
    "cnpj_ordem": ["0001", "0001", "0002", "0003", "10004", None],
    "cnpj_dv": ["07"] * 12 + [None],
    "matriz_filial": ["1", "1", "2", "9", None],
    "nome_fantasia": [
        None,
        "Residencial São João",
        ' "ALFA", beta\\ ',
        "linha\r\nquebrada",
        "100% URBANO",
        "",
    ],
    "situacao_cadastral": ["02"] * 8 + ["08", "08", "2", None],
    "data_inicio_atividade": [
        *(
            "20000101",
            "20110301",
            "20160301",
            "20190901",
            "20250319",
            "20250320",
            "20250917",
            "20250918",
            "20260310",
        ),
        *("19851120", "19990704", "20050815", "20120102", "20150228"),
        *(
            "20290101",
            "09000101",
            "20240229",
            "20230229",
            "00000000",
            "2021-05-04",
            " 20200101",
            "0",
            None,
        ),
    ],
    "cnae_principal": ["4110700"] * 4 + ["6810201", " 4110700", "411070", None],
    "cnae_secundario": [
        None,
        None,
        "4110700",
        "6810201, 4110700,6810201",
        "68102014110700",
        ",4120400,",
    ],
    "logradouro": ["DAS FLORES", "  A; B  ", "NA", None],
    "numero": ["007", "S/N", None],
    "bairro": ["CENTRO", None],
    "cep": ["01001000", None],
    "uf": ["SP"] * 4
    + ["RJ", "MG", "PR", "SC", "RS", "DF", "BA", "AM", "EX", "sp", None],
    "municipio": ["0101", "0101", "0202", None],
    "ddd1": ["11", "11", "(21)", "011", "", None],
    "telefone1": [f"3333{n:04}" for n in range(12)]
    + ["3333-0001", "1133330001", "33330002\n", "123", "", None, None],
    "email": [
        *(
            "a@alfa.example",
            "A@ALFA.example",
            "a@alfa.example\n",
            " a@alfa.example",
            "b@GMAIL.COM",
            "c@gratis.example",
        ),
        *(
            "d@sub.gratis.example",
            "e@@beta.example",
            "ç@beta.example",
            "f@beta.example",
            "sem email",
            None,
            None,
        ),
    ],
}
COMPANY_VALUES = {
    "razao_social": [
        *(
            "ALFA SPE LTDA",
            "torre ii",
            "TORRE V",
            "OBRAS IÇARA",
            "PROSPERA S.A.",
            ' "BETA" & CIA *~ ',
            "  ",
            None,
        ),
        *(
            "SOL NASCENTE EMPREENDIMENTOS LTDA",
            "ltda  sol nascente empreendimentos",
            "#1 URBANISMO",
        ),
        *(
            "SOL NASCENTE EMPREENDIMENTOS SPE LTDA",
            "SOL POENTE EMPREENDIMENTOS SPE LTDA",
        ),
    ],
    "natureza_juridica": ["2062", "2054", None],
    "capital_social": [
        *(
            "0,00",
            "49999,99",
            "50000,00",
            "100000,00",
            "499999,50",
            "500000,00",
            "500000,50",
            "1050000,00",
        ),
        *(
            "1250000,00",
            "10000000,00",
            "0012500000,00",
            "50000000,00",
            "60000000,00",
            "2000000000,00",
        ),
        *("10000000,01", "15000000,00", "20000000,00", "35000000,00"),
        *(
            " 750000,5 ",
            "2e6",
            "-500,00",
            "1.500,50",
            "NaN",
            "Infinity",
            "5d",
            "N/D",
            None,
        ),
    ],
    "porte": ["01", "03", "05", "05", None],
}
PARTNER_VALUES = {
    "nome_socio": [
        "ANA LIMA",
        " ana lima ",
        "JOÃO D'ÁVILA",
        "João Lima",
        "100% \\ SILVA_",
        "RUI\nDIAS",
        " ",
        None,
    ],
    "qualificacao_socio": ["22", "49", None],
    "data_entrada": ["20200101", None],
    "cpf_representante": ["***00000000", None],
    "faixa_etaria": ["4", "5", None],
}
COMPANY_SEARCHES = [
    *(
        ("sol", None),
        (" são\t", None),
        ("sao", None),
        ("100%", ""),
        ("*~", None),
        (None, " 0002 "),
    ),
    *(
        ("torre", "0001"),
        (None, "/0001-"),
        ("  ", None),
        (None, None),
        ("nenhum", None),
    ),
]
PARTNER_SEARCHES = [
    "lima",
    "l_ma",
    "joão",
    "JOÃO",
    "a%a",
    "\\",
    "100%",
    " d'",
    "rui_dias",
    "",
    "'; DROP TABLE leads",
]


def _random_fields(rng: random.Random, column_values: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in column_values.items()}


def _with_duplicates(
    rng: random.Random, rows: list[dict], column_values: dict[str, list]
) -> list[dict]:
    """Add exact duplicates and near-duplicates with one field resampled, then shuffle the rows."""
    duplicates = rng.sample(rows, len(rows) // 10)
    for row in rng.sample(rows, len(rows) // 6):
        column = rng.choice(sorted(column_values))
        duplicates.append({**row, column: rng.choice(column_values[column])})
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _random_partner(
    rng: random.Random, cnpj_root: str | None, cnpj_roots: list[str]
) -> dict:
    partner_type, partner_id = rng.choice(
        [("2", f"***{rng.randrange(4 * len(cnpj_roots)):08}")] * 14
        + [
            (
                "1",
                rng.choice(cnpj_roots[: len(cnpj_roots) // 3])
                + rng.choice(["000107", "000207", "000307"]),
            )
        ]
        * 4
        + [
            ("2", "***00000000"),
            ("2", "***"),
            ("3", None),
            (None, "0"),
            ("1", "1234567800010"),
        ]
    )
    return {
        "cnpj_basico": cnpj_root,
        "tipo_socio": partner_type,
        "cpf_cnpj_socio": partner_id,
        **_random_fields(rng, PARTNER_VALUES),
    }


def generate_edge_case_registry(
    companies: int, seed: int
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate establishment, company and partner rows. The first company is a hot key with many branches and partners."""
    if not companies:
        return [], [], []
    rng = random.Random(seed)
    cnpj_roots = [f"{i * 7919:08}" for i in range(companies)]
    skewed_roots = [
        *cnpj_roots,
        *cnpj_roots,
        *cnpj_roots[:1] * (companies // 3),
        None,
        None,
    ]
    establishment_rows = [
        {"cnpj_basico": root, **_random_fields(rng, ESTABLISHMENT_VALUES)}
        for root in skewed_roots
    ]
    company_rows = [
        {"cnpj_basico": root, **_random_fields(rng, COMPANY_VALUES)}
        for root in [*cnpj_roots[:-8], "99999999", None]
    ]
    partner_rows = [
        _random_partner(rng, root, cnpj_roots)
        for root in skewed_roots
        if rng.random() < 0.8
    ]
    for root, sister_root in zip(cnpj_roots[::20], cnpj_roots[1::20]):
        partner_rows += [
            {**row, "cnpj_basico": sister_root}
            for row in partner_rows
            if row["cnpj_basico"] == root
        ]
    return (
        _with_duplicates(rng, establishment_rows, ESTABLISHMENT_VALUES),
        _with_duplicates(rng, company_rows, COMPANY_VALUES),
        _with_duplicates(rng, partner_rows, PARTNER_VALUES),
    )


def write_edge_case_tables(folder: Path, companies: int = 240, seed: int = 1) -> None:
    """Write the edge-case input tables to ``folder``. Each of the three landed months is a 90% sample of the registry."""
    rng = random.Random(seed)
    registry = generate_edge_case_registry(companies, seed)
    cnpjs = [f"{row['cnpj_basico']}{row['cnpj_ordem']}07" for row in registry[0]] + [
        None,
        " 00000000000107",
    ]

    outcomes = []
    for outcome_id in range(companies):
        contacted_at = datetime(2026, 1, 4, 23, tzinfo=UTC) + timedelta(
            hours=rng.choice([0, 1, 2, 170, 400])
        )
        outcome = {
            "outcome_id": outcome_id,
            "contacted_at": contacted_at,
            "recorded_at": contacted_at + timedelta(days=20),
        }
        outcomes.append(
            {
                **outcome,
                "cnpj": rng.choice(cnpjs),
                "converted": rng.choice([True, False, False, None]),
            }
        )
    searches = [
        {"name_term": name_term, "id_term": id_term}
        for name_term, id_term in COMPANY_SEARCHES
    ]
    searches += [{"partner_term": term} for term in PARTNER_SEARCHES]

    tables = {
        **dict(zip(["estabelecimentos", "empresas", "socios_raw"], registry)),
        "landed_files": [
            file
            for month in ("2025-12", "2026-01", "2026-02")
            for file in make_landed_month(
                month, *(rng.sample(rows, len(rows) * 9 // 10) for rows in registry)
            )
        ],
        "lead_selections": [
            {"selection_id": n % 9, "cnpj": rng.choice(cnpjs)}
            for n in range(2 * companies)
        ],
        "lead_outcomes": outcomes + outcomes[::7],
        "watchlist": [{"cnpj": rng.choice(cnpjs)} for _ in range(companies // 6)],
        "search_requests": [
            {"search_id": search_id, **search}
            for search_id, search in enumerate(searches[:companies])
        ],
        "free_mail_domains": [{"mail_domain": "gratis.example"}][:companies],
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", INPUT_SCHEMAS[name], rows)
