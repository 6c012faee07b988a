"""Schemas of all input and output tables.

Column names follow the registry's Portuguese terminology. Raw fields are all strings to
preserve leading zeros, and schemas are never inferred.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(
    names: str | Iterable[str], default: DataType = STRING, **column_types: DataType
) -> StructType:
    """Build a schema from ordered column names, using the ``default`` type unless ``column_types`` overrides it."""
    columns = names.split() if isinstance(names, str) else names
    return StructType(
        [StructField(name, column_types.get(name, default)) for name in columns]
    )


# The three file families of the registry dump, with their fields in file order.
ESTABLISHMENTS = build_schema("""
    cnpj_basico cnpj_ordem cnpj_dv matriz_filial nome_fantasia situacao_cadastral data_situacao_cadastral
    motivo_situacao nome_cidade_exterior pais data_inicio_atividade cnae_principal cnae_secundario
    tipo_logradouro logradouro numero complemento bairro cep uf municipio ddd1 telefone1 ddd2 telefone2
    ddd_fax fax email situacao_especial data_situacao_especial
    """)
COMPANIES = build_schema(
    "cnpj_basico razao_social natureza_juridica qualificacao_responsavel capital_social porte ente_federativo"
)
RAW_PARTNERS = build_schema("""
    cnpj_basico tipo_socio nome_socio cpf_cnpj_socio qualificacao_socio data_entrada pais
    cpf_representante nome_representante qualificacao_representante faixa_etaria
    """)

# Outputs of the extraction job, read by the qualification job.
EXTRACT = build_schema(
    """
    cnpj razao_social nome_fantasia capital_social porte natureza_juridica matriz_filial cnae_principal
    cnae_secundario situacao_cadastral data_inicio_atividade tipo_logradouro logradouro numero complemento
    bairro cep uf municipio ddd1 telefone1 email cnpj_basico
    """,
    capital_social=DOUBLE,
)
PARTNERS = build_schema(
    name for name in RAW_PARTNERS.names if name != "cpf_representante"
)

# The leads table: the extract columns with the start date parsed as a date, followed by these derived columns.
_DERIVED_COLUMN_TYPES = {
    "idade_anos": DOUBLE,
    "bucket_idade": STRING,
    "bucket_capital": STRING,
    "percentil_capital_uf": DOUBLE,
    "regiao": STRING,
    "uf_top_imobiliario": BOOLEAN,
    "eh_matriz": BOOLEAN,
    "qtd_estabelecimentos": LONG,
    "ufs_distintas": LONG,
    "multi_estado": BOOLEAN,
    "parece_spe": BOOLEAN,
    "qtd_socios": LONG,
    "tem_socio_pj": BOOLEAN,
    "tem_email_valido": BOOLEAN,
    "tem_telefone_valido": BOOLEAN,
    "email_dominio": STRING,
    "email_dominio_proprio": BOOLEAN,
    "score_contato": LONG,
    "lead_score": DOUBLE,
    "lead_score_motivos": STRING,
    "nome_grupo_economico": STRING,
    "qtd_empresas_grupo": LONG,
}
LEADS = build_schema(
    [*EXTRACT.names, *_DERIVED_COLUMN_TYPES],
    capital_social=DOUBLE,
    data_inicio_atividade=DATE,
    **_DERIVED_COLUMN_TYPES
)
SERVED_LEADS = build_schema(LEADS.names, capital_social=DOUBLE, **_DERIVED_COLUMN_TYPES)
MONTHLY_LEADS = StructType([StructField("competencia", STRING), *LEADS])

# Inputs that come from the download step and from the sales team.
LANDED_FILES = build_schema(
    "file_path advertised_bytes landed_at file_bytes",
    advertised_bytes=LONG,
    landed_at=TIMESTAMP,
    file_bytes=BINARY,
)
ADVERTISED_SIZES = build_schema("file_path advertised_bytes", advertised_bytes=LONG)
LEAD_SELECTIONS = build_schema("selection_id cnpj", selection_id=LONG)
LEAD_OUTCOMES = build_schema(
    "outcome_id cnpj contacted_at recorded_at converted",
    outcome_id=LONG,
    contacted_at=TIMESTAMP,
    recorded_at=TIMESTAMP,
    converted=BOOLEAN,
)
WATCHLIST = build_schema("cnpj")
SEARCH_REQUESTS = build_schema(
    "search_id name_term id_term partner_term", search_id=LONG
)
FREE_MAIL_DOMAINS = build_schema("mail_domain")
PARTNER_FILINGS = build_schema("cnpj_basico cpf_cnpj_socio nome_socio faixa_etaria")
