"""Schemas, keys and code values of the register's three datasets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Dataset:
    """Layout of a headerless extract: its columns in file order, and which are amounts or dates."""

    name: str
    columns: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()

    @property
    def raw_schema(self) -> StructType:
        """The all-string schema, which preserves leading zeros in codes."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def schema(self) -> StructType:
        """The typed schema after cleaning."""
        return StructType(
            [StructField(name, self._type_of(name)) for name in self.columns]
        )

    def _type_of(self, name: str) -> DataType:
        if name in self.amounts:
            return DoubleType()
        return DateType() if name in self.dates else StringType()


# Column names of the three published extracts, in file order.
COMPANIES = Dataset(
    name="empresas",
    columns=(
        "cnpj_basico",
        "razao_social_nome_empresarial",
        "natureza_juridica",
        "qualificacao_do_responsavel",
        "capital_social_da_empresa",
        "porte_da_empresa",
        "ente_federativo_responsavel",
    ),
    amounts=("capital_social_da_empresa",),
)

ESTABLISHMENTS = Dataset(
    name="estabelecimentos",
    columns=(
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        "identificador_matriz_filial",
        "nome_fantasia",
        "situacao_cadastral",
        "data_situacao_cadastral",
        "motivo_situacao_cadastral",
        "nome_da_cidade_no_exterior",
        "pais",
        "data_de_inicio_atividade",
        "cnae_fiscal_principal",
        "cnae_fiscal_secundaria",
        "tipo_de_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "ddd_1",
        "telefone_1",
        "ddd_2",
        "telefone_2",
        "ddd_do_fax",
        "fax",
        "correio_eletronico",
        "situacao_especial",
        "data_da_situacao_especial",
    ),
    dates=(
        "data_situacao_cadastral",
        "data_de_inicio_atividade",
        "data_da_situacao_especial",
    ),
)

PARTNERS = Dataset(
    name="socios",
    columns=(
        "cnpj_basico",
        "identificador_de_socio",
        "nome_do_socio_ou_razao_social",
        "cnpj_ou_cpf_do_socio",
        "qualificacao_do_socio",
        "data_de_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_do_representante",
        "qualificacao_do_representante_legal",
        "faixa_etaria",
    ),
    dates=("data_de_entrada_sociedade",),
)

DATASETS = (COMPANIES, ESTABLISHMENTS, PARTNERS)

# Column names shared across jobs.
COMPANY_ID = "cnpj_basico"
BRANCH_ID = "cnpj_ordem"
ESTABLISHMENT_KEY = (COMPANY_ID, BRANCH_ID)
CHECK_DIGITS = "cnpj_dv"
COMPANY_NAME = "razao_social_nome_empresarial"
LEGAL_FORM = "natureza_juridica"
CAPITAL = "capital_social_da_empresa"
SIZE_CLASS = "porte_da_empresa"
ESTABLISHMENT_TYPE = "identificador_matriz_filial"
TRADE_NAME = "nome_fantasia"
STATUS = "situacao_cadastral"
STATUS_DATE = "data_situacao_cadastral"
START_DATE = "data_de_inicio_atividade"
MAIN_ACTIVITY = "cnae_fiscal_principal"
SECONDARY_ACTIVITIES = "cnae_fiscal_secundaria"
POSTAL_CODE = "cep"
STATE = "uf"
MUNICIPALITY = "municipio"
EMAIL = "correio_eletronico"
PARTNER_TYPE = "identificador_de_socio"
PARTNER_NAME = "nome_do_socio_ou_razao_social"
PARTNER_DOCUMENT = "cnpj_ou_cpf_do_socio"
PARTNER_ROLE = "qualificacao_do_socio"
ENTRY_DATE = "data_de_entrada_sociedade"
AGE_BAND = "faixa_etaria"

# Composite key for a person: the document number is masked, so it is not unique without the name.
PERSON = (PARTNER_NAME, PARTNER_DOCUMENT)

# Code values for STATUS, ESTABLISHMENT_TYPE and PARTNER_TYPE.
ACTIVE, CLOSED = "02", "08"
HEAD_OFFICE = "1"
CORPORATE_PARTNER = "1"
INDIVIDUAL_PARTNER = "2"
FOREIGN_PARTNER = "3"

# Change feed schema: these four columns, followed by the raw establishment row after the change.
CHANGE_ID = "alteracao_id"
OPERATION = "operacao"
CHANGED_AT = "alterado_em"
PUBLISHED_AT = "publicado_em"
DELETE = "D"
