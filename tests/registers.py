"""Build small test registers. All names, documents, contacts and malformed text are synthetic."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from registrum.datasets import COMPANIES, DATASETS, ESTABLISHMENTS, PARTNERS, Dataset


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    **{dataset.name: _string_fields(*dataset.columns) for dataset in DATASETS},
    **{
        f"{d.name}_csv": [("linha_id", pa.int64()), *_string_fields("arquivo", "texto")]
        for d in DATASETS
    },
    "alteracoes": [
        ("alteracao_id", pa.int64()),
        ("operacao", pa.string()),
        ("alterado_em", _TIMESTAMP_TYPE),
        ("publicado_em", _TIMESTAMP_TYPE),
        *_string_fields(*ESTABLISHMENTS.columns),
    ],
    "municipios": _string_fields("municipio", "nome_do_municipio"),
    "cnaes": _string_fields("cnae", "descricao"),
}

FEED_START = datetime(2025, 1, 1, tzinfo=UTC)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_register(output_dir: Path, **tables: list[dict]) -> str:
    """Write each register table as three part files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = tables.pop(table_name, [])
        for part in range(3):
            write_table(
                output_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::3],
            )
    assert not tables, f"unknown tables {list(tables)}"
    return str(output_dir)


def write_files(
    output_dir: Path, files: dict[str, list[str]], encoding: str = "utf-8"
) -> str:
    """Write delivery files from a mapping of file names to lines."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode(encoding)
        )
    return str(output_dir)


def write_delivered_files(register_dir: str, output_dir: Path) -> str:
    """Extract a register's archived deliveries to text files, one directory per dataset."""
    for dataset in DATASETS:
        files = defaultdict(list)
        archive = pq.read_table(f"{register_dir}/{dataset.name}_csv.parquet")
        for line in archive.sort_by("linha_id").to_pylist():
            files[line["arquivo"]].append(line["texto"])
        write_files(output_dir / dataset.name, files)
    return str(output_dir)


def make_line_table(files: dict[str, list[str]]) -> list[dict]:
    """Build delivery archive rows, one per line, from a mapping of file names to lines."""
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    return [
        {"linha_id": 7 * index, "arquivo": name, "texto": text}
        for index, (name, text) in enumerate(lines)
    ]


def number(index: int) -> str:
    return f"{index:08d}"


def person(company_id: int, name: str, document: str = "***123456**") -> dict:
    return {
        "cnpj_basico": number(company_id),
        "identificador_de_socio": "2",
        "nome_do_socio_ou_razao_social": name,
        "cnpj_ou_cpf_do_socio": document,
    }


def link(owner_id: int, owned_id: int) -> dict:
    return {
        "cnpj_basico": number(owned_id),
        "identificador_de_socio": "1",
        "cnpj_ou_cpf_do_socio": f"{number(owner_id)}000100",
    }


def change(
    change_id: int,
    operation: str,
    company_id: int,
    hour: float,
    delay: float = 0,
    **fields,
) -> dict:
    """Build a change event at ``hour`` hours after feed start, published ``delay`` hours later."""
    changed_at = FEED_START + timedelta(hours=hour)
    return {
        "alteracao_id": change_id,
        "operacao": operation,
        "alterado_em": changed_at,
        "publicado_em": changed_at + timedelta(hours=delay),
        "cnpj_basico": number(company_id),
        "cnpj_ordem": "0001",
        **fields,
    }


_KEYS = [*map(number, range(40)), None, "", " 1", "1"]
_DATES = [
    *(
        "20091231",
        "20100101",
        "20180102",
        "20180103",
        "20190102",
        "20190103",
        "20200229",
    ),
    *("20210101", "20230102", "20240615", "15000101", "15821010", "21050310"),
    *(None, "", "0", "00000000", "20180230", "201801022", "2018-01-02", " 20180102"),
]
_NAMES = [
    *("BAR DO ZÉ", "bar  do zé ", "BAR DO ZE", "BAR DO ZÉ", "BAR DO ZÉ", "BARDO Z"),
    *(
        'O "BOM" RESTAURANTE',
        "Açaí restaurantes; e \\",
        '"',
        "A",
        "AB",
        "XYZ",
        "🍕 PIZZA",
        "PIZZA",
    ),
    *(None, "", "  "),
]
_ACTIVITIES = [
    "4711301",
    "4711302",
    "5611201",
    "0111301",
    "9999999",
    " 4711301",
    "471130",
    None,
]
_VALUES = {
    "razao_social_nome_empresarial": _NAMES,
    "nome_fantasia": _NAMES,
    "natureza_juridica": ["2062", "2135", None],
    "capital_social_da_empresa": [
        *(
            "0,00",
            "50",
            " 50,00 ",
            "000050,00",
            "50,01",
            "1000,00",
            "2500.75",
            "-100,00",
            "1e3",
        ),
        *("1.000,50", "R$ 500,00", "N/D", "", None),
    ],
    "porte_da_empresa": ["01", "01", "03", "05", "00", None],
    "cnpj_ordem": [
        "0001",
        "0001",
        "0002",
        "0003",
        "12345",
        "0123456789012345678",
        "1",
        None,
    ],
    "cnpj_dv": ["91", "36", "00", "72", "1", None],
    "identificador_matriz_filial": ["1", "2", "2", None],
    "situacao_cadastral": ["02", "02", "08", "08", "04", "2", None],
    "cnae_fiscal_principal": _ACTIVITIES,
    "cnae_fiscal_secundaria": [
        *("4711301", "5611201, 0111301,,5611201"),
        *("x,47113011,4711302 ,", "", None),
    ],
    "logradouro": ["DAS FLORES", " das flores ", "DAS FLORES", "", None],
    "numero": ["1", "1 ", "s/n", None],
    "complemento": [None, None, None, "SALA 2\nFUNDOS", 'A"\n\n  \n";B', "\n"],
    "cep": ["01000000", "01000-000", "02000000", "0", None],
    "uf": ["SP", "SP", "sp", "RJ", "EX", "S", None],
    "municipio": ["0001", "0001", "0002", "9999", None],
    "ddd_1": ["11", "", None],
    "telefone_1": ["00000000", "99999999999", None],
    "fax": ["99999999999999999999", "-1", None],
    "correio_eletronico": [
        *(" A@B.example ", "a@b.example"),
        *("a b@c.example", "a.b@c", "a@@b.c", " ", None),
    ],
    "pais": ["105", "249", None],
    "nome_do_socio_ou_razao_social": [
        *("LORENA DIAS", "LORENA DIAS", "LORENA DIAS"),
        *("Lorena Días", "LORENA DIAS ", "LORENAMIDIAS"),
        *("JOÃO", "JOÃO", "ANA", "BIA", "CAIO", "???", "!!", "", None),
    ],
    "cnpj_ou_cpf_do_socio": ["***111111**", "***111111**", "***222222**", "0", None],
    "identificador_de_socio": ["1", "2", "2", "2", "2", "3", None],
    "qualificacao_do_socio": ["05", "49", None],
    "faixa_etaria": ["0", "1", "5", "9", "10", None],
}


def write_edge_case_register(output_dir: Path, seed: int = 11) -> str:
    """Write a register of random edge-case values, skewed so one company has a third of each table."""
    rng = random.Random(seed)

    def generate_rows(dataset: Dataset, count: int) -> list[dict]:
        rows = [_make_edge_case_row(rng, dataset) for _ in range(count)]
        return rows + rows[:8]

    def generate_delivery(dataset: Dataset) -> list[dict]:
        file_names = ["a.csv", "b c+%41=é.csv", "_c.csv", "a.csv.tmp", "notes.txt"]
        return make_line_table(
            {
                name: _make_edge_case_lines(rng, generate_rows(dataset, 12))
                for name in file_names
            }
        )

    changes = [
        {
            **row,
            **change(
                index,
                rng.choice("IUUUD"),
                _random_skewed_index(rng),
                *_random_change_times(rng),
            ),
        }
        for index, row in enumerate(generate_rows(ESTABLISHMENTS, 150))
    ]
    return write_register(
        output_dir,
        empresas=generate_rows(COMPANIES, 70),
        estabelecimentos=generate_rows(ESTABLISHMENTS, 600),
        socios=generate_rows(PARTNERS, 400),
        alteracoes=changes + changes[:20],
        municipios=[
            {"municipio": code, "nome_do_municipio": "VILA"}
            for code in ("0001", "0002")
        ],
        cnaes=[
            {"cnae": code, "descricao": f"Activity {code}"} for code in _ACTIVITIES[:3]
        ],
        **{f"{dataset.name}_csv": generate_delivery(dataset) for dataset in DATASETS},
    )


def _random_skewed_index(rng: random.Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(45)


def _random_change_times(rng: random.Random) -> tuple[int, float]:
    return rng.randrange(0, 120, 4), rng.choice([0, 24, 24.0001, 600])


def _make_edge_case_row(rng: random.Random, dataset: Dataset) -> dict:
    row = {
        column: rng.choice(
            _DATES if column in dataset.dates else _VALUES.get(column, [None])
        )
        for column in dataset.columns
    }
    row["cnpj_basico"] = number(0) if rng.random() < 1 / 3 else rng.choice(_KEYS)
    if row.get("identificador_de_socio") == "1" and rng.random() < 0.9:
        row["cnpj_ou_cpf_do_socio"] = f"{number(_random_skewed_index(rng))}000100"
    return row


def _make_edge_case_lines(rng: random.Random, rows: list[dict]) -> list[str]:
    def format_csv_field(value: str | None) -> str:
        text = value or ""
        should_quote = (
            any(character in text for character in '";\n') or rng.random() < 0.5
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    records = ["", "   "]
    for row in rows:
        fields = [format_csv_field(value) for value in row.values()]
        records.append(
            ";".join(rng.choice([fields] * 8 + [fields[:-2], [*fields, "extra"]]))
        )
    rng.shuffle(records)
    return "\n".join(records).split("\n")
