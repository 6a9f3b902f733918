"""Dataset contracts and the validation gate.

A contract names a dataset's columns, each with a type (``string``, ``bigint``,
``double``, ``boolean`` or ``timestamp``) and whether it is required. Users
supply contracts as data: one JSON file per dataset (``read_contracts``), or the
same as a dictionary (``parse_contracts``). A delivered file is
valid when its header has exactly the contract's columns (in any order),
every line has as many fields as the header, no required value is null and
every typed value parses as its type. Files of datasets without a contract
are only checked for ragged lines.

A good line adds nothing to the report. What is wrong with the others is
counted per file, column and rule (map-side partial aggregation, so a huge
file costs one small partial result per task); headers are compared on one
row per file.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SPARK_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    required: bool = False

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(f"column {self.name}: unknown type {self.type!r}; choose one of {', '.join(SPARK_TYPES)}")


#: Contracts by dataset, the name of its file without ``.csv``.
Contracts = dict[str, list[Field]]


#: The four contracted datasets; * = required.
CONTRACTS: Contracts = {
    "clientes": [
        Field("id_cliente", required=True),
        Field("nome_cliente", required=True),
        Field("estado"),
        Field("pais"),
        Field("data_cadastro", required=True),
    ],
    "produtos": [
        Field("id_produto", required=True),
        Field("nome_produto", required=True),
        Field("categoria"),
        Field("marca"),
        Field("preco_atual", "double", True),
        Field("data_criacao", required=True),
    ],
    "vendas": [
        Field("id_venda", required=True),
        Field("data_venda", required=True),
        Field("id_cliente", required=True),
        Field("id_produto", required=True),
        Field("canal_venda"),
        Field("quantidade", "bigint", True),
        Field("preco_unitario", "double", True),
    ],
    "preco_competidores": [
        Field("id_produto", required=True),
        Field("nome_concorrente", required=True),
        Field("preco_concorrente", "double", True),
        Field("data_coleta", required=True),
    ],
}

#: What a value must look like, after trimming spaces, to be of a type.
TYPE_PATTERNS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "boolean": r"^(True|TRUE|true|False|FALSE|false)$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def parse_contracts(data: dict) -> Contracts:
    """Contracts from plain data: ``{dataset: {column: {"type": ..., "required": ...}}}``.

    A column is an optional string unless it says otherwise. Unknown types and
    unknown settings are errors.
    """
    return {dataset: [Field(name, **settings) for name, settings in columns.items()] for dataset, columns in data.items()}


def read_contracts(spark: SparkSession, folder: str) -> Contracts:
    """The contracts of a folder: each file ``<dataset>.json`` holds one dataset's columns."""
    files = spark.read.option("wholetext", True).option("pathGlobFilter", "*.json").text(folder)
    texts = files.select(F.regexp_replace("_metadata.file_name", r"\.json$", ""), "value").collect()
    return parse_contracts({dataset: json.loads(text) for dataset, text in texts})


def contract_schema(dataset: str, contracts: Contracts = CONTRACTS) -> StructType:
    """The contract as a Spark schema (nullability as declared)."""
    return StructType(
        [StructField(f.name, SPARK_TYPES[f.type], not f.required) for f in contracts[dataset]]
    )


def dataset_of(file_name: Column) -> Column:
    """Dataset name of a delivered file: its name without the final ``.csv``."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def conforms(value: Column, type_name: str) -> Column:
    """Whether a non-null text value is of ``type_name`` (strings always are)."""
    if type_name == "string":
        return F.lit(True)
    alike = F.trim(value).rlike(TYPE_PATTERNS[type_name])
    if type_name == "timestamp":  # the pattern also fits days and hours that do not exist
        return alike & F.trim(value).try_cast(SPARK_TYPES[type_name]).isNotNull()
    return alike


def typed_value(value: Column, type_name: str) -> Column:
    """A conforming text value as its contract type (text is kept as is).

    Digits beyond the 64-bit range conform but cannot be stored; the ANSI
    cast then fails the job rather than storing a wrong number.
    """
    if type_name == "string":
        return value
    return F.trim(value).cast(SPARK_TYPES[type_name])


def field_of(header: Column, values: Column, name: str) -> Column:
    """The value of column ``name`` in a parsed line, by its header position."""
    pos = F.array_position(header, F.lit(name)).cast("int")
    # try_element_at: a ragged line may be shorter than the header, and Spark
    # may evaluate the lookup before the guard.
    return F.when(pos > 0, F.try_element_at(values, F.greatest(pos, F.lit(1))))


def _problems(contracts: Contracts) -> Column:
    """What is wrong with a parsed line: an array of (nm_coluna, nm_regra), empty for a good one.

    Only the columns of the line's own contract are looked at.
    """
    pair = lambda name, rule: F.struct(name.alias("nm_coluna"), rule.alias("nm_regra"))
    ragged = F.array(pair(F.lit(None).cast("string"), F.lit("campos")))
    types = {f.type for fields in contracts.values() for f in fields if f.type != "string"}

    def rule(column: Column, value: Column) -> Column:
        mistyped = F.lit(False)
        for name in sorted(types):
            mistyped |= (column["type"] == name) & ~conforms(value, name)
        return F.when(value.isNull(), F.when(column["required"], "nulo")).when(mistyped, "tipo")

    def judged(column: Column) -> Column:
        at = F.array_position("cabecalho", column["name"]).cast("int")
        return F.when(at > 0, pair(column["name"], rule(column, F.get("campos", at - 1))))

    columns = F.try_element_at(_expected(contracts), dataset_of(F.col("nm_arquivo")))
    found = F.filter(F.transform(columns, judged), lambda p: p["nm_regra"].isNotNull())
    return F.when(F.col("nr_campos") != F.size("cabecalho"), ragged).otherwise(found)


def _expected(contracts: Contracts) -> Column:
    """The contracts as a map from dataset to its columns."""
    data = {dataset: [asdict(f) for f in fields] for dataset, fields in contracts.items()}
    return F.from_json(F.lit(json.dumps(data)), "map<string, array<struct<name: string, type: string, required: boolean>>>")


def gate_report(parsed: DataFrame, headers: DataFrame, contracts: Contracts = CONTRACTS) -> DataFrame:
    """Every contract violation of every file.

    ``parsed`` holds the data lines (``id_remessa, nm_arquivo, cabecalho, campos,
    nr_campos``); ``headers`` one row per file (``id_remessa, nm_arquivo,
    cabecalho``). Rules: ``campos`` (lines whose field count differs from the
    header's; any file), ``coluna_ausente`` and ``coluna_extra`` (per header
    name; ``qt_falhas`` 1), ``nulo`` (nulls in a required column) and ``tipo``
    (values that fail the column's type). Ragged lines count only under ``campos``.
    """
    keys = ["id_remessa", "nm_arquivo", "nm_coluna", "nm_regra"]
    counts = parsed.select("id_remessa", "nm_arquivo", F.inline(_problems(contracts))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qt_falhas")
    )
    columns = F.try_element_at(_expected(contracts), dataset_of(F.col("nm_arquivo")))
    known = headers.select("id_remessa", "nm_arquivo", "cabecalho", F.transform(columns, lambda f: f["name"]).alias("_nomes"))
    drift = lambda one, other, rule: known.select(
        "id_remessa", "nm_arquivo", F.explode(F.array_except(one, other)).alias("nm_coluna"),
        F.lit(rule).alias("nm_regra"), F.lit(1).cast("long").alias("qt_falhas"),
    )
    missing, extra = drift("_nomes", "cabecalho", "coluna_ausente"), drift("cabecalho", "_nomes", "coluna_extra")
    return counts.unionByName(missing).unionByName(extra).withColumn("id_remessa", F.col("id_remessa").cast("long"))


def typed_rows(parsed: DataFrame, dataset: str, contracts: Contracts = CONTRACTS) -> DataFrame:
    """Data lines of a contracted dataset as contract-typed columns, by header name."""
    cols = [
        typed_value(field_of(F.col("cabecalho"), F.col("campos"), f.name), f.type).alias(f.name)
        for f in contracts[dataset]
    ]
    return parsed.select("id_remessa", "dt_carga", "nm_arquivo", "nr_linha", *cols)


def text_rows(parsed: DataFrame, header: list[str]) -> DataFrame:
    """Data lines of a dataset without a contract: every header column as text."""
    cols = [F.try_element_at("campos", F.lit(i + 1)).alias(name) for i, name in enumerate(header)]
    return parsed.select("id_remessa", "dt_carga", "nm_arquivo", "nr_linha", *cols)


def schema_violations(df: DataFrame, dataset: str, contracts: Contracts = CONTRACTS) -> DataFrame:
    """Violations of an already-typed table against its contract.

    Used when a stored snapshot is loaded again: the columns must match by
    name and type, and required columns must hold no nulls (NaN counts as
    null). Rows: ``nm_coluna, nm_regra, qt_falhas``.
    """
    spark = df.sparkSession
    contract = {f.name: f for f in contracts[dataset]}
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = [(c, "coluna_ausente", 1) for c in contract if c not in types]
    problems += [(c, "coluna_extra", 1) for c in types if c not in contract]
    problems += [
        (c, "tipo", 1) for c, f in contract.items() if c in types and types[c] != SPARK_TYPES[f.type]
    ]
    required = [c for c, f in contract.items() if f.required and c in types]
    if required:

        def missing(c: str) -> Column:
            col = F.col(c)
            return col.isNull() | F.isnan(col) if isinstance(types[c], DoubleType) else col.isNull()

        row = df.agg(*[F.count_if(missing(c)).alias(c) for c in required]).first()
        problems += [(c, "nulo", int(row[c])) for c in required if row[c]]
    return spark.createDataFrame(problems, "nm_coluna string, nm_regra string, qt_falhas long")
