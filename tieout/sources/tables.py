"""Readers for input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tieout.errors import InputError
from tieout.operators.schema import require_columns

# Required columns of the agency's own tables. Creditor exports vary in schema and are validated by their own rules.
_REQUIRED_COLUMNS = {
    "movements": (
        "movement_id person_id credor campanha_cod numero_contrato empreendimento parcela vencimento valor status "
        "origem tipo_parcela criado_em dt_baixa observacao"
    ),
    "persons": "person_id cpfcnpj_cliente nome_razao_social",
    "campaigns": "campanha_cod campanha",
    "lawsuits": "grupo_empresarial numero_cnj cpf_cnpj",
    "blocklist": "cpf_cnpj",
    "mail_archives": "archive_id feed file_name sent_at content",
    "receipt_pages": "page_id fetched_at body",
    "notary_lines": "line_id file_name received_at raw_line",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, failing fast if the table or a required column is missing."""
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        raise InputError(
            f"cannot read the table {name} in {data_dir}: {error.getCondition()}"
        ) from error
    return require_columns(df, _REQUIRED_COLUMNS.get(name, "").split(), name)
