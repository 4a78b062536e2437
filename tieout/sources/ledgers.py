"""Source tables and common-field column mappings for the three creditors' raw ledgers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.functions.keys import plain_key
from tieout.functions.text import tidy
from tieout.sources.collection_system import ERP, INSTALMENT, NOTARY
from tieout.sources.tables import read_table


@dataclass(frozen=True)
class LedgerSpec:
    """A ledger's table name and its column names for the title key, debtor, due date and amount."""

    table: str
    key_columns: tuple[str, ...]
    document: str
    name: str
    due: str
    amount: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw ledger table."""
        return read_table(spark, data_dir, self.table)

    def title_key(self) -> Column:
        """Build the join key that identifies a title in the collection system. A single-column key can be null."""
        return (
            plain_key(self.key_columns)
            if len(self.key_columns) > 1
            else tidy(self.key_columns[0])
        )

    def keys(self, df: DataFrame) -> DataFrame:
        """Select the title ``key`` of each ledger row."""
        return df.select(self.title_key().alias("key"))


LEDGER_SPECS = {
    INSTALMENT: LedgerSpec(
        "instalment_ledger",
        ("numero_contrato", "parcela"),
        "cpfcnpj_cliente",
        "nome_razao_social",
        "vencimento",
        "valor",
    ),
    ERP: LedgerSpec(
        "erp_ledger",
        ("num_venda", "id_parcela"),
        "cpf",
        "cliente",
        "vencimento",
        "valor_original",
    ),
    NOTARY: LedgerSpec(
        "notary_ledger", ("protocolo",), "cpf_cnpj", "devedor", "dt_anuencia", "custas"
    ),
}
