"""Import layouts for the collection system. Each layout is an ordered mapping of column names to file headers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, upper

from tieout.functions.amounts import render_amount
from tieout.functions.dates import render_date
from tieout.functions.text import ColumnOrName, null_to_blank

Layout = Mapping[str, str]

# Status codes the collection system uses to import settlements and hand-backs.
SETTLED_CODE = "2"
HANDED_BACK_CODE = "98"

# Headers the collection system expects for each import file type, in file order.
INSTALMENT_INCLUSION_LAYOUT: Layout = {
    "cpfcnpj_cliente": "CPFCNPJ CLIENTE",
    "nome_razao_social": "NOME / RAZAO SOCIAL",
    "numero_contrato": "NUMERO CONTRATO",
    "parcela": "PARCELA",
    "observacao_parcela": "OBSERVACAO PARCELA",
    "vencimento": "VENCIMENTO",
    "valor": "VALOR",
    "empreendimento": "EMPREENDIMENTO",
    "tipo_parcela": "TIPO PARCELA",
    "cnpj_credor": "CNPJ CREDOR",
}
ERP_INCLUSION_LAYOUT: Layout = {
    "cpfcnpj_cliente": "CPFCNPJ CLIENTE",
    "nome_razao_social": "NOME / RAZAO SOCIAL",
    "numero_contrato": "NUMERO CONTRATO",
    "parcela": "PARCELA",
    "observacao_parcela": "OBSERVACAO PARCELA",
    "vencimento": "VENCIMENTO",
    "valor": "VALOR",
    "empreendimento": "EMPREENDIMENTO",
    "cnpj_empreendimento": "CNPJ EMPREENDIMENTO",
    "tipo_parcela": "TIPO PARCELA",
    "cnpj_credor": "CNPJ CREDOR",
}
NOTARY_INCLUSION_LAYOUT: Layout = {
    "cpfcnpj_cliente": "CPFCNPJ CLIENTE",
    "nome_razao_social": "NOME / RAZAO SOCIAL",
    "valor": "VALOR",
    "id_negociador": "ID NEGOCIADOR",
    "cnpj_credor": "CNPJ CREDOR",
    "parcela": "PARCELA",
    "vencimento": "VENCIMENTO",
    "observacao_contrato": "OBSERVACAO CONTRATO",
    "numero_contrato": "NUMERO CONTRATO",
}
SETTLEMENT_LAYOUT: Layout = {
    "nome_razao_social": "NOME CLIENTE",
    "cpfcnpj_cliente": "CPF/CNPJ CLIENTE",
    "cnpj_credor": "CNPJ CREDOR",
    "numero_doc": "NUMERO DOC",
    "valor": "VALOR DA PARCELA",
    "vencimento": "DT. VENCIMENTO",
    "status_acordo": "STATUS ACORDO",
    "dt_pagamento": "DT. PAGAMENTO",
    "valor_recebido": "VALOR RECEBIDO",
}
ERP_SETTLEMENT_LAYOUT: Layout = {
    "cnpj_credor": "CNPJ CREDOR",
    "cpfcnpj_cliente": "CPF/CNPJ CLIENTE",
    "nome_razao_social": "NOME CLIENTE",
    "numero_doc": "NUMERO DOC",
    "vencimento": "DT. VENCIMENTO",
    "valor": "VALOR DA PARCELA",
    "status_acordo": "STATUS ACORDO",
    "dt_pagamento": "DT. PAGAMENTO",
    "valor_recebido": "VALOR RECEBIDO",
}
HANDBACK_LAYOUT: Layout = {
    "cnpj_credor": "CNPJ CREDOR",
    "cpfcnpj_cliente": "CPFCNPJ CLIENTE",
    "nome_razao_social": "NOME / RAZAO SOCIAL",
    "parcela": "PARCELA",
    "vencimento": "VENCIMENTO",
    "valor": "VALOR",
    "tipo_parcela": "TIPO PARCELA",
    "data_devolucao": "DATA DEVOLUCAO",
    "status": "STATUS",
}
CONTACT_LAYOUT: Layout = {
    "cpfcnpj_cliente": "CPFCNPJ CLIENTE",
    "telefone": "TELEFONE",
    "email": "EMAIL",
    "observacao": "OBSERVACAO",
    "nome": "NOME",
    "telefone_principal": "TELEFONE PRINCIPAL",
}


def select_text_fields(
    df: DataFrame, *keep_columns: str, **fields: ColumnOrName
) -> DataFrame:
    """Select ``keep_columns``, then aliased text ``fields`` with nulls as empty strings, as import files require."""
    return df.select(*keep_columns, *map(null_to_blank, fields.values())).toDF(
        *keep_columns, *fields
    )


def apply_layout_headers(
    df: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    """Select the layout's columns, renamed to their file headers, followed by ``extra_columns``."""
    return df.selectExpr(*layout, *extra_columns).toDF(*layout.values(), *extra_columns)


def to_handback_layout(
    routed_df: DataFrame, creditor_document: str, run_date: date
) -> DataFrame:
    """Convert routed system titles to the hand-back layout shared by all creditors."""
    return select_text_fields(
        routed_df,
        route="route",
        cnpj_credor=lit(creditor_document),
        cpfcnpj_cliente="cpfcnpj_cliente",
        nome_razao_social="nome_razao_social",
        parcela="parcela",
        vencimento=render_date("vencimento"),
        valor=render_amount("valor"),
        tipo_parcela=upper("tipo_parcela"),
        data_devolucao=lit(f"{run_date:%d/%m/%Y}"),
        status=lit(HANDED_BACK_CODE),
    )
