"""DuckDB SQL equivalents of the extraction jobs."""

from tieout.functions.terms_sql import (
    RUN_DATE,
    WHITESPACE_PATTERN,
    null_safe_in,
    date,
    digits,
    parse_plain_amount,
    tidy,
    title_key,
)

_TITLE_COLUMNS = """campanha, cpfcnpj_cliente, nome_razao_social, numero_contrato, empreendimento,
    criado_em::DATE AS data_cadastro, parcela, vencimento, valor,
    if(status = 0, 'Aberto', 'Liquidado') AS status_titulo, tipo_parcela"""

SYSTEM_EXTRACT = f"""
    SELECT movement_id, credor, {_TITLE_COLUMNS}
    FROM movements JOIN persons USING (person_id) LEFT JOIN campaigns USING (campanha_cod)
    WHERE status IN (0, 1) AND origem IN ('C', 'I')
      AND (credor = 'INSTALMENT' OR credor = 'NOTARY' AND campanha_cod IN ('058', '078', '094'))
"""

ERP_TITLES = f"""
    SELECT DISTINCT {_TITLE_COLUMNS}
    FROM movements LEFT JOIN persons USING (person_id) LEFT JOIN campaigns USING (campanha_cod)
    WHERE credor = 'ERP' AND status IN (0, 1) AND origem IN ('C', 'I')
"""

ERP_CURRENT_EXTRACT = f"SELECT * FROM ({ERP_TITLES}) WHERE vencimento BETWEEN '2024-01-01' AND '2026-06-30'"

OPEN_AGREEMENTS = """
    SELECT DISTINCT campanha, cpfcnpj_cliente, nome_razao_social, numero_contrato, observacao,
           criado_em::DATE AS data_cadastro, parcela, vencimento, valor, tipo_parcela
    FROM movements JOIN persons USING (person_id) LEFT JOIN campaigns USING (campanha_cod)
    WHERE credor = 'ERP' AND status = 0 AND parcela LIKE 'AC%'
"""

LITIGATION_LIST_QUERY = f"""
    WITH entries AS (
        SELECT upper({tidy("grupo_empresarial")}) AS credor, cpf_cnpj, 'LEGAL' AS origem
        FROM lawsuits WHERE {tidy("numero_cnj")} IS NOT NULL
        UNION ALL
        SELECT unnest(['INSTALMENT', 'ERP']), cpfcnpj_cliente, 'SYSTEM'
        FROM persons WHERE person_id IN (SELECT person_id FROM movements WHERE campanha_cod = '004')
    )
    SELECT credor, document, cpf_cnpj, origem, length(document) IN (11, 14) AS usable
    FROM (SELECT *, {digits("cpf_cnpj")} AS document FROM entries)
    WHERE credor IN ('INSTALMENT', 'ERP') AND document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY credor, document ORDER BY origem, cpf_cnpj) = 1
"""


def route(document: str, creditor: str) -> str:
    """Build the SQL expression that routes a debtor's titles to the judicial or extrajudicial portfolio."""
    litigation_query = f"SELECT document FROM ({LITIGATION_LIST_QUERY}) WHERE usable AND credor = '{creditor}'"
    return f"if({null_safe_in(digits(document), litigation_query)}, 'judicial', 'extrajudicial') AS route"


def _first_present_field(*names: str) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN map_contains(fields, '{name}') THEN fields['{name}']"
            for name in names
        )
        + " END"
    )


FETCHED_RECEIPTS = f"""
    WITH bodies AS (SELECT DISTINCT page_id, fetched_at, try_cast(body AS JSON) AS body FROM receipt_pages),
    lists AS (
        SELECT page_id, fetched_at, CASE
            WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
            WHEN json_type(body, '$.data.items') = 'ARRAY' THEN json_extract(body, '$.data.items[*]')
            WHEN json_type(body, '$.data.items') = 'OBJECT' THEN [json_extract(body, '$.data.items')] END AS items
        FROM bodies
    ),
    items AS (SELECT page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM lists),
    records AS (
        SELECT *, map(list_transform(json_keys(item), lambda k: upper(k)), json_extract_string(item, '$.*')) AS fields
        FROM items
    )
    SELECT page_id, position::INTEGER AS record_no, {title_key(_first_present_field("NUM_VENDA"), _first_present_field("ID_PARCELA"))} AS title_key,
           {parse_plain_amount(tidy(_first_present_field("HONORARIO_BAIXADO")))} AS honorario,
           {date(_first_present_field("DATA_RECEBIMENTO", "DATA_BAIXA"))} AS data_recebimento,
           {parse_plain_amount(tidy(_first_present_field("VALOR_RECEBIDO", "VALOR_ATUALIZADO", "VALOR_ORIGINAL")))} AS valor_recebido,
           fetched_at
    FROM records WHERE honorario <> 0
"""

RECEIPTS_INGEST = f"SELECT * EXCLUDE (fetched_at) FROM ({FETCHED_RECEIPTS})"


def _parse_fee(column: str) -> str:
    stripped = (
        f"regexp_replace(replace({column}, 'R$', ''), '{WHITESPACE_PATTERN}', '', 'g')"
    )
    normalized = f"""CASE
        WHEN {stripped} LIKE '%,%,%' THEN translate({stripped}, '.,', '')
        WHEN {stripped} LIKE '%,%'
            THEN replace(split_part({stripped}, ',', 1), '.', '') || '.' || split_part({stripped}, ',', 2)[:2]
        WHEN {stripped} LIKE '%.%.%' OR {stripped} LIKE '%.___%' THEN replace({stripped}, '.', '')
        ELSE {stripped} END"""
    return f"coalesce({parse_plain_amount(normalized)}, 0)::DECIMAL(18,2)"


NOTARY_FEES_INGEST = rf"""
    SELECT *, (custas_pagas::DECIMAL(19,2) + cancelamento_pago)::DECIMAL(19,2) AS valor_total_pago,
           {RUN_DATE} AS data_extracao
    FROM (
        SELECT nullif(regexp_replace({tidy("protocolo")}, '[^\pL\pN_]', '', 'g'), '') AS protocolo,
               {_parse_fee("vr_pago_custas_postergadas")} AS custas_pagas, {_parse_fee("vr_pago_cancelamento")} AS cancelamento_pago
        FROM notary_fees
    )
"""
