"""DuckDB SQL equivalents of the instalment creditor's jobs."""

from tieout.functions.terms_sql import (
    RUN_DATE,
    amount,
    date,
    digits,
    fill_null_columns,
    format_amount,
    format_date,
    clean_columns,
    tidy,
    title_key,
)
from tieout.jobs.extraction_sql import SYSTEM_EXTRACT, route

# The reconciliation steps as common table expressions (CTEs).
PIPELINE_CTES = f"""
    WITH typed AS (
        SELECT row_id, {title_key("numero_contrato", "parcela")} AS title_key, {digits("cpfcnpj_cliente")} AS document,
               {date("vencimento")} AS vencimento, {amount("valor")} AS valor, {tidy("valor")} AS valor_text,
               [{digits("tel_residencial")}, {digits("tel_comercial")}, {digits("tel_celular")}] AS phones,
               {clean_columns("cpfcnpj_cliente", "nome_razao_social", "numero_contrato", "parcela", "status_titulo", "email")},
               {clean_columns("tipo_parcela", "empreendimento", "cnpj_credor", "dt_baixa", "valor_recebido", "tipo_fluxo")}
        FROM instalment_ledger
    ),
    judged AS (
        SELECT *, nullif(concat_ws(';', if(vencimento IS NULL, 'VENCIMENTO_INVALIDO', NULL),
                                        if(cpfcnpj_cliente IS NULL, 'CPF/CNPJ nulo ou vazio', NULL)), '') AS reasons
        FROM typed
    ),
    cleaned AS (
        SELECT *, count(*) OVER copies AS dup_count, CASE
            WHEN reasons IS NOT NULL THEN 'rejected'
            WHEN row_id = min(row_id) OVER copies THEN 'valid' ELSE 'duplicate' END AS outcome
        FROM judged WINDOW copies AS (PARTITION BY title_key, reasons)
    ),
    titles AS (SELECT * FROM cleaned WHERE outcome = 'valid'),
    extracted AS (
        SELECT movement_id, {clean_columns("parcela", "cpfcnpj_cliente", "nome_razao_social")}, vencimento, valor,
               {clean_columns("status_titulo", "tipo_parcela")}
        FROM ({SYSTEM_EXTRACT}) WHERE credor = 'INSTALMENT'
    ),
    system_cleaned AS (
        SELECT movement_id, CASE
            WHEN parcela IS NULL THEN 'CHAVE_VAZIA'
            WHEN NOT regexp_full_match(parcela, '[A-Za-z0-9]+(-[A-Za-z0-9]+)+') THEN 'CHAVE_FORMATO_INVALIDO'
            WHEN count(*) OVER (PARTITION BY parcela) > 1 THEN 'PARCELA_DUPLICADA' END AS reason,
            * EXCLUDE (movement_id)
        FROM extracted
    ),
    held AS (SELECT * FROM system_cleaned WHERE reason IS NULL),
    blocked AS (SELECT {digits("cpf_cnpj")} AS document FROM blocklist),
    unpaid AS (SELECT * FROM titles WHERE upper(status_titulo) = 'EM ABERTO'),
    unpaid_typed AS (SELECT * FROM unpaid WHERE upper(tipo_parcela) IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')),
    overdue AS (
        SELECT * FROM unpaid_typed QUALIFY {RUN_DATE} - min(vencimento) OVER (PARTITION BY cpfcnpj_cliente) >= 90
    ),
    eligible AS (SELECT * FROM overdue ANTI JOIN blocked USING (document)),
    missing AS (SELECT * FROM eligible WHERE title_key NOT IN (SELECT parcela FROM held)),
    inclusion AS (
        SELECT {route("cpfcnpj_cliente", "INSTALMENT")},
               {fill_null_columns("cpfcnpj_cliente", "nome_razao_social", "numero_contrato")}, title_key AS parcela,
               coalesce(missing.parcela, '') AS observacao_parcela,
               {format_date("vencimento", "%Y-%m-%d")} AS vencimento,
               if(valor IS NULL, coalesce(valor_text, ''), {format_amount("valor")}) AS valor, {fill_null_columns("empreendimento")},
               upper(tipo_parcela) AS tipo_parcela, '11.111.111/1111-11' AS cnpj_credor
        FROM missing
    ),
    offered AS (
        SELECT * FROM (SELECT row_id, document, nome_razao_social, unnest(phones) AS telefone, '' AS email FROM titles)
        WHERE length(telefone) IN (10, 11)
        UNION ALL
        SELECT row_id, document, nome_razao_social, '', email FROM titles WHERE email LIKE '%@%'
    ),
    contacts AS (
        SELECT cpfcnpj_cliente, telefone, email, 'Base - 31/12/2025' AS observacao,
               coalesce(nome_razao_social, '') AS nome, '1' AS telefone_principal
        FROM (SELECT DISTINCT cpfcnpj_cliente, document FROM missing) JOIN offered USING (document)
        QUALIFY row_number() OVER (PARTITION BY cpfcnpj_cliente, telefone, lower(email) ORDER BY row_id) = 1
    ),
    paid AS (SELECT * FROM titles WHERE upper(status_titulo) = 'BAIXADO'),
    paid_typed AS (SELECT * FROM paid WHERE upper(tipo_parcela) IN ('PROSOLUTO', 'ITBI', 'EVOLUCAO DE OBRA')),
    paid_unblocked AS (SELECT * FROM paid_typed ANTI JOIN blocked USING (document)),
    settlement AS (
        SELECT if(upper(tipo_fluxo) = 'JUDICIAL', 'judicial', 'extrajudicial') AS route,
               {fill_null_columns("nome_razao_social", "cpfcnpj_cliente")},
               coalesce(cnpj_credor, '11.111.111/1111-11') AS cnpj_credor,
               title_key AS numero_doc, {format_amount("valor")} AS valor, {format_date("vencimento")} AS vencimento,
               '2' AS status_acordo, {format_date(date("dt_baixa"))} AS dt_pagamento,
               {format_amount(amount("valor_recebido"))} AS valor_recebido
        FROM paid_unblocked WHERE title_key IN (SELECT parcela FROM held WHERE status_titulo = 'Aberto')
    ),
    handback AS (
        SELECT {route("cpfcnpj_cliente", "INSTALMENT")}, '11.111.111/1111-11' AS cnpj_credor,
               {fill_null_columns("cpfcnpj_cliente", "nome_razao_social", "parcela")}, {format_date("vencimento")} AS vencimento,
               {format_amount("valor")} AS valor, coalesce(upper(tipo_parcela), '') AS tipo_parcela,
               '31/12/2025' AS data_devolucao, '98' AS status
        FROM held
        WHERE status_titulo = 'Aberto'
          AND parcela NOT IN (SELECT title_key FROM eligible UNION ALL SELECT numero_doc FROM settlement)
    )
"""

INSTALMENT_CLEAN = f"""{PIPELINE_CTES}
    SELECT row_id, outcome, reasons, title_key, cpfcnpj_cliente, document, vencimento, valor,
           coalesce(phones[1], phones[2], phones[3]) AS phone, {RUN_DATE} AS data_base
    FROM cleaned
"""
INSTALMENT_SYSTEM_CLEAN = f"{PIPELINE_CTES} SELECT * FROM system_cleaned"
INSTALMENT_INCLUSION = f"{PIPELINE_CTES} SELECT * FROM inclusion"
INSTALMENT_CONTACTS = f"{PIPELINE_CTES} SELECT * FROM contacts"
INSTALMENT_SETTLEMENT = f"{PIPELINE_CTES} SELECT * FROM settlement"
INSTALMENT_HANDBACK = f"{PIPELINE_CTES} SELECT * FROM handback"

DUPLICATE_AUDIT = f"""{PIPELINE_CTES}
    SELECT row_id, title_key, parcela, numero_contrato, cpfcnpj_cliente, nome_razao_social, valor, status_titulo,
           dup_count
    FROM cleaned WHERE reasons IS NULL AND dup_count > 1
"""


def build_funnel_query(**funnels: dict[str, str]) -> str:
    """Build a query for each funnel step's row count and the percentage retained from the previous step."""
    counts_query = " UNION ALL ".join(
        f"SELECT '{funnel}' AS funnel, {step_no} AS step_no, '{step}' AS step, count(*) AS titles FROM {table}"
        for funnel, tables_by_step in funnels.items()
        for step_no, (step, table) in enumerate(tables_by_step.items())
    )
    previous_count = (
        "nullif(lag(titles) OVER (PARTITION BY funnel ORDER BY step_no), 0)"
    )
    return f"SELECT *, titles::DOUBLE * 100 / {previous_count} AS percent_kept FROM ({counts_query})"


INSTALMENT_FUNNELS = PIPELINE_CTES + build_funnel_query(
    inclusion=dict(
        cleaned="titles",
        status="unpaid",
        types="unpaid_typed",
        ageing="overdue",
        blocklist="eligible",
        result="missing",
    ),
    settlement=dict(
        cleaned="titles",
        status="paid",
        types="paid_typed",
        blocklist="paid_unblocked",
        result="settlement",
    ),
)

INSTALMENT_FULL_RUN = f"""{PIPELINE_CTES}
    SELECT stage, bucket, count(*) AS row_count
    FROM (
        SELECT 'clean' AS stage, outcome AS bucket FROM cleaned
        UNION ALL SELECT 'system_clean', if(reason IS NULL, 'accepted', 'rejected') FROM system_cleaned
        UNION ALL SELECT 'inclusion', route FROM inclusion
        UNION ALL SELECT 'contacts', if(telefone = '', 'mail', 'phone') FROM contacts
        UNION ALL SELECT 'settlement', route FROM settlement
        UNION ALL SELECT 'handback', route FROM handback
    )
    GROUP BY ALL
"""

APPLY_RECONCILIATION = f"""{PIPELINE_CTES},
    merged AS (
        SELECT *, CASE WHEN parcela IN (SELECT numero_doc FROM settlement) THEN 'settled'
                       WHEN parcela IN (SELECT parcela FROM handback) THEN 'handed_back' ELSE 'unchanged' END AS action
        FROM held
    )
    SELECT parcela, cpfcnpj_cliente, vencimento, valor,
           CASE action WHEN 'settled' THEN 'Liquidado' WHEN 'handed_back' THEN 'Devolvido' ELSE status_titulo END
           AS status_titulo, action
    FROM merged
    UNION ALL SELECT title_key, cpfcnpj_cliente, vencimento, valor, 'Aberto', 'included' FROM missing
"""
